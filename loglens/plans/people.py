"""Jobs over people (name, age) and their scores (name, score).

Names are compared exactly: case, padding and Unicode all matter.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import extensions, ranking, relational
from loglens.sources import catalog
from loglens.sources.files import read_delimited, read_json_lines, read_parquet, read_table, write_lines, \
    write_json_lines, write_parquet
from loglens.workspace import new_run_dir

PEOPLE_DDL = "name STRING, age INT"
SCORES_DDL = "name STRING, score INT"


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people").select("name", "age")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people_scores").select("name", "score")


def as_delimited_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """Render every row as one text line, fields joined by ``sep``, nulls empty."""
    return df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
                     .alias("value"))


def people_teen_names(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round-trip people through comma-delimited text (read with an explicit
    schema) and Parquet, then list teenagers as ``Name: <name>`` labels in SQL."""
    run = out_dir or new_run_dir(spark, "people_teens")
    write_lines(as_delimited_lines(people(spark, data_dir)), f"{run}/text", mode="overwrite")
    typed = read_delimited(spark, f"{run}/text", PEOPLE_DDL)
    write_parquet(typed, f"{run}/parquet", mode="overwrite")
    view = f"people_{uuid.uuid4().hex[:8]}"
    read_parquet(spark, f"{run}/parquet").createOrReplaceTempView(view)
    return spark.sql(f"SELECT concat('Name: ', name) AS label FROM {view} WHERE age BETWEEN 13 AND 19")


def people_json_age_groups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round-trip people through JSON lines (null ages omitted, schema inferred)
    and count people per age, the null age being its own group."""
    run = out_dir or new_run_dir(spark, "people_json")
    write_json_lines(people(spark, data_dir), run, mode="overwrite")
    inferred = read_json_lines(spark, run)
    age = F.col("age") if "age" in inferred.columns else F.lit(None).cast("long")
    counted = inferred.select(age.cast("long").alias("age")).groupBy("age").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("age", "n", (F.col("age") + 10).alias("age_plus_10"), (F.col("age") > 10).alias("over_10"))


def run_people_scores_job(spark: SparkSession, data_dir: str, database: str, run: str) -> DataFrame:
    """Write people and scores as comma-delimited files, declare external tables
    over them in ``database``, join on name keeping scores above 90, and store
    the result as the managed table ``high_scores``."""
    write_lines(as_delimited_lines(people(spark, data_dir)), f"{run}/people", mode="overwrite")
    write_lines(as_delimited_lines(scores(spark, data_dir)), f"{run}/scores", mode="overwrite")
    catalog.create_database(spark, database, f"{run}/warehouse")
    catalog.declare_delimited_table(spark, f"`{database}`.people", PEOPLE_DDL, f"{run}/people")
    catalog.declare_delimited_table(spark, f"`{database}`.people_scores", SCORES_DDL, f"{run}/scores")
    joined = spark.sql(f"""
        SELECT p.name, p.age, s.score
        FROM `{database}`.people p JOIN `{database}`.people_scores s ON p.name = s.name
        WHERE s.score > 90""")
    return catalog.save_as_table(joined, f"`{database}`.high_scores")


def people_scores_high_join(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """People joined to their scores above 90, stored as a managed table and read back."""
    db = database or f"people_scores_{uuid.uuid4().hex[:8]}"
    return run_people_scores_job(spark, data_dir, db, new_run_dir(spark, db))


def catalog_tables_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the people-scores job in a fresh database, then list its tables and kinds."""
    db = f"people_scores_{uuid.uuid4().hex[:8]}"
    run_people_scores_job(spark, data_dir, db, new_run_dir(spark, db))
    previous = spark.catalog.currentDatabase()
    spark.sql(f"USE `{db}`")
    try:
        spark.sql("DROP TABLE IF EXISTS scratch_table")
        return catalog.list_tables(spark, db)
    finally:
        spark.catalog.setCurrentDatabase(previous)


def group_top_scores(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each name's ``n`` highest scores, descending, duplicates kept."""
    top = ranking.group_top_values(scores(spark, data_dir), ["name"], "score", n, "top")
    return top.select("name", "top", F.size("top").alias("k"))


def people_scores_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every name on either side: its sorted ages and its sorted scores."""
    return relational.cogroup_lists(people(spark, data_dir), scores(spark, data_dir), "name",
                                    "age", "score", "ages", "scores")


def people_names_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age, the sorted names of people that age (one entry per row)."""
    p = people(spark, data_dir).where(F.col("age").isNotNull())
    lists = relational.group_collect(p, ["age"], "name", "names")
    return lists.select("age", "names", F.size("names").cast("long").alias("n"))


def people_names_concat_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age, the sorted names joined with ' : '."""
    p = people(spark, data_dir).where(F.col("age").isNotNull())
    return relational.group_concat(p, ["age"], "name", "joined", " : ")


def people_partition_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write people under ``key=1`` (age < 50, with ``age_double``) and ``key=2``
    (age >= 50, with ``age_triple``), then read the root with merged schemas."""
    root = out_dir or new_run_dir(spark, "people_by_key")
    p = people(spark, data_dir).where(F.col("age").isNotNull())
    write_parquet(p.where(F.col("age") < 50).select("name", "age", (F.col("age") * 2).alias("age_double")),
                  f"{root}/key=1", mode="overwrite")
    write_parquet(p.where(F.col("age") >= 50).select("name", "age", (F.col("age") * 3).alias("age_triple")),
                  f"{root}/key=2", mode="overwrite")
    merged = read_parquet(spark, root, merge_schema=True)
    return merged.select("name", "age", "age_double", "age_triple", F.col("key").cast("int").alias("key"))


def names_in_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names present among people and among scores."""
    return relational.intersect_distinct(people(spark, data_dir).select("name"), scores(spark, data_dir).select("name"))


def people_without_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """People rows whose name has no score row; repeats kept."""
    return relational.subtract_rows(people(spark, data_dir), scores(spark, data_dir).select("name"), ["name"])


def all_names_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All names of people and of score rows, duplicates kept, tagged by origin."""
    return relational.union_all([people(spark, data_dir).select("name"), scores(spark, data_dir).select("name")],
                                ["people", "scores"], "side")


def summarize_names(aligned: pd.DataFrame) -> pd.DataFrame:
    """User function over aligned per-name people (``l_``) and score (``r_``)
    partials: row counts per side, best score and mean age."""
    n_people = aligned["l_n"].fillna(0).astype("int64")
    n_scores = aligned["r_n"].fillna(0).astype("int64")
    age_n = aligned["l_age_n"].fillna(0)
    mean_age = (aligned["l_age_sum"] / age_n.where(age_n > 0)).astype("float64")
    return pd.DataFrame({"name": aligned["name"], "n_people": n_people, "n_scores": n_scores,
                         "best_score": aligned["r_best"].astype("Int32"), "mean_age": mean_age})


def people_scores_cogroup_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary per name from a user function over both sides' rows.

    Each side is first reduced to one partial row per name inside the JVM
    (map-side combined, so a frequent name costs one row per task); the sides
    are aligned by name and the Python function runs once per Arrow batch of
    aligned names, not once per name.
    """
    p = people(spark, data_dir).groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("age").cast("double").alias("age_sum"), F.count("age").alias("age_n"))
    s = scores(spark, data_dir).groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.max("score").alias("best"))
    schema = "name string, n_people long, n_scores long, best_score int, mean_age double"
    return extensions.aligned_apply(p, s, "name", summarize_names, schema)


REFERENCE_SQL = {
    "people_teen_names": "SELECT 'Name: ' || name AS label FROM people WHERE age BETWEEN 13 AND 19",
    "people_json_age_groups": """
        SELECT CAST(age AS BIGINT) AS age, count(*) AS n, CAST(age AS BIGINT) + 10 AS age_plus_10,
               age > 10 AS over_10
        FROM people GROUP BY age""",
    "people_scores_high_join": """
        SELECT p.name, p.age, s.score FROM people p JOIN people_scores s ON p.name = s.name WHERE s.score > 90""",
    "group_top_scores": """
        WITH r AS (SELECT name, score, row_number() OVER (PARTITION BY name ORDER BY score DESC) AS rn
                   FROM people_scores WHERE score IS NOT NULL)
        SELECT name, list(score ORDER BY score DESC) AS top, CAST(count(*) AS INTEGER) AS k
        FROM r WHERE rn <= 5 GROUP BY name""",
    "people_scores_cogroup": """
        WITH a AS (SELECT name, list_sort(list(age) FILTER (WHERE age IS NOT NULL)) AS ages FROM people GROUP BY name),
             s AS (SELECT name, list_sort(list(score) FILTER (WHERE score IS NOT NULL)) AS scores
                   FROM people_scores GROUP BY name)
        SELECT coalesce(a.name, s.name) AS name, coalesce(a.ages, []) AS ages, coalesce(s.scores, []) AS scores
        FROM a FULL OUTER JOIN s ON a.name = s.name""",
    "people_names_by_age": """
        SELECT age, list_sort(list(name)) AS names, count(*) AS n FROM people WHERE age IS NOT NULL GROUP BY age""",
    "people_names_concat_by_age": """
        SELECT age, array_to_string(list_sort(list(name)), ' : ') AS joined
        FROM people WHERE age IS NOT NULL GROUP BY age""",
    "people_partition_merge": """
        SELECT name, age, CASE WHEN age < 50 THEN age * 2 END AS age_double,
               CASE WHEN age >= 50 THEN age * 3 END AS age_triple, CASE WHEN age < 50 THEN 1 ELSE 2 END AS key
        FROM people WHERE age IS NOT NULL""",
    "names_in_both": "SELECT name FROM people INTERSECT SELECT name FROM people_scores",
    "people_without_scores": """
        SELECT name, age FROM people p WHERE NOT EXISTS (SELECT 1 FROM people_scores s WHERE s.name = p.name)""",
    "all_names_union": """
        SELECT name, 'people' AS side FROM people UNION ALL SELECT name, 'scores' AS side FROM people_scores""",
    "people_scores_cogroup_apply": """
        WITH a AS (SELECT name, count(*) AS n, avg(age) AS mean_age FROM people GROUP BY name),
             s AS (SELECT name, count(*) AS n, max(score) AS best FROM people_scores GROUP BY name)
        SELECT coalesce(a.name, s.name) AS name, coalesce(a.n, 0) AS n_people, coalesce(s.n, 0) AS n_scores,
               s.best AS best_score, a.mean_age
        FROM a FULL OUTER JOIN s ON a.name = s.name""",
}

# the jobs of this module, in the order a reader meets them
JOBS = [
    "people_teen_names",
    "people_json_age_groups",
    "people_scores_high_join",
    "catalog_tables_listing",
    "group_top_scores",
    "people_scores_cogroup",
    "people_names_by_age",
    "people_names_concat_by_age",
    "people_partition_merge",
    "names_in_both",
    "people_without_scores",
    "all_names_union",
    "people_scores_cogroup_apply",
]
