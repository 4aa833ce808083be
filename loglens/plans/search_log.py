"""Search-engine click log: staging, cleaning, rejects, and the reports built on
the clean log.

A raw line is ``time<TAB>userid<TAB>[query]<TAB>ranking searchindex<TAB>url``.
When the query itself holds a tab the line has six fields; the query is then
``f2 + f3`` and everything after it shifts right by one.  Cleaning applies both
layouts in a single pass over the raw table, so it costs one scan and one
shuffle (the de-duplication of lines delivered twice).  Reports name the columns
they need; lines are parsed first and only those columns are shuffled.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.parsing import (DIGITS, drop_trailing_cr, field, parse_int32, parse_once,
                                       split_keep_empty, strip_brackets, whitespace_tokens)
from loglens.functions import udfs
from loglens.operators import extensions, indexing, ranking, sampling
from loglens.sources.files import read_table, write_bounded_files, write_parquet
from loglens.workspace import new_run_dir

ROWS_PER_CALL = 16_384  # of a user-defined aggregate
STAGE_COLUMNS = ["src_file", "line_no", "f0", "f1", "f2", "f3", "f4", "f5"]
CLEAN_COLUMNS = ["src_file", "line_no", "createtime", "userid", "word", "ranking", "searchindex", "url"]


def read_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_log_raw").select("src_file", "line_no", "line")


def split_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct (src_file, line_no): the raw line and its tab-separated
    fields (one trailing carriage return dropped, empty fields kept)."""
    # copies of a line are equal in all three columns, so a hash distinct on them
    # de-duplicates with map-side combining
    distinct = raw.select("src_file", "line_no", "line").distinct()
    return parse_once(distinct.select("src_file", "line_no", "line",
                                      split_keep_empty(drop_trailing_cr(F.col("line")), "\t").alias("fields")))


def _sixth(fields: Column) -> Column:
    return F.coalesce(field(fields, 5), F.lit(""))


def stage(raw: DataFrame) -> DataFrame:
    """Positional staging table: ``f0..f5`` as text, ``f5`` empty for 5-field lines;
    lines with fewer than five fields are left out."""
    s = split_lines(raw)
    fields = F.col("fields")
    cols = [field(fields, i).alias(f"f{i}") for i in range(5)] + [_sixth(fields).alias("f5")]
    return s.where(F.size(fields) >= 5).select("src_file", "line_no", *cols)


def classify(raw: DataFrame) -> DataFrame:
    """Every distinct line with its clean columns and a ``reason`` that is null for
    clean rows, else ``too_few_fields`` or ``bad_pair``."""
    return classify_split(split_lines(raw))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the tab-separated ``fields`` of ``line`` without de-duplicating, for
    inputs that already hold each line once (such as one arriving log file)."""
    return lines.withColumn("fields", split_keep_empty(drop_trailing_cr(F.col("line")), "\t"))


def classify_split(s: DataFrame) -> DataFrame:
    """Classify rows that carry ``src_file, line_no, line, fields``."""
    fields = F.col("fields")
    f = [field(fields, i) for i in range(5)]
    f5 = _sixth(fields)
    tabbed = f5 != ""
    word = F.when(tabbed, F.concat(f[2], f[3])).otherwise(f[2])
    pair = F.when(tabbed, f[4]).otherwise(f[3])
    url = F.when(tabbed, f5).otherwise(f[4])
    pieces = F.split(pair, " ", -1)
    ranking_v = parse_int32(field(pieces, 0), DIGITS)
    index_v = parse_int32(field(pieces, 1), DIGITS)
    enough = F.size(fields) >= 5
    reason = (F.when(~enough, F.lit("too_few_fields"))
              .when(ranking_v.isNull() | index_v.isNull(), F.lit("bad_pair")))
    out = s.select(
        "src_file", "line_no", "line",
        F.when(enough, f[0]).alias("createtime"),
        F.when(enough, f[1]).alias("userid"),
        F.when(enough, word).alias("word"),
        F.when(enough, ranking_v).alias("ranking"),
        F.when(enough, index_v).alias("searchindex"),
        F.when(enough, url).alias("url"),
        reason.alias("reason"),
        (reason.isNull() & tabbed).alias("repaired"))
    return parse_once(out)


def top_words(clean_rows: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` words per search index of clean rows, ties to the smaller word."""
    counts = clean_rows.groupBy("searchindex", "word").agg(F.count(F.lit(1)).alias("n"))
    top = ranking.top_n_per_group(counts, ["searchindex"], [F.col("n").desc(), F.col("word").asc()], n)
    return top.select("searchindex", "rank", "word", "n")


def clean(raw: DataFrame, *columns: str) -> DataFrame:
    """The typed clean log: one row per clean distinct line, with the given columns
    (by default all).  Copies of a line are equal, so they are removed after parsing,
    by ``src_file``, ``line_no`` and the columns alone."""
    columns = columns or tuple(CLEAN_COLUMNS)
    rows = classify_split(parse_once(with_fields(raw))).where(F.col("reason").isNull())
    return rows.select(*dict.fromkeys(("src_file", "line_no", *columns))).distinct().select(*columns)


def rejects(raw: DataFrame) -> DataFrame:
    """Lines the cleaning refuses, with the raw text and the reason."""
    return classify(raw).where(F.col("reason").isNotNull()).select("src_file", "line_no", "line", "reason")


def clean_log(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return clean(read_raw_log(spark, data_dir), *columns)


def log_day(src_file: Column | str = "src_file") -> Column:
    """The day in the log file's folder name (``qlog/YYYY-MM-DD/...``) as a date."""
    c = F.col(src_file) if isinstance(src_file, str) else src_file
    return F.try_to_date(F.regexp_extract(c, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def query_tokens(word: Column | str = "word") -> Column:
    """Tokens of a query: brackets stripped, split on whitespace runs, empties dropped."""
    return whitespace_tokens(strip_brackets(word))


# ---------------------------------------------------------------- jobs

def query_log_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the positional staging table as Parquet and return it read back."""
    out = out_dir or new_run_dir(spark, "query_log_stage")
    write_parquet(stage(read_raw_log(spark, data_dir)), out, mode="overwrite")
    return spark.read.parquet(out)


def write_clean_and_rejects(spark: SparkSession, raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Clean the log once and write both outcomes in one job.

    Rows are written to ``<out_dir>/outcome=clean`` and ``outcome=rejected``
    in the same pass, so the raw table is scanned and de-duplicated once.
    Returns the paths of the clean and the rejects tables.
    """
    c = classify(raw).drop("repaired").withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("rejected")))
    write_parquet(c, out_dir, mode="overwrite", partition_by=["outcome"])
    return f"{out_dir}/outcome=clean", f"{out_dir}/outcome=rejected"


def query_log_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw log into the typed table (writing clean rows and rejects) and
    return the clean table read back."""
    out = out_dir or new_run_dir(spark, "query_log_clean")
    clean_path, _ = write_clean_and_rejects(spark, read_raw_log(spark, data_dir), out)
    return spark.read.parquet(clean_path).select(*CLEAN_COLUMNS)


def query_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the cleaning refuses, each with ``too_few_fields`` or ``bad_pair``."""
    return rejects(read_raw_log(spark, data_dir))


def top_words_per_search_index(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """For each search index, its ``n`` most frequent query words (ties to the
    smaller word), with their count and rank."""
    return top_words(clean_log(spark, data_dir, "searchindex", "word"), n)


def query_word_frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every query token with its number of occurrences and its 1-based position by
    count descending, then token."""
    toks = clean_log(spark, data_dir, "word").select(F.explode(query_tokens()).alias("token"))
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    # one row per token: the rows are distinct
    indexed = indexing.row_index(counts, [F.col("n").desc(), F.col("token").asc()], "pos", start=1,
                                 distinct_rows=True)
    return indexed.select("pos", "token", "n")


def query_log_hot_users(spark: SparkSession, data_dir: str, min_share_pct: int = 1) -> DataFrame:
    """Users holding at least ``min_share_pct`` percent of all clean lines, with
    their count, share and rank.  Partial aggregation keeps a dominant user cheap."""
    c = clean_log(spark, data_dir, "userid")
    per_user = c.groupBy("userid").agg(F.count(F.lit(1)).alias("n"))
    # scalar subquery over the per-user counts, so the log is not parsed again
    total = per_user.agg(F.sum("n")).scalar()
    hot = per_user.where(F.col("n") * 100 >= total * min_share_pct)
    # at most 100 / min_share_pct rows reach this window
    ranked = hot.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("userid"))))
    return ranked.select("userid", "n", (F.col("n") / total).cast("double").alias("share"), "rank")


def query_log_daily_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users (HyperLogLog++, relative standard deviation
    ``rsd``) and exact clean-row count per log day.  The default ``rsd`` keeps
    the estimate well inside 5% of the exact count."""
    c = clean_log(spark, data_dir, "src_file", "userid").withColumn("day", log_day())
    return c.groupBy("day").agg(F.approx_count_distinct("userid", rsd).cast("long").alias("users_approx"),
                                F.count(F.lit(1)).alias("rows_exact"))


def query_log_partitioned_write(spark: SparkSession, data_dir: str, files_per_day: int = 4,
                                out_dir: str | None = None) -> DataFrame:
    """Write the clean log partitioned by day, at most ``files_per_day`` files per
    day, then read the folder back and report rows and data files per day."""
    out = out_dir or new_run_dir(spark, "query_log_by_day")
    c = clean_log(spark, data_dir).withColumn("day", log_day())
    write_bounded_files(c, out, "day", files_per_day, mode="overwrite", bucket_cols=["src_file", "line_no"])
    back = spark.read.parquet(out)
    return (back.select(F.col("day").cast("date").alias("day"), F.col("_metadata.file_path").alias("file"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("file").cast("int").alias("files")))


def query_word_udf_stats(spark: SparkSession, data_dir: str, salt_buckets: int = 16) -> DataFrame:
    """Per distinct query word: its row count through the registered row-count
    aggregate, its length and whether it is all digits through the registered
    scalar functions, queried in SQL over a named view.

    The aggregate runs on groups of some ten thousand rows, whatever the number of
    words, and the partial counts are summed.  Rows of a word share a group, but a very
    frequent one is split over up to ``salt_buckets`` groups.
    """
    udfs.register_scalar_functions(spark)
    udfs.register_row_count(spark)
    view = f"clean_log_{uuid.uuid4().hex[:8]}"
    clean_log(spark, data_dir, "src_file", "line_no", "word").createOrReplaceTempView(view)
    groups = max(1, math.ceil(read_raw_log(spark, data_dir).count() / ROWS_PER_CALL))
    return spark.sql(f"""
        WITH partial AS (
          SELECT row_count(word) AS counts
          FROM {view}
          GROUP BY pmod(xxhash64(word, pmod(xxhash64(src_file, line_no), {int(salt_buckets)})), {groups}))
        SELECT word, CAST(sum(n) AS BIGINT) AS n, str_len(word) AS len, is_number(word) AS is_number
        FROM partial LATERAL VIEW inline(counts) AS word, n GROUP BY word""")


SAMPLE_COLUMNS = ["src_file", "line_no", "userid", "word", "ranking", "searchindex", "url"]


def query_log_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Repeatable Bernoulli sample of clean lines, decided by (seed, src_file, line_no)."""
    c = clean_log(spark, data_dir, *SAMPLE_COLUMNS)
    return sampling.bernoulli_by_key(c, fraction, seed, ["src_file", "line_no"]).select(*SAMPLE_COLUMNS)


def query_log_random_split(spark: SparkSession, data_dir: str, weights: tuple[float, ...] = (0.8, 0.2),
                           seed: int = 42) -> DataFrame:
    """Assign every clean line to one part by normalised weights, repeatably."""
    c = clean_log(spark, data_dir, "src_file", "line_no")
    return c.select("src_file", "line_no", sampling.split_parts(weights, seed, ["src_file", "line_no"]).alias("part"))


def query_host_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per url host (text before the first '/'), also with thousands separators."""
    c = clean_log(spark, data_dir, "url").select(F.substring_index("url", "/", 1).alias("host"))
    counts = c.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("host", "n", F.format_number("n", 0).alias("n_text"))


def user_query_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: the sorted distinct query words, their number and the first one.

    Pairs are de-duplicated on (userid, word) first, which spreads a dominant
    user over many tasks; each user's list then holds distinct words only.
    """
    pairs = clean_log(spark, data_dir, "userid", "word").select("userid", "word").distinct()
    sets = pairs.groupBy("userid").agg(F.sort_array(F.collect_list("word")).alias("words"))
    return sets.select("userid", "words", F.size("words").alias("n_words"), F.get("words", 0).alias("first_word"))


def user_search_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed fold per user: searches, best ranking, largest and mean search index.
    All four are mergeable, so Spark combines them map-side before the shuffle."""
    c = clean_log(spark, data_dir, "userid", "ranking", "searchindex")
    return c.groupBy("userid").agg(
        F.count(F.lit(1)).alias("n"), F.min("ranking").alias("min_ranking"),
        F.max("searchindex").alias("max_searchindex"), F.avg("searchindex").cast("double").alias("mean_searchindex"))


def query_token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table function over the clean log: one row per query token with its 0-based position."""
    c = clean_log(spark, data_dir, "src_file", "line_no", "word").select("src_file", "line_no", query_tokens().alias("toks"))
    return extensions.positions(c, "toks", "pos", "token", keep=["src_file", "line_no"])


def query_log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered log file: rows delivered, distinct lines, line numbers missing below
    the largest one, and how many lines cleaning accepts, repairs or refuses.

    Lines are counted per outcome before they meet, so one shuffle carries a short
    row per line and a second one sums per file.
    """
    lines = (classify_split(parse_once(with_fields(read_raw_log(spark, data_dir))))
             .groupBy("src_file", "line_no", "reason", "repaired").agg(F.count(F.lit(1)).alias("copies")))
    numbered = F.count_if(F.col("line_no") >= 1)
    return lines.groupBy("src_file").agg(
        F.sum("copies").alias("delivered"), F.count(F.lit(1)).alias("lines"),
        (F.greatest(F.max("line_no"), F.lit(0)) - numbered).alias("missing"),
        F.count_if(F.col("reason").isNull()).alias("clean"), F.count_if(F.col("repaired")).alias("repaired"),
        F.count_if(F.col("reason") == "too_few_fields").alias("too_few_fields"),
        F.count_if(F.col("reason") == "bad_pair").alias("bad_pair"))


def pipe_query_lines(spark: SparkSession, data_dir: str,
                     command: tuple[str, ...] = extensions.DEFAULT_PIPE_COMMAND) -> DataFrame:
    """Every raw log line passed through an external line-by-line command."""
    return extensions.pipe_lines(read_table(spark, data_dir, "query_log_raw"), "line", command, "value")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw table that state what the jobs above return;
# the tests compare each job with its statement.

CLASSIFIED_LOG_CTE = r"""
raw_distinct AS (SELECT DISTINCT src_file, line_no, line FROM query_log_raw),
split_lines AS (
  SELECT src_file, line_no, line,
         string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM raw_distinct),
shaped AS (
  SELECT *, len(f) AS nf, coalesce(f[6], '') AS f5 FROM split_lines),
laid_out AS (
  SELECT *,
         CASE WHEN f5 <> '' THEN f[3] || f[4] ELSE f[3] END AS word,
         CASE WHEN f5 <> '' THEN f[5] ELSE f[4] END AS pair,
         CASE WHEN f5 <> '' THEN f5 ELSE f[5] END AS url
  FROM shaped),
paired AS (
  SELECT *, string_split(pair, ' ')[1] AS rk, string_split(pair, ' ')[2] AS si FROM laid_out),
classified AS (
  SELECT src_file, line_no, line, f[1] AS createtime, f[2] AS userid, word, url, nf, f5,
         CASE WHEN regexp_full_match(rk, '[0-9]+') THEN try_cast(rk AS INTEGER) END AS ranking,
         CASE WHEN regexp_full_match(si, '[0-9]+') THEN try_cast(si AS INTEGER) END AS searchindex
  FROM paired),
clean AS (
  SELECT src_file, line_no, createtime, userid, word, ranking, searchindex, url
  FROM classified
  WHERE nf >= 5 AND ranking IS NOT NULL AND searchindex IS NOT NULL)
"""

DELIVERY_AUDIT_SQL = "WITH " + CLASSIFIED_LOG_CTE + """,
d AS (SELECT src_file, count(*) AS delivered FROM query_log_raw GROUP BY 1),
l AS (SELECT *, ranking IS NOT NULL AND searchindex IS NOT NULL AS paired FROM classified)
SELECT l.src_file, any_value(d.delivered) AS delivered, count(*) AS lines,
       greatest(max(line_no), 0) - count(*) FILTER (line_no >= 1) AS missing,
       count(*) FILTER (nf >= 5 AND paired) AS clean,
       count(*) FILTER (nf >= 5 AND paired AND f5 <> '') AS repaired,
       count(*) FILTER (nf < 5) AS too_few_fields, count(*) FILTER (nf >= 5 AND NOT paired) AS bad_pair
FROM l JOIN d ON l.src_file = d.src_file GROUP BY 1
"""

STAGE_SQL = r"""
WITH raw_distinct AS (SELECT DISTINCT src_file, line_no, line FROM query_log_raw),
split_lines AS (
  SELECT src_file, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM raw_distinct)
SELECT src_file, line_no, f[1] AS f0, f[2] AS f1, f[3] AS f2, f[4] AS f3, f[5] AS f4,
       coalesce(f[6], '') AS f5
FROM split_lines WHERE len(f) >= 5
"""

CLEAN_SQL = "WITH " + CLASSIFIED_LOG_CTE + "SELECT * FROM clean"

REJECTS_SQL = "WITH " + CLASSIFIED_LOG_CTE + """
SELECT src_file, line_no, line,
       CASE WHEN nf < 5 THEN 'too_few_fields' ELSE 'bad_pair' END AS reason
FROM classified
WHERE nf < 5 OR ranking IS NULL OR searchindex IS NULL
"""

TOP_WORDS_SQL = "WITH " + CLASSIFIED_LOG_CTE + """,
counts AS (SELECT searchindex, word, count(*) AS n FROM clean GROUP BY searchindex, word),
ranked AS (SELECT *, row_number() OVER (PARTITION BY searchindex ORDER BY n DESC, word) AS rank FROM counts)
SELECT searchindex, CAST(rank AS INTEGER) AS rank, word, n FROM ranked WHERE rank <= 3
"""

TOKENS_SQL = r"""list_filter(regexp_split_to_array(
           regexp_replace(regexp_replace(word, '^\[', ''), '\]$', ''), '\s+'), lambda t: t <> '')"""

WORD_FREQUENCY_SQL = "WITH " + CLASSIFIED_LOG_CTE + f""",
toks AS (SELECT unnest({TOKENS_SQL}) AS token FROM clean),
counts AS (SELECT token, count(*) AS n FROM toks GROUP BY token)
SELECT row_number() OVER (ORDER BY n DESC, token) AS pos, token, n FROM counts
"""

HOT_USERS_SQL = "WITH " + CLASSIFIED_LOG_CTE + """,
per_user AS (SELECT userid, count(*) AS n FROM clean GROUP BY userid),
total AS (SELECT count(*) AS t FROM clean)
SELECT userid, n, n / t AS share,
       CAST(row_number() OVER (ORDER BY n DESC, userid) AS INTEGER) AS rank
FROM per_user, total WHERE n * 100 >= t
"""

HOST_STATS_SQL = "WITH " + CLASSIFIED_LOG_CTE + """
SELECT split_part(url, '/', 1) AS host, count(*) AS n, format('{:,}', count(*)) AS n_text
FROM clean GROUP BY 1
"""

WORD_SETS_SQL = "WITH " + CLASSIFIED_LOG_CTE + """,
sets AS (SELECT userid, list_sort(list(DISTINCT word)) AS words FROM clean GROUP BY userid)
SELECT userid, words, CAST(len(words) AS INTEGER) AS n_words, words[1] AS first_word FROM sets
"""

USER_FOLD_SQL = "WITH " + CLASSIFIED_LOG_CTE + """
SELECT userid, count(*) AS n, min(ranking) AS min_ranking, max(searchindex) AS max_searchindex,
       avg(searchindex) AS mean_searchindex
FROM clean GROUP BY userid
"""

TOKEN_POSITIONS_SQL = "WITH " + CLASSIFIED_LOG_CTE + r""",
toks AS (
  SELECT src_file, line_no,
         list_filter(regexp_split_to_array(
           regexp_replace(regexp_replace(word, '^\[', ''), '\]$', ''), '\s+'), lambda t: t <> '') AS t
  FROM clean),
idx AS (SELECT src_file, line_no, t, unnest(generate_series(1, len(t))) AS i FROM toks)
SELECT src_file, line_no, CAST(i - 1 AS INTEGER) AS pos, t[i] AS token FROM idx
"""

WORD_UDF_STATS_SQL = "WITH " + CLASSIFIED_LOG_CTE + """
SELECT word, count(*) AS n, CAST(length(word) AS INTEGER) AS len,
       regexp_full_match(word, '[0-9]+') AS is_number
FROM clean GROUP BY word
"""

PIPE_LINES_SQL = """
SELECT translate(line, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS value
FROM query_log_raw
"""

DAILY_ROWS_SQL = "WITH " + CLASSIFIED_LOG_CTE + r"""
SELECT CAST(regexp_extract(src_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS day, count(*) AS n
FROM clean GROUP BY 1
"""

REFERENCE_SQL = {
    "query_host_stats": HOST_STATS_SQL,
    "user_query_word_sets": WORD_SETS_SQL,
    "user_search_fold": USER_FOLD_SQL,
    "query_token_positions": TOKEN_POSITIONS_SQL,
    "query_word_udf_stats": WORD_UDF_STATS_SQL,
    "pipe_query_lines": PIPE_LINES_SQL,
    "query_log_stage": STAGE_SQL,
    "query_log_clean": CLEAN_SQL,
    "query_log_rejects": REJECTS_SQL,
    "query_log_delivery_audit": DELIVERY_AUDIT_SQL,
    "top_words_per_search_index": TOP_WORDS_SQL,
    "query_word_frequency_ranking": WORD_FREQUENCY_SQL,
    "query_log_hot_users": HOT_USERS_SQL,
}

# the jobs of this module, in the order a reader meets them
JOBS = [
    "query_log_stage",
    "query_log_clean",
    "query_log_rejects",
    "top_words_per_search_index",
    "query_word_frequency_ranking",
    "query_log_hot_users",
    "query_log_daily_users_approx",
    "query_log_partitioned_write",
    "query_word_udf_stats",
    "query_log_sample",
    "query_log_random_split",
    "query_host_stats",
    "user_query_word_sets",
    "user_search_fold",
    "query_token_positions",
    "pipe_query_lines",
]
