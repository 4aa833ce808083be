"""Relational operators on small hand-made tables with known answers."""

from pyspark.sql import functions as F

from loglens.operators import indexing, ranking, relational
from loglens.plans import numbers, people


def test_cogroup_lists_with_missing_sides(spark):
    ages = spark.createDataFrame([("ida", 31), ("ida", 7), (None, 50), ("olav", None), ("olav", 4), ("olav", 4)], "name string, age int")
    marks = spark.createDataFrame([("ida", 12), (None, 3), (None, 1), ("Ida", 9), ("mo", None)], "name string, mark int")
    got = {r.name: (r.ages, r.marks) for r in relational.cogroup_lists(ages, marks, "name", "age", "mark", "ages", "marks").collect()}
    assert got == {"ida": ([7, 31], [12]), None: ([50], [1, 3]), "olav": ([4, 4], []), "Ida": ([], [9]), "mo": ([], [])}


def test_group_collect_and_concat(spark):
    df = spark.createDataFrame([(None, "ida"), (31, "olav"), (31, "ida"), (31, "ida"), (7, " mo")], "age int, name string")
    lists = {r.age: r.v for r in relational.group_collect(df, ["age"], "name", "v").collect()}
    joined = {r.age: r.v for r in relational.group_concat(df, ["age"], "name", "v").collect()}
    assert lists == {None: ["ida"], 31: ["ida", "ida", "olav"], 7: [" mo"]}
    assert joined == {None: "ida", 31: "ida : ida : olav", 7: " mo"}


def test_subtract_keeps_left_repeats_null_safe(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v int")
    right = spark.createDataFrame([(2,), (None,)], "v int")
    assert sorted(r.v for r in relational.subtract_rows(left, right).collect()) == [1, 1]


def test_blacklist_needs_a_true_flag(spark):
    rows = spark.createDataFrame([("shoes",), ("Shoes",), ("tea",), ("tea",), ("hats",), (None,)], "name string")
    listed = spark.createDataFrame([("shoes", True), ("shoes", False), ("tea", None), ("hats", True), ("hats", True), (None, True)],
                                   "name string, flag boolean")
    kept = relational.blacklist_filter(rows, F.col("name"), listed, "name", "flag")
    assert sorted(r.name or "" for r in kept.collect()) == ["", "Shoes", "tea", "tea"]


def test_lookup_with_default(spark):
    sales = spark.createDataFrame([("a",), ("x",), (None,)], "name string")
    dim = spark.createDataFrame([("a", 1)], "name string, sector_id int")
    got = sorted((r.name or "", r.sector) for r in
                 relational.lookup_with_default(sales, F.col("name"), dim, "name", "sector_id", "sector", 0).collect())
    assert got == [("", 0), ("a", 1), ("x", 0)]


def test_secondary_sort_both_descending(spark):
    lines = spark.createDataFrame([(s,) for s in ["1 9", "2 9", "3 4", "2 8", "2 10", "1 3", "1 7", "3 5", "6 7",
                                                  "7", "1  2", "4 5x"]], "line string")
    pairs = numbers.parse_pairs(lines)
    order = [F.col("first").desc(), F.col("second").desc()]
    got = [r.line for r in indexing.row_index(pairs, order, "pos", start=1).orderBy("pos").collect()]
    assert got == ["6 7", "3 5", "3 4", "2 10", "2 9", "2 8", "1 9", "1 7", "1 3"]


def test_group_top_values(spark):
    rows = [("hadoop", 10), ("spark", 30), ("scala", 20), ("hadoop", 40), ("spark", 50), ("spark", 70),
            ("hadoop", 80), ("spark", 40), ("hadoop", 30), ("spark", 20), ("hadoop", 60), ("scala", 80),
            ("hadoop", 60), ("scala", None)]
    df = spark.createDataFrame(rows, "name string, score int")
    got = {r.name: r.top for r in ranking.group_top_values(df, ["name"], "score", 5).collect()}
    assert got == {"hadoop": [80, 60, 60, 40, 30], "spark": [70, 50, 40, 30, 20], "scala": [80, 20]}


def test_top_n_keeps_duplicates(spark):
    df = spark.createDataFrame([("w", 9)] + [(str(i), i) for i in range(1, 11)], "name string, age int")
    got = [r.age for r in ranking.top_n(df, [F.col("age").desc()], 5).orderBy("pos").collect()]
    assert got == [10, 9, 9, 8, 7]


def test_catalog_listing_kinds(spark, sf0001):
    got = {r.table_name: r.is_external for r in people.catalog_tables_listing(spark, sf0001).collect()}
    assert got == {"people": True, "people_scores": True, "high_scores": False}


def test_delimited_round_trip_keeps_padding(spark, tmp_dir):
    # made-up people rows for the test
    df = spark.createDataFrame([("Ann ", 13), ("BOB", None), ('"Q', 19), ("Dee", 20)], "name string, age int")
    df.write.parquet(f"{tmp_dir}/people.parquet")
    got = sorted(r.label for r in people.people_teen_names(spark, tmp_dir).collect())
    assert got == ['Name: "Q', "Name: Ann "]
