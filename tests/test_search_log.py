"""Search-log cleaning on hand-made rows, and the invariants of the jobs whose
output SQL cannot state exactly (approximations, samples, written files)."""

import math

from pyspark.sql import functions as F

from loglens.functions import udfs
from loglens.plans import search_log as sl
from tests.oracle import duck

# made-up log lines for the test, covering each layout and defect
LINES = [
    ("qlog/2026-03-02/a.log", 1, "00:00:01\tu1\t[red fox]\t2 1\texample.org/a"),
    ("qlog/2026-03-02/a.log", 2, "00:00:02\tu2\t[red\tfox]\t3 4\texample.org/b"),
    ("qlog/2026-03-02/a.log", 3, "00:00:03\tu3"),
    ("qlog/2026-03-02/a.log", 4, "00:00:04\tu4\t[q]\t5 6\texample.org/c\t"),
    ("qlog/2026-03-02/a.log", 5, "00:00:05\tu5\t[q]\t7 8\texample.org/d\r"),
    ("qlog/2026-03-02/a.log", 6, "00:00:06\tu6\t[q]\t7\texample.org/e"),
    ("qlog/2026-03-02/a.log", 7, "00:00:07\tu7\t[q]\t1  2\texample.org/f"),
    ("qlog/2026-03-02/a.log", 8, "00:00:08\tu8\t[q]\t1 99999999999\texample.org/g"),
    ("qlog/2026-03-02/a.log", 9, ""),
    ("qlog/2026-03-02/a.log", 1, "00:00:01\tu1\t[red fox]\t2 1\texample.org/a"),
    ("qlog/2026-03-03/b.log", 1, "00:00:09\tu9\t[a\tb]\t1 2\thost/x\textra\tmore"),
]


def _raw(spark):
    return spark.createDataFrame(LINES, "src_file string, line_no bigint, line string")


def test_clean_layouts(spark):
    rows = {(r.src_file, r.line_no): r for r in sl.clean(_raw(spark)).collect()}
    a = "qlog/2026-03-02/a.log"
    assert rows[(a, 1)].word == "[red fox]" and rows[(a, 1)].ranking == 2 and rows[(a, 1)].searchindex == 1
    assert rows[(a, 2)].word == "[redfox]" and rows[(a, 2)].ranking == 3 and rows[(a, 2)].searchindex == 4
    assert rows[(a, 2)].url == "example.org/b"
    assert rows[(a, 4)].url == "example.org/c" and rows[(a, 4)].ranking == 5
    assert rows[(a, 5)].url == "example.org/d"
    b = rows[("qlog/2026-03-03/b.log", 1)]
    assert b.word == "[ab]" and b.url == "host/x" and b.ranking == 1
    assert len(rows) == 5


def test_rejects_reasons(spark):
    got = {(r.line_no, r.reason) for r in sl.rejects(_raw(spark)).where(F.col("src_file").endswith("a.log")).collect()}
    assert got == {(3, "too_few_fields"), (9, "too_few_fields"), (6, "bad_pair"), (7, "bad_pair"), (8, "bad_pair")}


def test_stage_pads_sixth_field(spark):
    rows = {r.line_no: r for r in sl.stage(_raw(spark)).where(F.col("src_file").endswith("a.log")).collect()}
    assert rows[1].f5 == "" and rows[2].f5 == "example.org/b"
    assert 3 not in rows and 9 not in rows


def test_daily_users_within_five_percent(spark, sf001):
    got = {r.day: (r.users_approx, r.rows_exact) for r in sl.query_log_daily_users_approx(spark, sf001).collect()}
    con = duck(sf001)
    exact = dict(con.execute("WITH " + sl.CLASSIFIED_LOG_CTE + r"""
        SELECT CAST(regexp_extract(src_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE), count(DISTINCT userid)
        FROM clean GROUP BY 1""").fetchall())
    rows = dict(con.execute(sl.DAILY_ROWS_SQL).fetchall())
    assert set(got) == set(exact)
    for day, (approx, n) in got.items():
        assert abs(approx - exact[day]) <= 0.05 * exact[day]
        assert n == rows[day]


def test_partitioned_write_bounds_files(spark, sf001, tmp_dir):
    got = sl.query_log_partitioned_write(spark, sf001, files_per_day=3, out_dir=f"{tmp_dir}/by_day").collect()
    rows = dict(duck(sf001).execute(sl.DAILY_ROWS_SQL).fetchall())
    assert {r.day: r.n for r in got} == rows
    assert all(1 <= r.files <= 3 for r in got)


def test_sample_is_repeatable_and_sized(spark, sf001):
    a = sl.query_log_sample(spark, sf001, fraction=0.1, seed=7)
    keys = [(r.src_file, r.line_no) for r in a.collect()]
    assert len(keys) == len(set(keys))
    again = {(r.src_file, r.line_no) for r in sl.query_log_sample(spark, sf001, fraction=0.1, seed=7).repartition(5).collect()}
    assert set(keys) == again
    n = sl.clean_log(spark, sf001).count()
    sd = math.sqrt(n * 0.1 * 0.9)
    assert abs(len(keys) - n * 0.1) <= 4 * sd


def test_random_split_disjoint_complete(spark, sf001):
    parts = sl.query_log_random_split(spark, sf001, weights=(3.0, 1.0), seed=11)
    n = sl.clean_log(spark, sf001).count()
    assert parts.select("src_file", "line_no").distinct().count() == n == parts.count()
    share = parts.where("part = 0").count() / n
    assert abs(share - 0.75) <= 0.01 + 3 * math.sqrt(0.75 * 0.25 / n)


def test_row_count_aggregate_counts_many_values_in_a_call(spark):
    name = udfs.register_row_count(spark, "row_count_of_all")
    spark.createDataFrame([(w,) for w in ["a", "b", None, "a", "", None]], "w string").createOrReplaceTempView("row_count_rows")
    (counts,), = spark.sql(f"SELECT {name}(w) FROM row_count_rows").collect()
    assert {r.value: r.n for r in counts} == {"a": 2, "b": 1, None: 2, "": 1} and len(counts) == 4
