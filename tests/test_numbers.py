"""Order statistics, indexes and samplers on small hand-made inputs."""

import random

import pytest
from pyspark.sql import functions as F

from loglens.operators import indexing, order_stats, sampling
from loglens.plans import numbers


def _values(spark, vals, parts=3):
    return spark.createDataFrame([(v,) for v in vals], "value bigint").repartition(parts)


@pytest.mark.parametrize("vals,want", [
    ([1, 10], 5.5),
    ([2147483647, 2147483647], 2147483647.0),
    ([-3, -1, 0, 1], -0.5),
    ([5], 5.0),
    (list(range(1, 21)), 10.5),
    ([1, 3, 4, 5, 7, 8, 4, 3, 2, 6], 4.0),
    ([-2147483648, 2147483647], -0.5),
])
def test_median(spark, vals, want):
    row = order_stats.median(_values(spark, vals), "value").collect()
    assert row[0].median == want and row[0].n == len(vals)


def test_median_of_nothing(spark):
    row = order_stats.median(_values(spark, []), "value").collect()
    assert len(row) == 1 and row[0].median is None and row[0].n == 0


def test_median_matches_sorting_on_random_data(spark):
    rng = random.Random(3)
    vals = [rng.choice([rng.randint(-10**9, 10**9), rng.randint(-5, 5), 2147483647]) for _ in range(2001)]
    vals += vals[:10]
    s = sorted(vals)
    n = len(s)
    want = (s[(n + 1) // 2 - 1] + s[n // 2]) / 2
    assert order_stats.median(_values(spark, vals, 7), "value").collect()[0].median == want
    for k in (1, 17, n, n + 1, 0):
        got = order_stats.kth_smallest(_values(spark, vals, 5), "value", k).collect()[0].value
        assert got == (s[k - 1] if 1 <= k <= n else None)


def test_histogram_truncates_toward_zero(spark):
    h = {r.bucket: r.n for r in order_stats.histogram(_values(spark, [-3, -1, 0, 1, 3, 4]), "value", 2).collect()}
    assert h == {-1: 1, 0: 3, 1: 1, 2: 1}


def test_running_total_across_blocks(spark):
    rows = [(b, 1) for b in range(-70000, 70000, 7001)]
    df = spark.createDataFrame(rows, "bucket bigint, n bigint")
    got = [r.cum_n for r in order_stats.running_total_int_key(df, "bucket", "n", "cum_n").orderBy("bucket").collect()]
    assert got == list(range(1, len(rows) + 1))


def test_row_index_expands_hot_values_in_chunks(spark):
    vals = [7] * 50 + [1, 2, 3] + [9] * 5
    out = indexing.row_index(_values(spark, vals), [F.col("value")], "idx", chunk_rows=4).collect()
    got = sorted((r.idx, r.value) for r in out)
    assert got == list(enumerate(sorted(vals)))


def test_zip_rows_pairs_and_checks_length(spark):
    left = _values(spark, [3, 1, 2])
    right = spark.createDataFrame([("a",), ("c",), ("b",)], "name string")
    got = sorted((r.i, r.value, r.name) for r in indexing.zip_rows(left, right, ["value"], ["name"]).collect())
    assert got == [(0, 1, "a"), (1, 2, "b"), (2, 3, "c")]
    short = spark.createDataFrame([("a",)], "name string")
    with pytest.raises(Exception):
        indexing.zip_rows(left, short, ["value"], ["name"]).collect()


def test_page_shallow_and_deep_agree(spark):
    df = _values(spark, list(range(100)))
    shallow = [r.value for r in indexing.page(df, [F.col("value").desc()], 11, 10).orderBy("pos").collect()]
    deep = [r.value for r in indexing.page(df, [F.col("value").desc()], 11, 10, take_limit=5).orderBy("pos").collect()]
    assert shallow == deep == list(range(89, 79, -1))
    assert indexing.page(df, [F.col("value")], 101, 5).count() == 0


def test_parse_numbers_rules(spark):
    lines = spark.createDataFrame([(s,) for s in [" +007 ", "12.0", "", "x1", "2147483648", "-2147483648", "-0"]],
                                  "line string")
    got = [r.value for r in numbers.parse_numbers(lines).collect()]
    assert got == [7, None, None, None, None, -2147483648, 0]


def test_sample_exact_size_and_membership(spark):
    vals = list(range(50)) * 2
    df = _values(spark, vals, 4)
    got = [r.value for r in sampling.sample_exact(df, 30, 5).collect()]
    assert len(got) == 30 and all(got.count(v) <= 2 for v in got)
    assert sorted(r.value for r in sampling.sample_exact(df, 500, 5).collect()) == sorted(vals)


def test_count_estimates_cover_truth(spark):
    df = _values(spark, [(-1) ** i * (i % 7) for i in range(20000)], 4)
    est = {r.grp: r for r in sampling.estimate_counts(df, 0.1, 1, {"all": F.lit(True)}).collect()}
    assert est["all"].low <= 20000 <= est["all"].high


def test_unique_ids_distinct(spark):
    df = indexing.unique_id(_values(spark, [1] * 100, 6))
    assert df.select("id").distinct().count() == 100
    assert df.where("id < 0").count() == 0


def test_sample_with_replacement_draws_from_input(spark):
    df = _values(spark, [1, 2, 2, 3], 2)
    got = [r.value for r in sampling.sample_exact(df, 50, 3, with_replacement=True).collect()]
    assert len(got) == 50 and set(got) <= {1, 2, 3}


def test_value_count_estimates(spark):
    df = _values(spark, [1] * 3000 + [2] * 1000, 4)
    est = {r.value: r for r in sampling.estimate_value_counts(df, "value", 0.5, 9).collect()}
    assert est[1].low <= 3000 <= est[1].high and est[2].low <= 1000 <= est[2].high


def _exact_values(sf001):
    from tests.oracle import duck

    con = duck(sf001)
    return [v for (v,) in con.execute("WITH " + numbers.VALID_NUMBERS_CTE + "SELECT value FROM valid").fetchall()]


def test_number_jobs_by_invariants(spark, sf001):
    vals = _exact_values(sf001)
    distinct = len(set(vals))
    approx = numbers.approx_distinct_numbers(spark, sf001).collect()[0].distinct_approx
    assert abs(approx - distinct) <= 0.05 * distinct

    ids = numbers.number_unique_id(spark, sf001)
    assert ids.select("id").distinct().count() == len(vals) and ids.where("id < 0").count() == 0
    assert sorted(r.value for r in ids.select("value").collect()) == sorted(vals)

    drawn = [r.value for r in numbers.number_sample_exact(spark, sf001, num=100, seed=3).collect()]
    again = [r.value for r in numbers.number_sample_exact(spark, sf001, num=100, seed=3).collect()]
    assert len(drawn) == 100 and sorted(drawn) == sorted(again)
    pool = {}
    for v in vals:
        pool[v] = pool.get(v, 0) + 1
    assert all(drawn.count(v) <= pool.get(v, 0) for v in set(drawn))

    truth = {"all": len(vals), "negative": sum(v < 0 for v in vals), "zero": sum(v == 0 for v in vals),
             "positive": sum(v > 0 for v in vals)}
    covered = 0
    for seed in range(10):
        est = {r.grp: r for r in numbers.number_count_approx(spark, sf001, fraction=0.1, seed=seed).collect()}
        assert set(est) == set(truth)
        assert all(e.low <= e.estimate <= e.high and e.low >= 0 for e in est.values())
        covered += est["all"].low <= truth["all"] <= est["all"].high
    assert covered >= 8


def test_row_index_distinct_rows_shortcut(spark):
    df = spark.createDataFrame([(i, str(i % 7)) for i in range(200)], "k int, g string").repartition(5)
    a = sorted(tuple(r) for r in indexing.row_index(df, [F.col("g"), F.col("k")], "idx").collect())
    b = sorted(tuple(r) for r in indexing.row_index(df, [F.col("g"), F.col("k")], "idx", distinct_rows=True).collect())
    assert a == b and [r[0] for r in a] == list(range(200))


def test_hot_key_profile_finds_dominant_key(spark):
    rows = [("hot",)] * 3000 + [(f"k{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string").repartition(4)
    prof = sampling.hot_key_profile(df, ["k"], 0.2, 5, min_share=0.05).collect()
    assert [r.k for r in prof] == ["hot"]
    assert abs(prof[0].share - 1 / 3) < 0.05 and abs(prof[0].estimate - 3000) < 400


def test_exact_sample_does_not_depend_on_partitions(spark):
    rows = [(i % 7,) for i in range(500)]
    drawn = [sorted(sampling.sample_exact(spark.createDataFrame(rows, "v int").repartition(n), 40, 3).collect()) for n in (1, 5)]
    assert drawn[0] == drawn[1] and len(drawn[0]) == 40


def test_sample_and_split_with_one_seed_are_independent(spark):
    df = spark.range(4000).withColumnRenamed("id", "k")
    sampled = sampling.bernoulli_by_key(df, 0.1, 3, ["k"])
    shares = [p.count() for p in sampling.random_split_by_key(sampled, [0.5, 0.5], 3, ["k"])]
    assert min(shares) > 120


def test_tied_pages_agree_at_any_depth(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(60)], "k int, v int")
    pages = [indexing.page(df, [F.col("k")], 11, 10, take_limit=n).orderBy("pos").collect() for n in (5, 1000)]
    assert pages[0] == pages[1]
