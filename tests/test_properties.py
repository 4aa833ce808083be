"""Property tests: order statistics do not depend on partitioning, top-n is
sort-and-slice, and splits are disjoint and complete."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.operators import indexing, order_stats, ranking, sampling

INT32 = st.integers(min_value=-2**31, max_value=2**31 - 1)
SMALL = st.integers(min_value=-70000, max_value=70000)
VALUES = st.lists(st.one_of(INT32, SMALL), min_size=0, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, vals, parts):
    return spark.createDataFrame([(v,) for v in vals], "value bigint").repartition(parts)


@SETTINGS
@given(vals=VALUES, parts=st.integers(min_value=1, max_value=5))
def test_median_and_kth_match_sorting(spark, vals, parts):
    s = sorted(vals)
    n = len(s)
    row = order_stats.median(_df(spark, vals, parts), "value").collect()[0]
    assert row.n == n
    assert row.median == (None if n == 0 else (s[(n + 1) // 2 - 1] + s[n // 2]) / 2)
    k = max(1, n // 3)
    got = order_stats.kth_smallest(_df(spark, vals, parts), "value", k).collect()[0].value
    assert got == (s[k - 1] if n else None)


@SETTINGS
@given(vals=VALUES, n=st.integers(min_value=1, max_value=8))
def test_top_n_is_sort_and_slice(spark, vals, n):
    got = [r.value for r in ranking.top_n(_df(spark, vals, 3), [F.col("value").desc()], n).orderBy("pos").collect()]
    assert got == sorted(vals, reverse=True)[:n]


@SETTINGS
@given(vals=VALUES)
def test_row_index_is_a_sorted_permutation(spark, vals):
    got = sorted((r.idx, r.value) for r in indexing.row_index(_df(spark, vals, 4), ["value"], "idx", chunk_rows=3).collect())
    assert got == list(enumerate(sorted(vals)))


@SETTINGS
@given(w=st.lists(st.floats(min_value=0.1, max_value=5), min_size=2, max_size=4), seed=st.integers(0, 1000))
def test_splits_disjoint_and_complete(spark, w, seed):
    df = spark.range(500).withColumnRenamed("id", "k")
    parts = sampling.random_split_by_key(df, w, seed, ["k"])
    ids = [r.k for p in parts for r in p.collect()]
    assert sorted(ids) == list(range(500))
