"""Frequent keys and joins that split them, against exact counts and plain joins."""

import pytest
from pyspark.sql import functions as F

from loglens.operators import skew


def _skewed(spark):
    # a third of all rows are copies of one row, and a tenth have no key
    n = F.col("id")
    key = F.when(n % 3 == 0, "hot").when(n % 10 == 1, None).when(n % 20 == 2, "warm").otherwise(F.concat(F.lit("k"), n % 5000))
    return spark.range(60_000, numPartitions=6).select(key.alias("k"), F.when(n % 3 == 0, 0).otherwise(n).alias("v"))


@pytest.mark.parametrize("min_share", [0.3, 0.02, 0.0005])
def test_no_frequent_key_is_missed(spark, min_share):
    df = _skewed(spark)
    exact = {r.k: r["count"] / 60_000 for r in df.where("k IS NOT NULL").groupBy("k").count().collect()}
    keyed = sum(exact.values())
    got = {r.k: r.share for r in skew.frequent_keys(df, "k", min_share).collect()}
    assert {k for k, s in exact.items() if s / keyed >= min_share} <= set(got) and len(got) <= 2 / min_share
    assert all(-1e-9 <= share - exact[k] / keyed <= min_share / 2 for k, share in got.items())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_equals_a_plain_one(spark, how):
    left = _skewed(spark)
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("warm", 3), ("k7", 4), (None, 5), ("none", 6)], "k string, w int")
    plain, split = left.join(right, "k", how), skew.split_join(left, right, "k", how)
    assert split.columns == plain.columns and split.count() == plain.count()
    assert split.exceptAll(plain).count() == 0
    assert skew.split_join(left.limit(0), right, "k", how).count() == 0


def test_a_hot_key_is_dealt_over_tasks(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        right = spark.createDataFrame([("hot", 1)], "k string, w int")
        joined = skew.split_join(_skewed(spark), right, "k").groupBy(F.spark_partition_id()).count().collect()
        assert len(joined) > 1 and max(r["count"] for r in joined) < 20_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", True)
    with pytest.raises(ValueError):
        skew.split_join(right, right, "k", "outer")
