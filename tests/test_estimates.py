"""Totals estimated from growing samples, against exact totals."""

import pytest
from pyspark.sql import functions as F

from loglens.operators import sampling
from loglens.plans import numbers


def test_intervals_hold_the_exact_totals(spark):
    # 300 keys stand for 300 independent samples
    rows = spark.range(900_000, numPartitions=8).select((F.col("id") % 300).alias("k"), (F.rand(4) * 100).alias("v"))
    kept = rows.cache()
    exact = {r.k: r.t for r in kept.groupBy("k").agg(F.sum("v").alias("t")).collect()}
    got = sampling.estimate_totals(kept, "k", F.col("v"), precision=0.1, seed=3).collect()
    assert len(got) == 300 and len({r.read_share for r in got}) == 1 and 0.05 < got[0].read_share < 0.9
    assert all(r.high - r.estimate <= 0.1 * r.estimate and r.estimate - r.low <= 0.1 * r.estimate for r in got)
    assert sum(r.low <= exact[r.k] <= r.high for r in got) >= 0.95 * 300
    kept.unpersist()


def test_rare_and_cancelling_keys_are_read_in_full(spark):
    rows = spark.createDataFrame([("a", 2.0)] * 50 + [(None, 1.5), ("z", 1.0), ("z", -1.0), ("n", None)], "k string, v double")
    got = {r.k: tuple(r)[1:] for r in sampling.estimate_totals(rows, "k", F.coalesce("v", F.lit(0.0))).collect()}
    assert got == {"a": (100.0,) * 3 + (1.0,), None: (1.5,) * 3 + (1.0,), "z": (0.0,) * 3 + (1.0,), "n": (0.0,) * 3 + (1.0,)}
    assert sampling.estimate_totals(rows.limit(0), "k", F.col("v")).count() == 0
    with pytest.raises(ValueError):
        sampling.estimate_totals(rows, "k", F.col("v"), precision=0)


def test_revenue_counts_unusable_prices_as_nothing(spark, tmp_dir):
    odd = [("A", 10.0, 0.5), ("A", None, 0.1), ("A", float("nan"), 0.1), ("A", float("inf"), 0.1), (None, 4.0, 0.0), ("R", 1.0, None)]
    spark.createDataFrame(odd, "l_returnflag string, l_extendedprice double, l_discount double").write.parquet(f"{tmp_dir}/lineitem.parquet")
    got = {r.l_returnflag: (r.estimate, r.read_share) for r in numbers.revenue_estimate_to_precision(spark, tmp_dir).collect()}
    assert got == {"A": (5.0, 1.0), None: (4.0, 1.0), "R": (0.0, 1.0)}


def test_revenue_is_estimated_from_a_part_of_the_lines(spark, sf001):
    got = numbers.revenue_estimate_to_precision(spark, sf001).collect()
    assert len(got) == 3 and all(r.low <= r.estimate <= r.high for r in got) and got[0].read_share < 0.9
