"""Sampling, splitting and sample-based estimates.

Repeatable samplers draw a uniform number from a hash of (seed, key columns),
so the same rows are chosen on every rerun and under any partitioning, and a
retried task makes the same choice.  No sampler caps or drops rows to dodge
skew; each row is decided on its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.workspace import work_root

_TWO_53 = float(1 << 53)


def uniform(seed: int, key_cols: Sequence[str | Column]) -> Column:
    """A number in [0, 1) determined only by ``seed`` and the key columns."""
    h = F.xxhash64(F.lit(seed).cast("long"), *[F.col(c) if isinstance(c, str) else c for c in key_cols])
    return F.pmod(h, F.lit(1 << 53).cast("long")).cast("double") / F.lit(_TWO_53)


def bernoulli_by_key(df: DataFrame, fraction: float, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by its key and the seed."""
    return df.where(uniform(seed, key_cols) < F.lit(fraction))


def split_parts(weights: Sequence[float], seed: int, key_cols: Sequence[str]) -> Column:
    """0-based part index for weights normalised to sum 1, decided by key and seed."""
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    u = uniform(seed, [F.lit("split"), *key_cols])  # independent of a sample with the same seed
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        expr = F.when(u < F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def random_split_by_key(df: DataFrame, weights: Sequence[float], seed: int,
                        key_cols: Sequence[str]) -> list[DataFrame]:
    """Disjoint, complete parts of ``df`` in proportion to ``weights``."""
    tagged = df.withColumn("_ll_part", split_parts(weights, seed, key_cols))
    return [tagged.where(F.col("_ll_part") == i).drop("_ll_part") for i in range(len(weights))]


def sample_exact(df: DataFrame, num: int, seed: int, with_replacement: bool = False) -> DataFrame:
    """Exactly ``num`` rows drawn uniformly (at most all rows without replacement).

    Without replacement rows are ordered by a hash of the seed, their values and, among
    equal rows, an occurrence number, so the same seed draws the same rows however the
    input is split.  Each partition keeps its ``num`` first (``TakeOrderedAndProject``),
    and frequent rows are numbered in chunks that many tasks share.  With
    replacement ``num`` random positions in ``[0, n)`` are drawn as a
    distributed range and equi-joined to the rows' positional index.
    """
    if not with_replacement:
        chunk, last = 100_000, F.col("_ll_n") - 1
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_ll_n"))
        numbered = (counted.withColumn("_ll_c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last / chunk))))
                    .repartition(*df.columns, "_ll_c")
                    .withColumn("_ll_i", F.explode(F.sequence(F.col("_ll_c") * chunk,
                                                              F.least(last, (F.col("_ll_c") + 1) * chunk - 1)))))
        order = F.xxhash64(F.lit(seed).cast("long"), F.lit("exact"), *df.columns, "_ll_i")
        return numbered.orderBy(order, *df.columns, "_ll_i").limit(num).select(*df.columns)
    from loglens.operators.indexing import row_index

    cols = df.columns
    indexed = row_index(df, [F.col(c) for c in cols], "_ll_idx")
    n = df.agg(F.count(F.lit(1))).scalar()
    draws = df.sparkSession.range(num).select(F.floor(F.rand(seed) * n).cast("long").alias("_ll_idx"))
    return draws.join(indexed, "_ll_idx").select(*cols)


def estimate_counts(df: DataFrame, fraction: float, seed: int, groups: dict[str, Column],
                    z: float = 1.96, group_col: str = "grp") -> DataFrame:
    """Estimate per-group row counts from a Bernoulli sample of ``fraction``.

    For a group with ``m`` sampled rows the estimate is ``m / f`` with bounds
    ``estimate -/+ z * sqrt(m * (1 - f)) / f`` (low not below zero).  All groups
    are counted in one aggregation and returned as one row per group.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sampled = df.where(F.rand(seed) < F.lit(fraction))
    aggs = [F.count(F.when(cond, F.lit(1))).alias(f"_m{i}") for i, cond in enumerate(groups.values())]
    counts = sampled.agg(*aggs)
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias(group_col), F.col(f"_m{i}").cast("double").alias("m"))
        for i, name in enumerate(groups)])).alias("g")).select("g.*")
    f = float(fraction)
    est = F.col("m") / f
    half = F.lit(z) * F.sqrt(F.col("m") * (1 - f)) / f
    return stacked.select(group_col, est.alias("estimate"),
                          F.greatest(est - half, F.lit(0.0)).alias("low"), (est + half).alias("high"))


def estimate_value_counts(df: DataFrame, value_col: str, fraction: float, seed: int,
                          z: float = 1.96) -> DataFrame:
    """Per-value count estimates with bounds from a Bernoulli sample; values
    absent from the sample get no row."""
    f = float(fraction)
    m = df.where(F.rand(seed) < F.lit(f)).groupBy(value_col).agg(F.count(F.lit(1)).cast("double").alias("m"))
    est = F.col("m") / f
    half = F.lit(z) * F.sqrt(F.col("m") * (1 - f)) / f
    return m.select(value_col, est.alias("estimate"), F.greatest(est - half, F.lit(0.0)).alias("low"),
                    (est + half).alias("high"))


def hot_key_profile(df: DataFrame, key_cols: Sequence[str], fraction: float, seed: int,
                    min_share: float = 0.01) -> DataFrame:
    """Keys that look dominant in a Bernoulli sample: sampled count, estimated
    count and share of all sampled rows, for keys at or above ``min_share``,
    largest first.  Cheap enough to run before a large join
    or aggregation to decide whether to salt."""
    sampled = df.where(F.rand(seed) < F.lit(float(fraction)))
    per_key = sampled.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("sampled"))
    total = per_key.agg(F.sum("sampled")).scalar()
    hot = per_key.where(F.col("sampled") >= total * F.lit(float(min_share)))
    return (hot.select(*key_cols, "sampled", (F.col("sampled") / float(fraction)).alias("estimate"),
                       (F.col("sampled") / total).cast("double").alias("share"))
            .orderBy(F.col("sampled").desc(), *key_cols))


def estimate_totals(df: DataFrame, key: str, value: Column, precision: float = 0.02, confidence: float = 0.95,
                    seed: int = 0, first_share: float = 0.01) -> DataFrame:
    """Per ``key`` the estimated total of ``value`` over all rows with its confidence interval,
    from further and further random rows until no bound is further than ``precision`` of
    the estimate away: ``key, estimate, low, high, read_share``.

    Each step adds rows that no earlier step has read, at least as many as all steps before,
    and more if the widest interval calls for it.  ``value`` is computed for sampled rows only,
    so an expensive one is saved for the rest; the scan itself isn't.  The allowed error is divided
    among all looks that the steps can take, so stopping early doesn't make the intervals
    too narrow.  A key whose rows so far add up to 0 is never settled by a sample.  If no
    share below 0.9 is enough, every row is read and the totals are exact.

    Bounds assume that sampled rows show how values vary: a single row that outweighs
    thousands of others may be missed.
    """
    if not (0 < precision and 0 < confidence < 1 and 0 < first_share < 1):
        raise ValueError("precision must be positive, confidence and first_share between 0 and 1")
    work_root(df.sparkSession)  # names the folder for checkpoints
    looks = math.ceil(math.log2(1 / first_share))
    z = NormalDist().inv_cdf(1 - (1 - confidence) / looks / 2)
    drawn = df.withColumn("_ll_u", F.rand(seed))

    def sums(rows: DataFrame) -> DataFrame:
        return rows.select(key, value.cast("double").alias("_ll_v")).groupBy(key).agg(
            F.sum("_ll_v").alias("s"), F.sum(F.col("_ll_v") * F.col("_ll_v")).alias("s2"), F.count(F.lit(1)).alias("n"))

    share, before, read = first_share, 0.0, None
    while share < 0.9:
        step = sums(drawn.where((F.col("_ll_u") >= before) & (F.col("_ll_u") < share)))
        if read is not None:
            step = read.unionByName(step).groupBy(key).agg(*[F.sum(c).alias(c) for c in ("s", "s2", "n")])
        read = step.checkpoint()
        half = F.lit(z * math.sqrt(1 - share) / share) * F.sqrt("s2")
        estimate = F.col("s") / share
        excess = F.when(F.col("s") == 0, float("inf")).otherwise(half / (F.abs(estimate) * precision))
        widest, rows = read.agg(F.max(excess), F.sum("n")).first()
        if widest is not None and widest <= 1:
            return read.select(key, estimate.alias("estimate"), (estimate - half).alias("low"), (estimate + half).alias("high"),
                               F.lit(rows / df.count()).alias("read_share"))
        needed = 1.05 / (1 + (1 - share) / share / widest ** 2) if widest is not None else 0.0
        before, share = share, max(2 * share, needed)
    exact = F.col("s")
    return sums(df).select(key, exact.alias("estimate"), exact.alias("low"), exact.alias("high"), F.lit(1.0).alias("read_share"))
