"""Order statistics without a global sort: histograms, running totals, k-th
smallest value and the exact median.

Selection works in two radix steps on 32-bit integers:

1. count values per high half (``value >> 16``): at most 65,536 buckets,
   whatever the data size; a running total over that small table finds the
   bucket that holds each wanted rank;
2. count the distinct values of only those buckets (again at most 65,536 each)
   and walk their running total to the exact value.

Both tables are bounded by construction, so the one window without a
partition and the broadcasts below never grow with the data.  Nothing is
collected to the driver; the result is one lazy plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RADIX_BITS = 16


def histogram(df: DataFrame, value_col: str, width: int, bucket_col: str = "bucket",
              count_col: str = "n") -> DataFrame:
    """Number of values per fixed-width bucket (``value div width``, truncated
    toward zero); empty buckets give no row."""
    if width < 1:
        raise ValueError("width must be a positive integer")
    b = F.expr(f"cast(`{value_col}` as bigint) div {int(width)}")
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(b.alias(bucket_col)).agg(F.count(F.lit(1)).alias(count_col)))


def running_total_int_key(df: DataFrame, key_col: str, value_col: str, out_col: str,
                          block_bits: int = RADIX_BITS) -> DataFrame:
    """Running total of ``value_col`` over ascending integer ``key_col``.

    Keys are grouped into blocks of ``2**block_bits`` consecutive keys.  The
    running total inside a block is a window partitioned by block (spread over
    tasks); block totals get their own running total, and the two add up.  For
    keys drawn from a 32-bit range there are at most ``2**(32 - block_bits)``
    blocks, so the block table stays small.
    """
    block = F.shiftright(F.col(key_col), block_bits)
    with_block = df.withColumn("_ll_block", block)
    inner = with_block.withColumn(
        "_ll_inner", F.sum(value_col).over(
            Window.partitionBy("_ll_block").orderBy(key_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = with_block.groupBy("_ll_block").agg(F.sum(value_col).alias("_ll_bt"))
    before = totals.select("_ll_block", F.coalesce(F.sum("_ll_bt").over(
        Window.orderBy("_ll_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_ll_before"))
    joined = inner.join(F.broadcast(before), "_ll_block")
    return joined.withColumn(out_col, (F.col("_ll_before") + F.col("_ll_inner")).cast("long")) \
        .drop("_ll_block", "_ll_inner", "_ll_before")


def kth_values(values: DataFrame, value_col: str,
               ranks_of: Callable[[DataFrame], DataFrame], rank_col: str = "r") -> DataFrame:
    """The ``rank_col``-th smallest value (1-based, repeats counted) of the
    32-bit integers in ``value_col``, for each row of a small ranks table.

    ``ranks_of`` receives a one-row table with the value count ``n`` (taken
    from the bucket histogram, so the input is not scanned for it) and returns
    the ranks table.  The result is that table with a ``value`` column, null
    where the rank is out of range.
    """
    v = values.select(F.col(value_col).cast("long").alias("_v")).where(F.col("_v").isNotNull())
    hi = F.shiftright("_v", RADIX_BITS)
    hist = v.groupBy(hi.alias("_b")).agg(F.count(F.lit(1)).alias("_c"))
    ranks = ranks_of(hist.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n")))
    # at most 2**16 buckets: a single-task window over a bounded table
    cum = hist.withColumn("_hi", F.sum("_c").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    cum = cum.withColumn("_lo", F.col("_hi") - F.col("_c"))
    located = ranks.join(F.broadcast(cum), (F.col(rank_col) > F.col("_lo")) & (F.col(rank_col) <= F.col("_hi")),
                         "left")
    wanted = located.where(F.col("_b").isNotNull()).select("_b").distinct()
    # one row per wanted rank at most: a bounded broadcast
    inside = v.join(F.broadcast(wanted), hi == F.col("_b"))
    per_value = inside.groupBy("_b", "_v").agg(F.count(F.lit(1)).alias("_vc"))
    per_value = per_value.withColumn("_vhi", F.sum("_vc").over(
        Window.partitionBy("_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_value = per_value.withColumn("_vlo", F.col("_vhi") - F.col("_vc")).withColumnRenamed("_b", "_vb")
    offset = F.col(rank_col) - F.col("_lo")
    matched = located.join(per_value, (F.col("_b") == F.col("_vb")) & (offset > F.col("_vlo"))
                           & (offset <= F.col("_vhi")), "left")
    return matched.select(*ranks.columns, F.col("_v").alias("value"))


def median(values: DataFrame, value_col: str) -> DataFrame:
    """Exact median of 32-bit integers (nulls ignored) and the value count ``n``.

    Odd counts give the middle value; even counts the mean of the two middle
    values, averaged as doubles so nothing overflows.  Null for no values.
    """
    def middle_ranks(n: DataFrame) -> DataFrame:
        return n.select("n", F.explode(F.array(F.expr("(n + 1) div 2"), F.expr("n div 2 + 1"))).alias("r"))

    picked = kth_values(values, value_col, middle_ranks)
    return picked.groupBy().agg(F.avg(F.col("value").cast("double")).alias("median"),
                                F.max("n").cast("long").alias("n"))


def median_of_longs(values: DataFrame, value_col: str) -> DataFrame:
    """Exact median of 64-bit integers (nulls ignored) and their count ``n``.

    Repeated values are counted first; a running total over the counts then finds the
    middle ranks.  One task sees a row per occupied block of 65,536 consecutive values,
    which suits values that lie together, such as prices in cents.
    """
    counts = values.where(F.col(value_col).isNotNull()).groupBy(F.col(value_col).cast("long").alias("v")).agg(
        F.count(F.lit(1)).alias("c"))
    n = F.coalesce(counts.agg(F.sum("c")).scalar(), F.lit(0))
    upto = running_total_int_key(counts, "v", "c", "upto").withColumn("n", n)
    holds = lambda rank: (F.col("upto") >= rank) & (F.col("upto") - F.col("c") < rank)
    middle = F.array(*[F.when(holds(F.expr(rank)), F.col("v").cast("double")) for rank in ("(n + 1) div 2", "n div 2 + 1")])
    return upto.select(F.explode(middle).alias("v"), "n").agg(
        F.avg("v").alias("median"), F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("n"))


def kth_smallest(values: DataFrame, value_col: str, k: int | None = None) -> DataFrame:
    """The k-th smallest value (1-based, repeats counted); by default the first
    decile ``k = (n + 9) div 10``.  Null when ``k`` is outside ``1..n``."""
    def rank_k(n: DataFrame) -> DataFrame:
        kexpr = F.lit(k).cast("long") if k is not None else F.expr("(n + 9) div 10")
        return n.select(kexpr.alias("r"))

    picked = kth_values(values, value_col, rank_k)
    return picked.select(F.col("r").alias("k"), F.col("value").cast("long").alias("value"))
