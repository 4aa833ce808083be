"""Positional operators: consecutive row indexes, unique ids, pagination and zip.

A window with no ``PARTITION BY`` runs in a single task, so a global index is
built the distributed way instead:

1. identical rows collapse into one row with a count (a hot value that holds a
   third of the table becomes one row);
2. the collapsed rows are range-partitioned and sorted by the order keys,
   and checkpointed once so every later step sees the same partitions;
3. each partition computes local start positions (an exclusive running sum of
   counts) in one vectorized pass;
4. the per-partition totals -- one row per partition, so a proven small
   table, counted from the same range partitions -- are turned into offsets
   and broadcast back;
5. every collapsed row expands into its ``count`` consecutive indexes, in
   chunks that are shuffled before the final expansion, so a hot value is
   spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loglens.workspace import work_root

_PID = "_ll_pid"
_N = "_ll_n"
_LOCAL = "_ll_local"


def _local_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exclusive running sum of the counts within one sorted partition."""
    from pyspark import TaskContext

    pid = TaskContext.get().partitionId()
    running = 0
    for batch in batches:
        counts = batch[_N].astype("int64")
        csum = counts.cumsum()
        batch[_LOCAL] = csum - counts + running
        batch[_PID] = pid
        running += int(csum.iloc[-1]) if len(csum) else 0
        yield batch


def row_index(df: DataFrame, order: Sequence[Column | str], idx_col: str = "idx", start: int = 0,
              num_partitions: int | None = None, chunk_rows: int = 1_000_000,
              distinct_rows: bool = False) -> DataFrame:
    """Give every row a consecutive index ``start, start+1, ...`` in ``order``.

    Rows that are equal in every column take consecutive indexes in an
    unspecified order (they cannot be told apart).  Rows that tie on ``order``
    but differ elsewhere are ordered by their remaining columns, so the result
    is repeatable.

    With ``distinct_rows=True`` the caller promises that no two rows are equal
    (for example a unique key is among the columns); the collapse and the
    chunked expansion are then skipped, saving two shuffles.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    order_exprs = [F.col(o) if isinstance(o, str) else o for o in order]
    ties = [F.col(c).asc_nulls_first() for c in cols]

    if distinct_rows:
        collapsed = df.withColumn(_N, F.lit(1).cast("long"))
    else:
        collapsed = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_N))
    # Range bounds are sampled from the input, whose row order may differ from
    # one evaluation to the next; the partitioned rows are therefore
    # checkpointed once (into the shared checkpoint folder) so the offsets and
    # the positioned rows below come from the very same partitions.
    work_root(spark)
    ranged = (collapsed.repartitionByRange(parts, *order_exprs, *ties)
              .sortWithinPartitions(*order_exprs, *ties).checkpoint(eager=True))
    schema = StructType(collapsed.schema.fields + [StructField(_LOCAL, LongType()), StructField(_PID, LongType())])
    local = ranged.mapInPandas(_local_starts, schema)

    # per-partition totals straight from the stored range partitions, so the
    # Python pass runs once
    totals = ranged.groupBy(F.spark_partition_id().cast("long").alias(_PID)).agg(F.sum(_N).alias("_ll_total"))
    offsets = totals.select(
        _PID,
        F.coalesce(F.sum("_ll_total").over(
            Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_ll_off"))
    # one row per partition: a bounded broadcast
    placed = local.join(F.broadcast(offsets), _PID).withColumn(
        "_ll_first", F.col("_ll_off") + F.col(_LOCAL) + F.lit(start))

    if distinct_rows:
        return placed.select(F.col("_ll_first").alias(idx_col), *cols)
    chunked = (placed
               .withColumn("_ll_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                             F.floor((F.col(_N) - 1) / chunk_rows).cast("long"))))
               .withColumn("_ll_lo", F.col("_ll_chunk") * chunk_rows)
               .withColumn("_ll_hi", F.least(F.col(_N), F.col("_ll_lo") + chunk_rows) - 1))
    spread = chunked.repartition(parts, *[F.col(c) for c in cols], F.col("_ll_chunk"))
    expanded = spread.withColumn("_ll_k", F.explode(F.sequence(F.col("_ll_lo"), F.col("_ll_hi"))))
    return expanded.select((F.col("_ll_first") + F.col("_ll_k")).alias(idx_col), *cols)


def unique_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Tag each row with a distinct non-negative 64-bit id, computed without a
    shuffle; ids have gaps and depend on the partitioning."""
    return df.withColumn(id_col, F.monotonically_increasing_id())


def page(df: DataFrame, order: Sequence[Column | str], start: int, size: int, pos_col: str = "pos",
         take_limit: int = 100_000, distinct_rows: bool = False) -> DataFrame:
    """Rows at 1-based positions ``start .. start+size-1`` under ``order``.

    Shallow pages use a bounded ordered take (``TakeOrderedAndProject`` keeps
    ``start+size-1`` rows per partition); deep pages fall back to the
    distributed :func:`row_index`, whose cost does not grow with ``start``.
    """
    if start < 1 or size < 1:
        return df.limit(0).select(F.lit(None).cast("long").alias(pos_col), *df.columns)
    end = start + size - 1
    order = [*order, *df.columns]  # tied rows keep one order, whichever way finds them
    if end <= take_limit:
        head = df.orderBy(*order).limit(end)
        ranked = head.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
        return ranked.where(F.col(pos_col) >= start).select(pos_col, *df.columns)
    indexed = row_index(df, order, pos_col, start=1, distinct_rows=distinct_rows)
    return indexed.where(F.col(pos_col).between(start, end))


def zip_rows(left: DataFrame, right: DataFrame, left_order: Sequence[Column | str],
             right_order: Sequence[Column | str], idx_col: str = "i") -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` (each side in
    its own order).  Unequal lengths raise an error when the result is computed."""
    li = row_index(left, left_order, idx_col)
    ri = row_index(right, right_order, idx_col)
    lcols = [F.col(f"l.{c}").alias(c) for c in left.columns]
    rcols = [F.col(f"r.{c}").alias(c) for c in right.columns]
    joined = li.alias("l").join(ri.alias("r"), F.col(f"l.{idx_col}") == F.col(f"r.{idx_col}"), "full_outer")
    idx = F.coalesce(F.col(f"l.{idx_col}"), F.col(f"r.{idx_col}"))
    check = F.when(F.col(f"l.{idx_col}").isNull() | F.col(f"r.{idx_col}").isNull(),
                   F.raise_error(F.lit("zip_rows: the two sides have different lengths")))
    # the check is folded into the index so that it cannot be pruned away
    return joined.select(F.coalesce(check.cast("long"), idx).alias(idx_col), *lcols, *rcols)
