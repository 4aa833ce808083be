"""Top-N operators.

Bounded top-k is planned so that no task sees a whole group:

* global top-n is ``orderBy(...).limit(n)``, which Spark runs as
  ``TakeOrderedAndProject`` (a heap of n rows per partition, then a merge);
* top-n per group uses ``row_number() <= n``, which Spark plans with a
  partial ``WindowGroupLimit`` before the shuffle, so a hot group only ships
  n rows from each upstream partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column | str], n: int, pos_col: str | None = "pos") -> DataFrame:
    """The first ``n`` rows under ``order`` (duplicates kept), with a 1-based position."""
    head = df.orderBy(*order).limit(n)
    if pos_col is None:
        return head
    # The window runs over at most n rows, already reduced to one partition.
    return head.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Each group's first ``n`` rows under ``order``; exactly n when the group has
    that many (``row_number``, not ``rank``), with the position in ``rank_col``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def group_top_values(df: DataFrame, group_cols: Sequence[str], value_col: str, n: int,
                     out_col: str = "top") -> DataFrame:
    """Per group, an array of its ``n`` largest non-null values in descending order,
    equal values kept as separate elements."""
    kept = top_n_per_group(df.where(F.col(value_col).isNotNull()), group_cols,
                           [F.col(value_col).desc()], n, "_r")
    return (kept.groupBy(*group_cols)
            .agg(F.sort_array(F.collect_list(value_col), asc=False).alias(out_col)))


def frequency_ranking(df: DataFrame, value_col: str, count_col: str = "n") -> DataFrame:
    """Count each value; callers order or index by count descending."""
    return df.groupBy(value_col).agg(F.count(F.lit(1)).alias(count_col))
