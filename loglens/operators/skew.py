"""Keys that hold a large share of all rows, and joins that aren't held up by them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """``key, share``: every key that holds at least ``min_share`` of the rows, found in one
    pass without counting each key.  Null is no key.

    A summary of fixed size per task counts the keys and is merged.  No key at or above
    ``min_share`` is missed; shares are too high by half of ``min_share`` at most, so keys
    slightly below it may be among the ``2 / min_share`` rows.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    most, tracked = math.ceil(2 / min_share), math.ceil(8 / min_share)
    counted = df.select(F.col(key).alias("k")).where("k IS NOT NULL").agg(
        F.expr(f"approx_top_k(k, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("rows"))
    return (counted.select("rows", F.explode("top").alias("t")).select(F.col("t.item").alias(key), (F.col("t.count") / F.col("rows")).alias("share"))
            .where(F.col("share") >= min_share))


def split_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner", min_share: float = 0.01) -> DataFrame:
    """Join on ``key`` as usual (``inner`` or ``left``), with the frequent keys of ``left``
    dealt over as many tasks as their share asks for.

    ``right``'s rows of those keys are repeated for each of these tasks, so ``right`` should
    hold few rows per key.  ``left`` is read twice; store it if it is costly.  Rows without
    a key, which a left join keeps, are spread over all tasks.
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins can be split")
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = F.ceil(F.col("share") * tasks).cast("int").alias("_ll_parts")
    # at most 2 / min_share rows, whatever the size of the input
    frequent = F.broadcast(frequent_keys(left, key, min_share).select(key, parts))
    # the same for a row when its task runs again, but not for all copies of a row
    spread = F.xxhash64(*left.columns) + F.spark_partition_id()
    many = F.when(F.col(key).isNull(), tasks).otherwise(F.coalesce("_ll_parts", F.lit(1)))
    dealt = left.withColumn("_ll_spread", spread).join(frequent, key, "left").withColumn("_ll_part", F.pmod("_ll_spread", many).cast("int"))
    repeated = right.join(frequent, key, "left").withColumn(
        "_ll_part", F.explode(F.sequence(F.lit(0), F.coalesce("_ll_parts", F.lit(1)) - 1)))
    joined = dealt.drop("_ll_parts", "_ll_spread").join(repeated.drop("_ll_parts"), [key, "_ll_part"], how)
    return joined.drop("_ll_part")
