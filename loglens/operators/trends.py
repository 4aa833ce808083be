"""Period series: totals per key and fixed-length period over a gap-free grid,
with period-to-period change, direction and rolling sums.

Raw rows are first summed per (key, period) -- map-side combined, so a hot key
costs one partial row per task -- and only that small table is expanded into
the grid and windowed.  A window partitioned by key then holds one row per
period, never raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators import ranking


def period_start(ts: Column | str, seconds: int) -> Column:
    """Start of the tumbling ``seconds``-long period holding ``ts``, aligned to
    00:00:00 UTC (independent of the session time zone)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = int(seconds) * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(micros)).cast("long") * F.lit(micros))


def period_totals(df: DataFrame, keys: Sequence[str], ts_col: str, amount_col: str, seconds: int,
                  total_type: str = "decimal(38,2)") -> DataFrame:
    """Sum of ``amount_col`` per key and period (``period_start``)."""
    return (df.groupBy(*keys, period_start(ts_col, seconds).alias("period_start"))
            .agg(F.sum(amount_col).cast(total_type).alias("cur")))


def gap_free_series(totals: DataFrame, keys: Sequence[str], seconds: int, total_type: str = "decimal(38,2)") -> DataFrame:
    """Every period from each key's first period to the last period of the whole
    input, with ``cur`` 0 where the key had no rows and ``first`` marking the key's
    first period.  A null key is a key of its own.

    Each total fills the periods up to the key's next one.  The last period is taken
    over whole rows of ``totals``, so that Spark sums the input once for both uses.
    """
    step = F.expr(f"INTERVAL {int(seconds)} SECONDS")
    last = totals.agg(F.max(F.struct("period_start", *[c for c in totals.columns if c != "period_start"]))
                      .getField("period_start")).scalar()
    w = Window.partitionBy(*keys).orderBy("period_start")
    until = F.coalesce(F.lead("period_start").over(w) - step, last)
    spans = totals.select(*keys, "cur", F.row_number().over(w).alias("_nth"), F.col("period_start").alias("_from"),
                          until.alias("_until"))
    filled = spans.select(*keys, "cur", "_nth", F.posexplode(F.sequence("_from", "_until", step)).alias("_gap", "period_start"))
    return filled.select(*keys, "period_start",
                         F.when(F.col("_gap") == 0, F.coalesce("cur", F.lit(0))).otherwise(F.lit(0)).cast(total_type).alias("cur"),
                         ((F.col("_nth") == 1) & (F.col("_gap") == 0)).alias("first"))


def with_change(series: DataFrame, keys: Sequence[str], first_sight_prev: str = "zero") -> DataFrame:
    """Add ``prev`` (the previous period's ``cur``), ``change`` and ``direction``
    (+1 when ``change > 0``, otherwise -1: no change counts as a fall).

    ``first_sight_prev`` chooses ``prev`` at a key's first period: ``"zero"``
    or ``"same"`` (prev = cur, so the first period shows no change).
    """
    w = Window.partitionBy(*keys).orderBy("period_start")
    lagged = F.lag("cur", 1).over(w)
    dtype = series.schema["cur"].dataType.simpleString()
    first_prev = F.lit(0).cast(dtype) if first_sight_prev == "zero" else F.col("cur")
    prev = F.when(F.col("first"), first_prev).otherwise(lagged).cast(dtype)
    return with_direction(series.withColumn("prev", prev))


def with_direction(series: DataFrame) -> DataFrame:
    """Add ``change`` and ``direction`` to rows that have ``cur`` and ``prev``."""
    out = series.withColumn("change", (F.col("cur") - F.col("prev")).cast(series.schema["cur"].dataType))
    return out.withColumn("direction", F.when(F.col("change") > 0, F.lit(1)).otherwise(F.lit(-1)))


def rolling_pair(df: DataFrame, keys: Sequence[str], cols: dict[str, str]) -> DataFrame:
    """For each ``out: src`` pair, ``out = src(t) + src(t-1)``, the earlier term 0
    at a key's first period."""
    w = Window.partitionBy(*keys).orderBy("period_start")
    out = df
    for name, src in cols.items():
        dtype = df.schema[src].dataType.simpleString()
        before = F.when(F.col("first"), F.lit(0)).otherwise(F.lag(src, 1).over(w))
        out = out.withColumn(name, (F.col(src) + F.coalesce(before, F.lit(0))).cast(dtype))
    return out


def three_way_trend(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Validator view: ``cumulative`` total since the key's first period; ``sign``
    1 at first sight, then +1/0/-1 as ``cur`` rises, stays or falls; ``score``
    the sum of the last two signs."""
    w = Window.partitionBy(*keys).orderBy("period_start")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dtype = series.schema["cur"].dataType.simpleString()
    out = series.withColumn("cumulative", F.sum("cur").over(running).cast(dtype))
    sign = F.when(F.col("first"), F.lit(1)).otherwise(F.signum(F.col("cur") - F.lag("cur", 1).over(w)).cast("int"))
    out = out.withColumn("sign", sign.cast("int"))
    before = F.when(F.col("first"), F.lit(0)).otherwise(F.lag("sign", 1).over(w))
    return out.withColumn("score", (F.col("sign") + before).cast("int"))


def top_rises(counts: DataFrame, key: str, period: str, count: str, length: int, n: int, first: int, last: int) -> DataFrame:
    """For every ``end`` from ``first`` to ``last``, the ``n`` keys whose counts rose most: those of
    the ``length`` whole-numbered periods before ``end`` (``recent``) against as many before these
    (``before``).  Only a ``rise`` above 0 counts, ties go to the smaller key.  Rows of ``counts`` add up.

    A key's rise changes only where a count comes in, gets old or drops out, and is kept as one row
    for all ends in between.  Each such stretch is covered by two, perhaps overlapping, whose length is a
    power of two.  Of those with the same place and length only the ``n`` best matter, so few
    rows are left when they are spread over their ends.
    """
    c, at = F.col(count), F.col(period) + 1
    zero = F.lit(0).cast("long")
    changes = F.inline(F.array(*[F.struct((at + age).alias("start"), recent.cast("long").alias("recent"), before.cast("long").alias("before"))
                                 for age, recent, before in ((0, c, zero), (length, -c, c), (2 * length, zero, -c))]))
    # all steps up to the best stretches use this one exchange
    steps = counts.repartition(key).select(key, changes).groupBy(key, "start").agg(F.sum("recent").alias("recent"), F.sum("before").alias("before"))
    so_far = Window.partitionBy(key).orderBy("start")
    levels = steps.select(key, "start", F.lead("start").over(so_far).alias("stop"), F.sum("recent").over(so_far).alias("recent"),
                          F.sum("before").over(so_far).alias("before"))
    rising = levels.withColumn("rise", F.col("recent") - F.col("before")).where("rise > 0")
    sized = rising.withColumn("size", F.expr("shiftleft(1L, length(bin(stop - start)) - 1)"))
    stretches = sized.withColumn("start", F.explode(F.array_distinct(F.array("start", F.col("stop") - F.col("size"))))).drop("stop")
    order = [F.col("rise").desc(), F.col(key)]
    best = ranking.top_n_per_group(stretches, ["start", "size"], order, n)
    ends = best.select(F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("end"), key, "recent", "before", "rise")
    return ranking.top_n_per_group(ends.where(F.col("end").between(first, last)).distinct(), ["end"], order, n)
