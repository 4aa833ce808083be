"""State that a stream keeps for each key in its checkpoint.

A :class:`~pyspark.sql.streaming.StatefulProcessor` holds typed state per key and may set
timers, which fire once the stream's clock, the latest event time read, has passed them.
So a key is also served when it has no new rows.  The state lives in RocksDB next to the
executors, with its changes in the checkpoint, and a restarted stream goes on from there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from loglens.operators import trends


def with_clock(stream: DataFrame, ts_col: str) -> DataFrame:
    """Let ``ts_col`` drive the timers of a keyed state further down.

    The column is passed on as a plain timestamp, which keeps Spark from dropping rows that
    come late: they reach the state of their key however late they are.
    """
    plain = F.timestamp_micros(F.unix_micros(ts_col)).alias(ts_col)
    return stream.withWatermark(ts_col, "0 seconds").select(*[plain if c == ts_col else c for c in stream.columns])


def first_deliveries(stream: DataFrame, key: Sequence[str], horizon: str | None = None) -> DataFrame:
    """Rows whose ``key`` hasn't come before, in this batch or an earlier one.

    The keys are state in the checkpoint, looked up one by one, so no batch reads what earlier
    ones wrote.  They are kept for ever, or with a ``horizon`` for that time after they came: a
    copy that comes later counts again, but no row is lost for being old.
    """
    if horizon is None:
        return stream.dropDuplicates(list(key))
    arrived = stream.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", horizon)
    return arrived.dropDuplicatesWithinWatermark(list(key)).drop("_arrived")


def keyed_state(stream: DataFrame, keys: Sequence[str | Column], processor: StatefulProcessor, schema: StructType | str,
                by_row: bool = False) -> DataFrame:
    """Rows that ``processor`` returns for the new rows and the expired timers of each key.

    A processor takes and returns pandas frames, or single rows if ``by_row``: for many keys
    with few rows each, building a frame per key costs far more than the work on it.
    """
    grouped = stream.groupBy(*keys)
    transform = grouped.transformWithState if by_row else grouped.transformWithStateInPandas
    return transform(processor, schema, "Append", "EventTime")


def partial_sums(stream: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Sums of ``value`` per ``keys`` within each Arrow batch, so that a key with a large
    part of all rows sends few of them to its state.  They still have to be added up."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch]).group_by(list(keys)).aggregate([(value, "sum")])
            yield from table.select([*keys, f"{value}_sum"]).rename_columns([*keys, value]).cast(batch.schema).to_batches()

    rows = stream.select(*keys, value)
    return rows.mapInArrow(summed, rows.schema)


class PeriodTotals(StatefulProcessor):
    """Totals of each period of a key without gaps, from rows ``period`` (start in seconds)
    and ``amount``.

    Returns ``period``, ``cur`` and ``prev``, the total of the period before (null in the
    key's first), for every period that is new or has changed.  A key without new rows has
    zeros up to the stream's clock.  State is one short array per hour and key.
    """

    HOUR = 3600
    STATE, RESULT = "totals array<decimal(38,2)>", "period long, cur decimal(38,2), prev decimal(38,2)"

    def __init__(self, seconds: int):
        if self.HOUR % seconds:
            raise ValueError("an hour must hold a whole number of periods")
        self.seconds = seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.span = handle.getValueState("span", "first long, last long")
        self.hours = handle.getMapState("hours", "hour long", self.STATE)

    def _hour(self, period: int) -> int:
        return period - period % self.HOUR

    def _load(self, hours: dict[int, list[Decimal]], period: int) -> list[Decimal]:
        hour = self._hour(period)
        if hour not in hours:
            stored = self.hours.getValue((hour,)) if self.hours.containsKey((hour,)) else None
            hours[hour] = list(stored[0]) if stored else [Decimal(0)] * (self.HOUR // self.seconds)
        return hours[hour]

    def _report(self, key: tuple, periods: set[int], first: int, last: int, hours: dict[int, list[Decimal]]) -> Iterator[pd.DataFrame]:
        total = lambda p: self._load(hours, p)[p % self.HOUR // self.seconds]
        rows = [(*key, p, total(p), total(p - self.seconds) if p > first else None) for p in sorted(periods) if first <= p <= last]
        self.span.update((first, last))
        self.handle.registerTimer((last + self.seconds) * 1000)
        if rows:
            yield pd.DataFrame(rows)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        added: dict[int, Decimal] = {}
        for batch in rows:
            for period, amount in zip(batch["period"], batch["amount"]):
                added[period] = added.get(period, Decimal(0)) + amount
        hours: dict[int, list[Decimal]] = {}
        for period, amount in added.items():
            self._load(hours, period)[period % self.HOUR // self.seconds] += amount
        for hour, totals in hours.items():
            self.hours.updateValue((hour,), (totals,))
        first, last = min(added), max(added)
        changed = set(added) | {p + self.seconds for p in added}
        if self.span.exists():
            old_first, old_last = self.span.get()
            self.handle.deleteTimer((old_last + self.seconds) * 1000)
            changed |= set(range(first, old_first + 1, self.seconds)) | set(range(old_last, last + 1, self.seconds))
            first, last = min(first, old_first), max(last, old_last)
        else:
            changed |= set(range(first, last + 1, self.seconds))
        yield from self._report(key, changed, first, last, hours)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        first, last = self.span.get()
        now = timerValues.getCurrentWatermarkInMs() // 1000
        reached = max(last, now - now % self.seconds)
        yield from self._report(key, set(range(last + self.seconds, reached + 1, self.seconds)), first, reached, {})

    def close(self) -> None:
        pass


def period_series(stream: DataFrame, key: str, ts_col: str, amount: str, seconds: int) -> DataFrame:
    """Gap-free totals per ``key`` and period as they change: ``key, period_start, cur, prev``."""
    period = F.unix_seconds(trends.period_start(ts_col, seconds)).alias("period")
    rows = with_clock(stream, ts_col).select(key, period, F.col(amount).cast("decimal(38,2)").alias("amount"))
    schema = f"{stream.select(key).schema[0].name} {stream.schema[key].dataType.simpleString()}, {PeriodTotals.RESULT}"
    totals = keyed_state(partial_sums(rows, [key, "period"], "amount"), [key], PeriodTotals(seconds), schema)
    return totals.select(key, F.timestamp_seconds("period").alias("period_start"), "cur", "prev")
