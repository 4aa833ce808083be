"""Watching the devices that send messages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from loglens.streaming import sources, state, words
from loglens.workspace import new_run_dir

TOPICS = ("word_lines", "event_bodies")
SILENCE_SECONDS = 7200


def activity_runs(messages: DataFrame, silence: int) -> DataFrame:
    """``device`` and runs (``first``, ``last`` in microseconds, ``n``) of its messages without a
    gap over ``silence`` microseconds, within each Arrow batch.  Runs near each other still
    have to be joined; a busy device thus sends few rows to its state."""

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.sort_values(["device", "at"], ignore_index=True)
            starts = (rows["device"] != rows["device"].shift()) | (rows["at"].diff() > silence)
            yield rows.groupby(np.cumsum(starts.to_numpy())).agg(
                device=("device", "first"), first=("at", "first"), last=("at", "last"), n=("at", "size"))

    return messages.select("device", F.unix_micros("ts").alias("at")).mapInPandas(
        linked, "device string, first long, last long, n long")


class Outages(StatefulProcessor):
    """Silent spans of a device from its runs of activity, which are its state.

    Returns ``silent_from, silent_until, messages`` and ``status`` for each span that is new or has
    changed: ``ended`` ones, the ``open`` one after the last message, which a timer turns
    ``silent`` once it has lasted too long, and those that late messages have made ``void``.
    """

    STATE = "firsts array<long>, lasts array<long>, counts array<long>"
    RESULT = "silent_from long, silent_until long, messages long, status string"
    SPAN = Row("device", "silent_from", "silent_until", "messages", "status")

    def __init__(self, silence: int):
        self.silence = silence

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.runs = handle.getValueState("runs", self.STATE)

    def _due(self, last: int) -> int:
        return (last + self.silence) // 1000 + 1

    @staticmethod
    def _spans(runs: list[tuple]) -> dict[int, tuple]:
        until = [first for first, _, _ in runs[1:]] + [None]
        return {last: (last, end, n, "open" if end is None else "ended") for (_, last, n), end in zip(runs, until)}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = list(zip(*self.runs.get())) if self.runs.exists() else []
        added = [(row["first"], row["last"], row["n"]) for row in rows]
        runs: list[tuple] = []
        for first, last, n in sorted(before + added):
            if runs and first - runs[-1][1] <= self.silence:
                runs[-1] = (runs[-1][0], max(last, runs[-1][1]), runs[-1][2] + n)
            else:
                runs.append((first, last, n))
        self.runs.update(tuple(map(list, zip(*runs))))
        if before:
            self.handle.deleteTimer(self._due(before[-1][1]))
        self.handle.registerTimer(self._due(runs[-1][1]))
        old, new = self._spans(before), self._spans(runs)
        changed = [span for at, span in new.items() if old.get(at) != span]
        changed += [(at, None, 0, "void") for at in old.keys() - new.keys()]
        for span in changed:
            yield self.SPAN(*key, *span)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        _, last, n = list(zip(*self.runs.get()))[-1]
        yield self.SPAN(*key, last, None, n, "silent")

    def close(self) -> None:
        pass


def stream_device_outages(spark: SparkSession, data_dir: str, silence: int = SILENCE_SECONDS, topics=TOPICS,
                          bootstrap_servers: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Spans of more than ``silence`` seconds without a message, per device: when they began
    and ended (null: not yet), and the device's messages since the span before.

    Each message counts once, however often it is delivered, and late ones end, split or void
    the spans they fall into.  While the stream runs, its history names a device as ``silent``
    as soon as other devices' messages show that it has been so for too long.
    """
    run = run_dir or new_run_dir(spark, "device_outages")
    m = words.message_stream(spark, data_dir, topics, bootstrap_servers).where(F.col("msg_key").isNotNull())
    once = state.first_deliveries(m.select(*words.MESSAGE_KEY, "ts", F.col("msg_key").alias("device")), words.MESSAGE_KEY)
    runs = activity_runs(state.with_clock(once, "ts"), silence * 1_000_000)
    spans = state.keyed_state(runs, ["device"], Outages(silence * 1_000_000), f"device string, {Outages.RESULT}", by_row=True)
    found = words.run_update_query(spark, spans, ["device", "silent_from"], ["silent_until", "messages", "status"], run,
                                   output_mode="append")
    # the last message of all is that of the device heard from last
    latest = found.where(F.col("status").isin("open", "silent")).agg(F.max("silent_from")).scalar()
    over = (F.col("status") == "ended") | ((F.col("status") != "void") & (latest - F.col("silent_from") > silence * 1_000_000))
    return found.where(over).select("device", F.timestamp_micros("silent_from").alias("silent_from"),
                                    F.timestamp_micros("silent_until").alias("silent_until"), "messages")


JOBS = ["stream_device_outages"]

REFERENCE_SQL = {
    "stream_device_outages": """
WITH m AS (SELECT DISTINCT ON (topic, part_no, msg_offset) msg_key AS device, ts FROM topic_messages
           WHERE topic IN ('word_lines', 'event_bodies') AND msg_key IS NOT NULL),
n AS (SELECT device, ts, lead(ts) OVER (PARTITION BY device ORDER BY ts) AS next,
             row_number() OVER (PARTITION BY device ORDER BY ts) AS i FROM m),
o AS (SELECT * FROM n WHERE coalesce(next, (SELECT max(ts) FROM m)) - ts > INTERVAL 2 HOUR)
SELECT device, ts AS silent_from, next AS silent_until,
       i - coalesce(lag(i) OVER (PARTITION BY device ORDER BY ts), 0) AS messages
FROM o
"""}
