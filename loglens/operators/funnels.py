"""Funnels: how far users get through steps that must follow each other in time."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DAY = 86_400_000_000


class FunnelDays:
    """Table function over the events of one user: per day with a first step, how many steps
    were reached from it.

    Events come in order of time, and at the same time the later steps come first, as they
    follow only what was before.  For each step and day it is enough to know the latest first
    step from which the step was reached; days that are too old for a further step are
    returned and forgotten, so a user's history can be of any length.
    """

    def __init__(self) -> None:
        self.latest: dict[int, list[int]] = {}  # per day, by step: time of the first step
        self.within = 0

    def eval(self, row) -> Iterator[tuple[int, int]]:
        at, step, steps, self.within = row["at"], row["step"], row["steps"], row["within"]
        while self.latest and (day := min(self.latest)) < (at - self.within) // _DAY:
            yield day, self._reached(day)
        if step == 0:
            self.latest.setdefault(at // _DAY, [-1 << 63] * steps)[0] = at
            return
        for latest in self.latest.values():
            if latest[step - 1] >= at - self.within:
                latest[step] = max(latest[step], latest[step - 1])

    def _reached(self, day: int) -> int:
        return sum(t > -1 << 63 for t in self.latest.pop(day))

    def terminate(self) -> Iterator[tuple[int, int]]:
        for day in sorted(self.latest):
            yield day, self._reached(day)


def funnel_days(events: DataFrame, user: str, ts_col: str, kind: str, steps: list[str], within_seconds: int) -> DataFrame:
    """``event_date`` (UTC) and ``reached``, the number of steps, for every user and date with the
    first of ``steps``.  Each step must be later than the one before it and at most
    ``within_seconds`` after the first; other events in between don't matter."""
    if len(set(steps)) < len(steps):
        raise ValueError("a funnel's steps must differ")
    spark = events.sparkSession
    spark.udtf.register("funnel_days", F.udtf(FunnelDays, returnType="day int, reached int"))
    rows = events.where(F.col(kind).isin(steps) & F.col(user).isNotNull() & F.col(ts_col).isNotNull()).select(
        F.col(user).alias("user"), F.unix_micros(ts_col).alias("at"),
        (F.array_position(F.array(*map(F.lit, steps)), F.col(kind)) - 1).cast("int").alias("step"),
        F.lit(len(steps)).alias("steps"), F.lit(within_seconds * 1_000_000).cast("long").alias("within"))
    return spark.sql("""
        SELECT date_from_unix_date(day) AS event_date, reached
        FROM funnel_days(TABLE(SELECT * FROM {rows}) PARTITION BY user ORDER BY (at, step DESC))""", rows=rows)
