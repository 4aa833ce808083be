"""Sliding counts that are moved on instead of counted again."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from loglens.operators import trends
from loglens.streaming import state


class SlidingCounts(StatefulProcessor):
    """Counts of words over sliding windows, from rows ``period`` (start in seconds), ``word``
    and ``n``.

    To get a window from the one before, the period that arrives is added and the one that has
    left is taken off.  State is the periods of the last window, whatever the length of the
    stream.  Returned counts add up per ``window_end`` and ``word``: a late row only adds its
    own to the windows that were returned before it came.  A timer brings words that stay
    away up to the stream's clock.
    """

    STATE = "reached long, periods array<long>, words array<string>, counts array<long>"
    RESULT = "window_end long, word string, n long"

    def __init__(self, length: int, slide: int):
        if length % slide:
            raise ValueError("the window length must be a multiple of its slide")
        self.length, self.slide = length, slide

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.window = handle.getValueState("window", self.STATE)

    def _load(self) -> tuple[int | None, dict[int, Counter]]:
        if not self.window.exists():
            return None, {}
        reached, *rows = self.window.get()
        periods: dict[int, Counter] = {}
        for period, word, n in zip(*rows):
            periods.setdefault(period, Counter())[word] = n
        return reached, periods

    def _move(self, key: tuple, periods: dict[int, Counter], reached: int, until: int, out: list[tuple]) -> Iterator[pd.DataFrame]:
        """Windows that end after ``reached``, up to ``until``."""
        total: Counter = Counter()
        for period, counts in periods.items():
            if reached - self.length <= period < reached:
                total.update(counts)
        end = reached
        while end < until:
            end += self.slide
            if not total:  # nothing changes before the next period with words
                end = max(end, min((p for p in periods if p >= end - self.slide), default=until) + self.slide)
                if end > until:
                    break
            total.update(periods.get(end - self.slide, ()))
            for word, n in periods.get(end - self.slide - self.length, {}).items():
                total[word] -= n
                if not total[word]:
                    del total[word]
            out += [(*key, end, word, n) for word, n in total.items()]
        rows = [(p, word, n) for p, counts in periods.items() if p > until - self.length for word, n in counts.items()]
        self.window.update((until, *map(list, zip(*rows))) if rows else (until, [], [], []))
        if rows:
            self.handle.registerTimer(until * 1000)
        if out:
            yield pd.DataFrame(out)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        reached, periods = self._load()
        if periods:
            self.handle.deleteTimer(reached * 1000)
        added: Counter = Counter()
        for batch in rows:
            for period, word, n in zip(batch["period"].tolist(), batch["word"], batch["n"].tolist()):
                added[period, word] += n
        reached = min(p for p, _ in added) if reached is None else reached
        out = []
        for (period, word), n in added.items():
            periods.setdefault(period, Counter())[word] += n
            out += [(*key, end, word, n) for end in range(period + self.slide, min(period + self.length, reached) + 1, self.slide)]
        yield from self._move(key, periods, reached, max(reached, max(periods) + self.slide), out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        reached, periods = self._load()
        now = timerValues.getCurrentWatermarkInMs() // 1000
        yield from self._move(key, periods, reached, max(reached, now - now % self.slide + self.slide), [])

    def close(self) -> None:
        pass


def sliding_word_counts(lines: DataFrame, ts_col: str, words, length: int, slide: int, parts: int = 64) -> DataFrame:
    """``window_end, word, n`` of a stream of lines, to be added up.  ``words`` is the column
    expression of a line's words.  Words share their state in ``parts`` groups, and are counted
    before they reach it."""
    period = F.unix_seconds(trends.period_start(ts_col, slide)).alias("period")
    each = state.with_clock(lines, ts_col).select(period, F.explode(words).alias("word"))
    rows = each.select(F.pmod(F.xxhash64("word"), F.lit(parts)).cast("int").alias("part"), "period", "word", F.lit(1).cast("long").alias("n"))
    counts = state.keyed_state(state.partial_sums(rows, ["part", "period", "word"], "n"), ["part"], SlidingCounts(length, slide),
                               f"part int, {SlidingCounts.RESULT}")
    return counts.select(F.timestamp_seconds("window_end").alias("window_end"), "word", "n")
