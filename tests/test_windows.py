"""Sliding counts moved on batch by batch against a recount, without Spark."""

import random
from collections import Counter
from types import SimpleNamespace

import pandas as pd

from loglens.streaming.windows import SlidingCounts


class Handle:
    """Holds the one state value and the timers."""

    def __init__(self):
        self.value, self.timers = None, set()

    def getValueState(self, name, schema):
        return SimpleNamespace(exists=lambda: self.value is not None, get=lambda: self.value, update=lambda v: setattr(self, "value", v))

    def registerTimer(self, at):
        self.timers.add(at)

    def deleteTimer(self, at):
        self.timers.remove(at)


def test_moved_windows_equal_a_recount_and_state_stays_small():
    r = random.Random(1)
    rows, found, clock = [], Counter(), 0
    handle, counts = Handle(), SlidingCounts(90, 30)
    counts.init(handle)

    def keep(frames):
        for frame in frames:
            for _, end, word, n in frame.itertuples(index=False):
                assert n > 0
                found[end, word] += n

    for batch in range(400):
        late = batch % 7 == 3
        new = [(30 * max(0, batch * 4 - r.choice([0, 0, 1, 5, 300 if late else 1])), r.choice("abcde")) for _ in range(r.choice([1, 6]))]
        rows += new
        keep(counts.handleInputRows((0,), iter([pd.DataFrame([(p, w, 1) for p, w in new], columns=["period", "word", "n"])]), None))
        clock = max(clock, *(p for p, _ in new))
        for at in [t for t in handle.timers if t <= clock * 1000]:
            handle.timers.remove(at)
            keep(counts.handleExpiredTimer((0,), SimpleNamespace(getCurrentWatermarkInMs=lambda: clock * 1000), None))
        assert len(handle.value[1]) <= 3 * 5 and len(handle.timers) <= 1
    want = Counter((end, w) for p, w in rows for end in (p + 30, p + 60, p + 90) if end <= clock + 30)
    assert found == want
