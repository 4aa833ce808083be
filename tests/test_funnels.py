"""Funnel steps against a search over all chains of events."""

import datetime as dt
import random
from collections import Counter

from loglens.operators import funnels


def test_steps_reached_per_user_and_day(spark):
    r = random.Random(6)
    start = dt.datetime(2026, 3, 2)
    # hours make equal times and waits of exactly a day common
    rows = [(r.choice([1, 2, 3, None]), start + dt.timedelta(hours=r.randint(0, 200)), r.choice("abcx")) for _ in range(400)]
    rows += [(4, start, "a"), (4, start, "b"), (5, start, "a"), (5, start + dt.timedelta(hours=24), "b"), (5, None, "a"), (6, start, None)]
    want = Counter()
    for user in {u for u, *_ in rows if u}:
        own = [(t, k) for u, t, k in rows if u == user and t]
        reached: dict = {}
        for a in [t for t, k in own if k == "a"]:
            steps, clicks = 1, [t for t, k in own if k == "b" and a < t <= a + dt.timedelta(hours=24)]
            if clicks:
                steps = 2 + any(k == "c" and min(clicks) < t <= a + dt.timedelta(hours=24) for t, k in own)
            reached[a.date()] = max(steps, reached.get(a.date(), 0))
        want.update(reached.items())
    df = spark.createDataFrame(rows, "u int, t timestamp, k string")
    got = Counter(map(tuple, funnels.funnel_days(df, "u", "t", "k", ["a", "b", "c"], 86400).collect()))
    assert got == want
