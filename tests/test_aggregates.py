"""User aggregates: error of the quantiles, merging, odd keys, and percentiles of sales."""

import numpy as np
import pytest

from loglens.operators import aggregates


def rank_error(values, share, found):
    values = np.sort(values)
    below, upto = np.searchsorted(values, found, "left") / len(values), np.searchsorted(values, found, "right") / len(values)
    assert below < upto  # it occurs
    return max(0, below - share, share - upto)


@pytest.mark.parametrize("order", ["random", "rising", "equal"])
def test_quantiles_stay_within_their_bound(order):
    r = np.random.default_rng(2)
    values = {"random": r.integers(0, 10**9, 300_000), "rising": np.arange(300_000), "equal": r.integers(0, 3, 300_000)}[order]
    q = aggregates.Quantiles((0.0, 0.01, 0.5, 0.9, 0.99, 1.0), size=256)
    buffers = [q.initialize() for _ in range(7)]
    for i, part in enumerate(np.array_split(values, 500)):
        buffers[i % 7] = q.update(buffers[i % 7], part)
    total = q.initialize()
    for b in buffers:
        total = q.merge(total, b)
    n, *found = q.evaluate(total)
    assert n == len(values) and sum(map(len, total)) <= 256 * len(total)
    assert max(rank_error(values, s, f) for s, f in zip(q.shares, found)) <= len(total) / 256
    assert found == sorted(found)


class Longest:
    """The longest text and the number of texts."""

    def initialize(self):
        return ("", 0)

    def update(self, buffer, values):
        return self.merge(buffer, (max(values, key=len, default=""), len(values)))

    def merge(self, buffer, other):
        return max(buffer[0], other[0], key=len), buffer[1] + other[1]

    def evaluate(self, buffer):
        return f"{buffer[0]} {buffer[1]}"


def test_any_type_of_buffer_and_null_keys(spark):
    rows = [(1, "a"), (1, "abc"), (None, "ab"), (None, None), (2, None)] + [(3, "x" * (i % 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(7)
    got = {r.k: r.longest for r in aggregates.aggregate_by_key(df, ["k"], "v", Longest(), "longest string").collect()}
    assert got == {1: "abc 2", None: "ab 1", 2: " 0", 3: "xxxxxxxx 2000"}
    assert aggregates.aggregate_by_key(df, [], "v", Longest(), "longest string").first()[0] == "xxxxxxxx 2003"
