"""Hard negatives against a full scoring of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import negatives


def scored(rows, positives, k):
    rows = [(i, y, np.array(v)) for i, y, v in rows if None not in (i, y, v) and None not in v]
    width = max(len(v) for *_, v in rows)
    rows = [(i, y, np.pad(v, (0, width - len(v)))) for i, y, v in rows]
    out = []
    for anchor, label, v in rows:
        if anchor % 10:
            continue
        best = sorted((-int(v @ w), i, y) for i, y, w in rows if i != anchor)
        for p, i, _ in [b for b in best if b[2] == label][:positives]:
            met = [b for b in best if b[2] != label and 30 * -p <= 100 * -b[0] <= 90 * -p][:k]
            out += [(anchor, i, r + 1, j, -p, -s) for r, (s, j, _) in enumerate(met)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [40, 100_000])
@pytest.mark.parametrize("spread", [3, 100])
def test_equals_full_scoring(spark, block_rows, spread):
    r = np.random.default_rng(spread)  # a small spread gives many equal scores
    rows = [(i, int(r.integers(0, 3)), r.integers(-spread, spread, 12).tolist()) for i in range(300)]
    rows += [(300 + i, i % 3, rows[10][2]) for i in range(60)]  # one vector many times
    rows += [(400, None, [1] * 12), (410, 1, None), (420, 1, [None] * 12), (None, 1, [1] * 12), (430, 1, [5, 9]), (440, 2, [0] * 12)]
    table = spark.createDataFrame([(*x, "clash") for x in rows], "id long, label int, vector array<long>, windows string").repartition(4)
    got = negatives.hard_negatives(table, F.col("id") % 10 == 0, 3, 4, block_rows=block_rows).collect()
    assert sorted(map(tuple, got)) == scored(rows, 3, 4)


def test_no_rows_and_no_positives(spark):
    table = spark.createDataFrame([(10, 1, [1, 2]), (20, 2, [1, 2])], "id long, label int, vector array<long>")
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert negatives.hard_negatives(table, F.lit(True)).count() == 0
