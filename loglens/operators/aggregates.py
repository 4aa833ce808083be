"""Aggregates written by users: a buffer that is begun, updated, merged and evaluated.

Each task folds its rows into one buffer per key, and buffers are merged in two rounds, first
within parts of a key and then for the key.  So a key that holds a large share of all rows
costs no task more than a few buffers, and no group of rows is ever collected.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType

_ROUND = 64
_HELD_KEYS = 5_000


class Aggregate(Protocol):
    """What a user writes.  Buffers can be of any type that can be pickled."""

    def initialize(self) -> Any: ...

    def update(self, buffer: Any, values: np.ndarray) -> Any:
        """Add the values of some rows; nulls are left out before."""

    def merge(self, buffer: Any, other: Any) -> Any: ...

    def evaluate(self, buffer: Any) -> Any: ...


def partial_buffers(df: DataFrame, keys: Sequence[str], value: str, aggregate: Aggregate) -> DataFrame:
    """``keys`` and ``buffer``: buffers over parts of the rows of each key, at most 64 per key."""
    schema = df.select(*keys).schema.add("buffer", BinaryType()).add("part", IntegerType())

    def folded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, held = TaskContext.get().partitionId() % _ROUND, {}
        names = [*keys, "buffer", "part"]
        rows = lambda: pd.DataFrame([(*key, pickle.dumps(b), part) for key, b in held.items()], columns=names)
        for batch in batches:
            for key, values in batch.groupby(list(keys), dropna=False, sort=False)[value] if keys else [((), batch[value])]:
                key = tuple(None if pd.isna(k) else k for k in key)
                buffer = held[key] if key in held else aggregate.initialize()
                held[key] = aggregate.update(buffer, values.dropna().to_numpy())
            if len(held) > _HELD_KEYS:
                yield rows()
                held.clear()
        yield rows()

    return _merged(df.select(*keys, value).mapInPandas(folded, schema), [*keys, "part"], aggregate).drop("part")


def _merged(buffers: DataFrame, keys: Sequence[str], aggregate: Aggregate) -> DataFrame:
    """One buffer per ``keys``.  Buffers of a key come one after the other, so that only one
    is held and one call serves many keys."""

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, buffer = None, None
        for batch in batches:
            out = []
            for *key, other in batch[[*keys, "buffer"]].itertuples(index=False, name=None):
                key = tuple(None if pd.isna(k) else k for k in key)
                if key == current:
                    buffer = aggregate.merge(buffer, pickle.loads(other))
                    continue
                if current is not None:
                    out.append((*current, pickle.dumps(buffer)))
                current, buffer = key, pickle.loads(other)
            yield pd.DataFrame(out, columns=[*keys, "buffer"])
        if current is not None:
            yield pd.DataFrame([(*current, pickle.dumps(buffer))], columns=[*keys, "buffer"])

    dealt = buffers.repartition(*keys).sortWithinPartitions(*keys) if keys else buffers.coalesce(1)
    return dealt.select(*keys, "buffer").mapInPandas(merged, buffers.select(*keys, "buffer").schema)


def aggregate_by_key(df: DataFrame, keys: Sequence[str], value: str, aggregate: Aggregate, result: str) -> DataFrame:
    """``keys`` and ``result``, the aggregate of ``value`` (its type as in ``"total long"``).
    Null keys are keys of their own; without ``keys`` there is one row."""
    name, kind = result.split(" ", 1)
    merged = _merged(partial_buffers(df, keys, value, aggregate), keys, aggregate)
    evaluated = F.pandas_udf(lambda b: b.map(lambda x: aggregate.evaluate(pickle.loads(x))), kind)
    return merged.select(*keys, evaluated("buffer").alias(name))


def register_merge(spark: SparkSession, name: str, aggregate: Aggregate, kind: str) -> None:
    """Let SQL call ``name(buffer)`` per group over :func:`partial_buffers`, for any grouping
    at least as coarse as theirs."""

    def merge(buffers: pd.Series):
        total = aggregate.initialize()
        for buffer in buffers:
            total = aggregate.merge(total, pickle.loads(buffer))
        return aggregate.evaluate(total)

    merge.__annotations__ = {"buffers": pd.Series, "return": object}
    spark.udf.register(name, F.pandas_udf(merge, kind))


class Quantiles:
    """Number of rows and quantiles of whole numbers, each a value that occurs, nearly at its rank.

    Level h holds values that stand for 2**h rows.  A level that has filled up is sorted and
    every second value moves up.  That shifts a rank by at most 2**h, and happens at most
    rows / (size * 2**h) times on a level, so all ranks stay within levels / size of the rows:
    0.7 percent for 10**12 rows.  Up to ``size`` rows the quantiles are exact; the number always is.
    """

    def __init__(self, shares: Sequence[float], size: int = 4096):
        self.shares, self.size = shares, size

    def initialize(self) -> list[np.ndarray]:
        return []

    def update(self, buffer: list[np.ndarray], values: np.ndarray) -> list[np.ndarray]:
        return self.merge(buffer, [values.astype(np.int64)])

    def merge(self, buffer: list[np.ndarray], other: list[np.ndarray]) -> list[np.ndarray]:
        out, moved = [], np.zeros(0, np.int64)
        for level in range(max(len(buffer), len(other))):
            rows = np.concatenate([moved, *[b[level] for b in (buffer, other) if level < len(b)]])
            moved = np.zeros(0, np.int64)
            if len(rows) > self.size:
                rows = np.sort(rows)
                even = len(rows) // 2 * 2
                # now the upper and now the lower of each two, so that shifts cancel out
                moved, rows = rows[int(rows.sum()) & 1:even:2], rows[even:]
            out.append(rows)
        return [*out, moved] if len(moved) else out

    def evaluate(self, buffer: list[np.ndarray]) -> list[int | None]:
        values = np.concatenate([np.zeros(0, np.int64), *buffer])
        if not len(values):
            return [0] + [None] * len(self.shares)
        weights = np.repeat([1 << h for h in range(len(buffer))], [len(b) for b in buffer])
        order = np.argsort(values, kind="stable")
        ranks = np.cumsum(weights[order])
        at = np.searchsorted(ranks, np.array(self.shares) * ranks[-1])
        return [int(ranks[-1]), *values[order][np.minimum(at, len(values) - 1)].tolist()]
