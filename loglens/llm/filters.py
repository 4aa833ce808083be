"""Membership filters of a fixed size for sets of 64-bit hashes of any size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHUNK_BITS = 1 << 19


class HashFilter:
    """One bit for each of ``bits`` classes of hashes: never misses a member, may
    let others pass.  At 2**26 bits it takes 8 MB, so it can be sent to every task."""

    def __init__(self, chunks: dict[int, bytes], bits: int):
        self.chunks, self.bits = chunks, bits
        self._table: np.ndarray | None = None

    def __getstate__(self):
        return {"chunks": self.chunks, "bits": self.bits, "_table": None}

    def __contains__(self, value: int) -> bool:
        return bool(self.test(np.array([value], np.uint64))[0])

    def test(self, hashes: np.ndarray) -> np.ndarray:
        if self._table is None:
            self._table = np.zeros(self.bits // 8, np.uint8)
            for i, chunk in self.chunks.items():
                self._table[i * _CHUNK_BITS // 8:(i + 1) * _CHUNK_BITS // 8] = np.frombuffer(chunk, np.uint8)
        at = hashes.astype(np.uint64, copy=False) & np.uint64(self.bits - 1)
        return self._table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 != 0

    @classmethod
    def build(cls, hashes: DataFrame, bits: int = 1 << 26) -> HashFilter:
        """From the only column of ``hashes`` (long).  Each task sets the bits of its
        own ranges; the driver receives at most ``bits / 8`` bytes."""
        at = hashes.columns[0]

        def packed(group: pd.DataFrame) -> pd.DataFrame:
            table = np.zeros(_CHUNK_BITS, bool)
            table[group["_bit"].to_numpy() % _CHUNK_BITS] = True
            return pd.DataFrame({"chunk": [group["_bit"].iloc[0] // _CHUNK_BITS],
                                 "bytes": [np.packbits(table, bitorder="little").tobytes()]})

        rows = (hashes.select(F.col(at).bitwiseAND(F.lit(bits - 1)).alias("_bit")).where("_bit IS NOT NULL").distinct()
                .groupBy(F.floor(F.col("_bit") / _CHUNK_BITS)).applyInPandas(packed, "chunk long, bytes binary"))
        return cls({r.chunk: bytes(r.bytes) for r in rows.collect()}, bits)
