"""Token ids of a corpus as compressed shards that can be searched in place.

Each shard holds the ids of consecutive documents as a wavelet matrix: one plane
of bits per binary digit of the ids, highest digit first, where every plane
orders the ids by the digits above it.  Bit counts at regular steps (the rank
directory) let a reader fetch the id at any position, count an id up to any
position and find its occurrences without decoding the shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm import text
from loglens.workspace import new_run_dir

_STEP = 512  # positions between two entries of the rank directory

SHARD_SCHEMA = ("part int, shard int, n_tokens long, doc_ids array<bigint>, doc_tokens array<bigint>, "
                "zeros array<bigint>, planes array<binary>, ranks array<binary>")


@dataclass
class WaveletMatrix:
    """Bit planes (packed, highest digit first), zeros per plane and rank directory."""

    size: int
    zeros: list[int]
    planes: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray, digits: int) -> WaveletMatrix:
        zeros, planes, ranks = [], [], []
        for digit in reversed(range(digits)):
            bits = (ids >> ids.dtype.type(digit)) & ids.dtype.type(1) != 0
            packed = np.packbits(bits)
            steps = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), _STEP // 8), dtype=np.int64) \
                if len(packed) else np.zeros(0, np.int64)
            ranks.append(np.concatenate([[0], np.cumsum(steps)]).astype(np.uint32))
            planes.append(packed)
            low = ids[~bits]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[bits]])
        return cls(len(ids), zeros, planes, ranks)

    def decode(self) -> np.ndarray:
        """All ids in order: undo the planes from the lowest digit up."""
        ids = np.zeros(self.size, np.uint32)
        for digit, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes), strict=True)):
            bits = np.unpackbits(plane, count=self.size).view(bool)
            ids[zeros:] |= np.uint32(1 << digit)
            before = np.empty_like(ids)
            before[~bits], before[bits] = ids[:zeros], ids[zeros:]
            ids = before
        return ids

    def _ones(self, level: int, at: int) -> int:
        """Set bits of a plane before position ``at``."""
        step = at // _STEP
        part = np.unpackbits(self.planes[level][step * _STEP // 8:(at + 7) // 8], count=at - step * _STEP)
        return int(self.ranks[level][step]) + int(part.sum())

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        out = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level][at // 8]) >> (7 - at % 8) & 1
            ones = self._ones(level, at)
            at = zeros + ones if bit else at - ones
            out = out << 1 | bit
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the copies of ``token`` before ``end`` lie below the last plane."""
        first = 0
        if token >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, first), self._ones(level, end)
            bit = token >> (len(self.zeros) - 1 - level) & 1
            first, end = (zeros + a, zeros + b) if bit else (first - a, end - b)
        return first, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end``."""
        a, b = self._range(token, self.size if end is None else end)
        return b - a

    def positions(self, token: int) -> np.ndarray:
        """Every position of ``token``, ascending: its copies followed upwards."""
        a, b = self._range(token, self.size)
        at = np.arange(a, b)
        for level in reversed(range(len(self.zeros))):
            if not len(at):
                break
            bit = token >> (len(self.zeros) - 1 - level) & 1
            bits = np.unpackbits(self.planes[level], count=self.size)
            at = np.flatnonzero(bits == bit)[at - (self.zeros[level] if bit else 0)]
        return at

    @classmethod
    def of_row(cls, row: dict) -> WaveletMatrix:
        """From a row of a shard file."""
        return cls(row["n_tokens"], list(row["zeros"]), [np.frombuffer(x, np.uint8) for x in row["planes"]],
                   [np.frombuffer(x, np.uint32) for x in row["ranks"]])


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, shard_tokens: int = 2_000_000,
                 partitions: int | None = None) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) to ``path`` in ascending
    ``doc_id`` order.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    A shard closes at ``shard_tokens`` ids, at a document's end.  Null ids come
    first, rows that share an id follow each other ordered by text, and other
    columns are ignored.  Files are Parquet, so any store that Spark writes to
    can hold them.
    """
    parts = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, shard = text.encoder(tokenizer), TaskContext.get().partitionId(), 0
        digits = max(encoder.tokenizer.get_vocab_size(), end_id + 1).bit_length()
        kind = np.uint16 if digits <= 16 else np.uint32
        doc_ids, sizes, held, total = [], [], [], 0

        def close() -> pa.RecordBatch:
            m = WaveletMatrix.build(np.concatenate(held), digits)
            row = {"part": part, "shard": shard, "n_tokens": m.size, "doc_ids": doc_ids, "doc_tokens": sizes,
                   "zeros": m.zeros, "planes": [x.tobytes() for x in m.planes], "ranks": [x.tobytes() for x in m.ranks]}
            return pa.RecordBatch.from_pylist([row], _ARROW_SHARD)

        for batch in batches:
            for rows, texts in text.slices(batch):
                ids, bounds = encoder.encode(texts)
                for i, doc in enumerate(rows.column("doc_id").to_pylist()):
                    own = np.append(ids[bounds[i]:bounds[i + 1]], end_id).astype(kind)
                    doc_ids.append(doc)
                    sizes.append(len(own))
                    held.append(own)
                    total += len(own)
                    if total >= shard_tokens:
                        yield close()
                        doc_ids, sizes, held, total, shard = [], [], [], 0, shard + 1
        if held:
            yield close()

    (docs.select("doc_id", "text").repartitionByRange(parts, F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
     .mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path))


_ARROW_SHARD = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
    ("ranks", pa.list_(pa.binary()))])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the shards: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` over its decoded ids
    as little-endian unsigned 32-bit integers."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = WaveletMatrix.of_row(row).decode().astype("<u4")
                sizes = np.array(row["doc_tokens"])
                ends = np.cumsum(sizes)
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(len(sizes), row["part"], np.int32), "shard": np.full(len(sizes), row["shard"], np.int32),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "local": ends - sizes, "n_tokens": sizes,
                    "ids_crc32": pa.array(crcs, pa.int64())})

    # one short row per shard; the sum needs only these two columns of the files
    before = F.sum("n_tokens").over(Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = shards.select("part", "shard", F.coalesce(before, F.lit(0)).alias("before"))
    rows = shards.mapInArrow(documents, "part int, shard int, doc_id long, local long, n_tokens long, ids_crc32 long")
    return rows.join(offsets, ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("local")).alias("start"), "n_tokens", "ids_crc32")


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Occurrences of one id per shard, counted on the bit planes."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                yield pa.RecordBatch.from_pylist([{"part": row["part"], "shard": row["shard"],
                                                   "n": WaveletMatrix.of_row(row).count(token)}],
                                                 pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("n", pa.int64())]))

    return spark.read.schema(SHARD_SCHEMA).parquet(path).mapInArrow(counts, "part int, shard int, n long")


def document_token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, write the wavelet shards and read them back."""
    path = new_run_dir(spark, "token-shards")
    write_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, text.tokenizer_file())
    return read_documents(spark, path)
