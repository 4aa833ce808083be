"""Small fingerprints of texts whose agreement estimates how alike the texts are.

One-permutation MinHash: each shingle of a text is hashed once; the first bits of the
hash choose a bin, and each bin keeps its smallest hash.  A bin that stayed empty copies
the first filled bin in an order of its own (optimal densification), so that short texts
have full fingerprints as well.  Of each bin only the low bits are kept.  Bins of
different texts then agree by chance too, which :func:`likeness` takes off again.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.storage import stored
from loglens.llm.text import slices

BINS, BITS = 256, 4
_EMPTY = np.uint64(2**64 - 1)
_BLOCK = 1 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of a public-domain generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=4)
def _detours(bins: int) -> np.ndarray:
    """For each bin (column) all bins in an order of its own."""
    return np.argsort(_mixed(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(bins, bins), axis=0)


def bin_minima(texts: list[bytes], bins: int = BINS) -> np.ndarray:
    """Smallest hash in each bin over the shingles of each text, one row per text.  Every
    byte ends a shingle of eight bytes, filled up with zeros where the text begins."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    data = b"".join(bytes(7) + t for t in texts)
    shingles = np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))
    out = np.full(len(texts) * bins, _EMPTY)
    own_bits = np.uint64(64 - (bins.bit_length() - 1))
    for low in range(0, int(sizes.sum()), _BLOCK):
        at = np.arange(low, min(low + _BLOCK, ends[-1]))
        text = np.searchsorted(ends, at, side="right")
        h = _mixed(shingles[at + 7 * text] + np.uint64(1))
        np.minimum.at(out, text * bins + (h >> own_bits).astype(np.int64), h)
    return out.reshape(len(texts), bins)


def densified(minima: np.ndarray) -> np.ndarray:
    """Fill the empty bins of every row that has a filled one."""
    bins = minima.shape[1]
    filled = minima != _EMPTY
    row, to = np.nonzero(~filled & filled.any(1)[:, None])
    out = minima.copy()
    for detour in _detours(bins):
        if not len(row):
            break
        source = detour[to]
        found = filled[row, source]
        out[row[found], to[found]] = minima[row[found], source[found]]
        row, to = row[~found], to[~found]
    return out


def fingerprints(texts: list[bytes], bins: int = BINS, bits: int = BITS) -> list[str]:
    """Hexadecimal fingerprint of each text: ``bits`` (4 or 8) of each bin.  Equal texts have
    equal ones, and the empty text has the empty one."""
    low = densified(bin_minima(texts, bins)) & np.uint64((1 << bits) - 1)
    low = low.astype(np.uint8)
    packed = low if bits == 8 else low[:, ::2] << 4 | low[:, 1::2]
    return [p.tobytes().hex() if t else "" for p, t in zip(packed, texts, strict=True)]


def likeness(a: list[str], b: list[str], bits: int = BITS) -> np.ndarray:
    """Estimated share of common shingles (Jaccard similarity) of each pair of
    fingerprints, 0 to 1.  Two empty texts are alike, an empty and another one are not."""
    out = np.array([float(x == y) for x, y in zip(a, b, strict=True)])
    both = np.array([i for i, (x, y) in enumerate(zip(a, b, strict=True)) if x and y], np.int64)
    if len(both):
        x, y = (np.frombuffer(bytes.fromhex("".join(f[i] for i in both)), np.uint8).reshape(len(both), -1) for f in (a, b))
        agree = ((x ^ y) == 0).mean(1) if bits == 8 else (((x ^ y) & 15 == 0).mean(1) + ((x ^ y) >> 4 == 0).mean(1)) / 2
        chance = 0.5**bits
        out[both] = np.clip((agree - chance) / (1 - chance), 0, 1)
    return out


def with_fingerprints(docs: DataFrame, column: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each text; a null text counts as empty.  A column
    already named ``into`` is replaced."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, column):
                own = pa.array(fingerprints([t.encode() for t in texts.to_pylist()]), pa.string())
                kept = [c for c in rows.schema.names if c != into]
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in kept], own], [*kept, into])

    kept = docs.drop(into)
    return docs.mapInArrow(added, kept.withColumn(into, F.lit("")).schema)


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


def _compared(ids: list, texts: list[str]) -> pa.RecordBatch:
    """Result rows of all ``texts`` but the last, each beside the one after it."""
    changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
    encoded = [c.encode() for c in changed]
    own, other = fingerprints([t.encode() for t in texts]), fingerprints(encoded)
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(ids, pa.int64()), "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(c).digest() for c in encoded], pa.binary()),
        "fingerprint": pa.array(map(bytes.fromhex, own[:-1]), pa.binary()),
        "edited_fingerprint": pa.array(map(bytes.fromhex, other), pa.binary()),
        "near_edited": likeness(own[:-1], other), "near_next": likeness(own[:-1], own[1:])})


_RESULT = ("doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
           "near_edited double, near_next double")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How alike each document is to an edited copy of itself and to the next document.

    The order is that of ``doc_id``, then of a hash of the text, with rows without id first;
    the first document follows the last one.  The edited copy ends in the next document's
    start (see :func:`edited`).  Null texts are empty.  Every row has a result.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first, ids, texts = None, [], []
        for batch in batches:
            for part, own in slices(batch):
                ids += part.column("doc_id").to_pylist()
                texts += own.to_pylist()
                first = texts[0] if first is None else first
                yield padded(_compared(ids[:-1], texts))
                ids, texts = ids[-1:], texts[-1:]
        if texts:  # what follows lies in another partition
            edge = {"doc_id": ids, "place": [TaskContext.get().partitionId()], "first": [first], "last": texts}
            yield padded(pa.RecordBatch.from_pydict(edge))

    def padded(batch: pa.RecordBatch) -> pa.RecordBatch:
        """With nulls in the columns that the batch doesn't have."""
        held = set(batch.schema.names)
        return pa.RecordBatch.from_arrays([
            batch.column(f.name).cast(f.type) if f.name in held else pa.nulls(len(batch), f.type) for f in arrow], schema=arrow)

    long, raw, real = pa.int64(), pa.binary(), pa.float64()
    arrow = pa.schema([("doc_id", long), ("n_chars", long), ("edited_sha256", raw), ("fingerprint", raw),
                       ("edited_fingerprint", raw), ("near_edited", real), ("near_next", real), ("place", pa.int32()),
                       ("first", pa.large_string()), ("last", pa.large_string())])
    found = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        compared, f"{_RESULT}, place int, first string, last string"), "fingerprints")

    edges = found.where("place IS NOT NULL")
    places = sorted(r.place for r in edges.select("place").collect())  # one number per partition
    after = docs.sparkSession.createDataFrame(list(zip(places, places[1:] + places[:1])), "place int, next int")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _compared([row["doc_id"]], [row["last"], row["first"]])

    pairs = (edges.select("place", "doc_id", "last").join(after, "place")
             .join(edges.select(F.col("place").alias("next"), "first"), "next"))
    both = found.where("place IS NULL").drop("place", "first", "last").unionByName(pairs.mapInArrow(joined, _RESULT))
    return both.withColumns({c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")})


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, with their likeness."""
    return compare_with_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))
