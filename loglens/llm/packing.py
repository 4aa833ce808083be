"""Pack documents into training windows of several lengths.

A document belongs to the tier of the smallest window that holds it; longer ones first
fill windows of the longest size on their own, and leave a rest.  Tiers are packed from
the longest to the shortest.  Each window takes the longest document of its tier, then
ever the longest shorter one that fits and takes up at least half of the gap, so that
short documents are left for short windows.  The last gap is filled from rests, which
are parts of cut documents anyway.  Windows are thus full, and a document that fits a
window is cut only when no rest is at hand.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import text
from loglens.llm.storage import stored

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
                "window_tokens long, step_group long")
_TASK_BITS = 36  # a sequence id is the task's number, then the window's in the task
_NAMES = [x.split()[0] for x in PIECE_SCHEMA.split(", ")]


class Packer:
    """Windows of one task.  Holds documents and rests until they are packed; the caller
    bounds ``held``, their tokens."""

    def __init__(self, sizes: tuple[int, ...], first_id: int):
        self.sizes = sorted(sizes)
        self.whole: list[list[tuple]] = [[] for _ in range(self.sizes[-1] + 1)]  # uncut documents by length
        self.lengths = 0  # bit n is set if a document of n tokens waits
        self.rests: list[tuple] = []
        self.held = 0
        self.next_id = first_id
        self.windows_out = dict.fromkeys(self.sizes, 0)
        self.out: list[tuple] = []

    def _longest(self, most: int) -> int:
        """The length of the longest waiting document of up to ``most`` tokens, or 0."""
        return max(0, (self.lengths & ((2 << most) - 1)).bit_length() - 1)

    def _take(self, length: int) -> tuple:
        piece = self.whole[length].pop()
        if not self.whole[length]:
            self.lengths ^= 1 << length
        self.held -= length
        return piece

    def _cut(self, piece: tuple, gap: int) -> tuple:
        """The head of a piece (document, its tokens, start, ids) that fills ``gap``; what is
        left of it becomes a rest."""
        doc_id, total, start, ids = piece
        if len(ids) > gap:
            self.rests.append((doc_id, total, start + gap, ids[gap:]))
            self.held += len(ids) - gap
        return doc_id, total, start, ids[:gap]

    def _take_rest(self, gap: int) -> tuple:
        piece = self.rests.pop()
        self.held -= len(piece[3])
        return self._cut(piece, gap)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        longest, at = self.sizes[-1], 0
        while len(ids) - at >= longest:
            self._emit([(doc_id, len(ids), at, ids[at:at + longest])], longest)
            at += longest
        if at < len(ids):
            piece = (doc_id, len(ids), at, ids[at:].copy())
            self.held += len(piece[3])
            if at:
                self.rests.append(piece)
            else:
                self.whole[len(ids)].append(piece)
                self.lengths |= 1 << len(ids)

    def _emit(self, pieces: list[tuple], size: int) -> None:
        number, offset = self.windows_out[size], 0  # among the task's windows of this size
        self.windows_out[size] += 1
        for doc_id, total, start, ids in pieces:
            crc = zlib.crc32(ids.astype("<u4"))
            self.out.append((doc_id, start, len(ids), crc, total, self.next_id, offset, size, number))
            offset += len(ids)
        self.next_id += 1

    def _fill(self, gap: int) -> list[tuple]:
        """Pieces that fill ``gap``, or all that are left if they are fewer."""
        pieces = []
        while gap and self.held:
            fit = self._longest(gap)
            if fit and (2 * fit >= gap or not self.rests):
                pieces.append(self._take(fit))
            elif self.rests:
                pieces.append(self._take_rest(gap))
            else:  # only documents longer than the gap are left
                pieces.append(self._cut(self._take((self.lengths & -self.lengths).bit_length() - 1), gap))
            gap -= len(pieces[-1][3])
        return pieces

    def pack(self, last: bool = False) -> None:
        """Fill windows while enough tokens are left to fill them; with ``last`` pack
        everything, so that one window may stay short."""
        for shorter, size in reversed(list(zip([0, *self.sizes[:-1]], self.sizes, strict=True))):
            while (length := self._longest(size)) > shorter and (self.held >= size or last):
                first = self._take(length)
                self._emit([first, *self._fill(size - length)], size)
        while self.held >= self.sizes[-1] or (last and self.held):
            size = next((s for s in self.sizes if s >= self.held), self.sizes[-1])
            self._emit(self._fill(size), size)

    def drain(self) -> pa.RecordBatch:
        rows, self.out = self.out, []
        columns = list(zip(*rows, strict=True)) if rows else [[] for _ in _NAMES]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], _NAMES)


def pack_documents(docs: DataFrame, tokenizer: str, sizes: tuple[int, ...] = (256, 512, 1024, 2048), end_id: int = 1,
                   step_tokens: int = 262_144, hold_tokens: int = 4_000_000) -> DataFrame:
    """Pack the token ids of ``docs`` (``doc_id``, ``text``), one row per piece.

    Every id lies in exactly one piece; ``offset`` counts from 0 in each
    ``sequence_id`` without gaps.  ``window_tokens`` is the window's size and
    ``step_group`` names windows of one size that make up one training step of
    ``step_tokens``; only the last group of each size can be smaller.  Each task packs the documents it reads, up to
    ``hold_tokens`` at a time, so nothing is shuffled and only a task's last
    windows can be short.  A null or empty text is its end token alone; null
    and repeated ids are packed row by row; other columns are ignored.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, packer = text.encoder(tokenizer), Packer(sizes, TaskContext.get().partitionId() << _TASK_BITS)
        for batch in batches:
            for rows, texts in text.slices(batch):
                ids, bounds = encoder.encode(texts)
                for i, doc in enumerate(rows.column("doc_id").to_pylist()):
                    packer.add(doc, np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id)))
                if packer.held >= hold_tokens:
                    packer.pack()
                yield packer.drain()
        packer.pack(last=True)
        yield packer.drain()

    pieces = stored(docs.select("doc_id", "text").mapInArrow(packed, PIECE_SCHEMA), "packed-pieces")
    # number the windows of each size over all tasks
    task = F.shiftright("sequence_id", _TASK_BITS)
    counts = (pieces.where("offset = 0").groupBy(task.alias("task"), "window_tokens").agg(F.count("*").alias("n"))
              .orderBy("window_tokens", "task").collect())
    before, total = [], dict.fromkeys(sizes, 0)
    for c in counts:
        before.append((c.task, c.window_tokens, total[c.window_tokens], sorted(sizes).index(c.window_tokens)))
        total[c.window_tokens] += c.n
    firsts = docs.sparkSession.createDataFrame(before, "_task long, window_tokens long, _before long, _size long")
    step = F.expr(f"(_before + step_group) * window_tokens div {step_tokens}")
    return (pieces.withColumn("_task", task).join(F.broadcast(firsts), ["_task", "window_tokens"])
            .withColumn("step_group", step * len(sizes) + F.col("_size")).select(*_NAMES))


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Windows of up to 2,048 tokens over all documents."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), text.tokenizer_file())
