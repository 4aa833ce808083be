"""Hard negatives for contrastive training: rows of another label that are nearly, but
not quite, as near to an anchor as its positives.

The search is a threshold join over blocks of vectors.  Dimensions are taken by falling
energy.  A block accumulates scores only over the leading dimensions, down to where the
norms of what is left can't reach the threshold by themselves.  A row whose partial score
and remaining norms stay below the threshold is dropped, the others are scored in full.
The threshold then falls until the rows above it fill what is looked for, so that no row
left out can belong to the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ANCHORS = 64  # scored at once
_SLACK = 1 + 1e-9  # norms are rounded, scores are not


class VectorBlock:
    """Vectors of one block, searched by inner product."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        self.dimensions = np.argsort(-np.square(vectors).sum(0), kind="stable")
        self.vectors = np.ascontiguousarray(vectors[order][:, self.dimensions])
        self.rest = self._remaining(self.vectors)
        self.longest = self.rest.max(0, initial=0)

    @staticmethod
    def _remaining(vectors: np.ndarray) -> np.ndarray:
        """Norm of each vector from each dimension on, and 0 behind the last."""
        squares = np.cumsum(np.square(vectors)[:, ::-1], axis=1)[:, ::-1]
        return np.sqrt(np.pad(squares, ((0, 0), (0, 1)))) * _SLACK

    def search(self, anchors: np.ndarray, allowed: list[np.ndarray], windows: list[list[tuple[float, float]]],
               k: int) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
        """For each anchor and each of its windows (lowest and highest score), the places and
        scores of the ``k`` best allowed rows inside, ties to smaller ids."""
        anchors = anchors[:, self.dimensions]
        rest = self._remaining(anchors)
        # scores near half the norms are as good as any that a search ends at
        reach = self.longest * rest.max(0, initial=0)
        indexed = int(np.argmax(reach <= reach[0] / 4))
        partial = anchors[:, :indexed] @ self.vectors[:, :indexed].T
        for i, anchor in enumerate(anchors):
            rows = np.flatnonzero(allowed[i])
            own, slack = partial[i, rows], self.rest[rows, indexed] * rest[i, indexed]
            yield self._windows(anchor[indexed:], indexed, rows, own, own + slack, windows[i], k)

    def _windows(self, tail, indexed, rows, partial, bound, windows, k):
        lowest, top = min(w[0] for w in windows), min(w[1] for w in windows)
        near = partial[partial <= top]
        # where the scores would fill the lowest window if the leading dimensions were all
        threshold = np.partition(near, len(near) - k)[len(near) - k] if len(near) >= k else -math.inf
        step = max(1.0, abs(threshold) / 16) if threshold > -math.inf else 1.0
        while True:
            threshold = max(threshold, lowest)
            met = np.flatnonzero(bound >= threshold)
            scores = partial[met] + self.vectors[rows[met], indexed:] @ tail
            above = scores >= threshold
            met, scores = met[above], scores[above]
            inside = [(scores >= low) & (scores <= high) for low, high in windows]
            if threshold <= lowest or all(x.sum() >= k for x in inside):
                break
            threshold, step = threshold - step, step * 2
            if threshold < bound.min(initial=0) - 2 * abs(bound).max(initial=0):
                threshold = -math.inf
        out = []
        for x in inside:
            at = np.flatnonzero(x)
            at = at[np.argsort(-scores[at], kind="stable")[:k]]
            out.append((rows[met[at]], scores[at]))
        return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(column[0]))


def _met(rows: DataFrame, anchors: DataFrame, blocks: int, k: int, same_label: bool) -> DataFrame:
    """Every anchor's ``k`` best rows per window and block: ``anchor_id, positive_id,
    positive_score, id, score``.  Anchors bring ``windows``, an array of such positives with
    their bounds ``low`` and ``high``."""
    place = F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int")
    dealt = rows.withColumn("place", place).withColumn("windows", F.lit(None).cast(anchors.schema["windows"].dataType))
    asked = anchors.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    together = dealt.unionByName(asked).withColumn("asks", F.col("windows").isNotNull())

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = [], None
        for batch in batches:
            asks = batch.column("asks")
            first = asks.index(True).as_py()
            first = len(batch) if first < 0 else first
            if first:
                part = batch.slice(0, first)
                held.append((part.column("id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector"))))
            if held and first < len(batch) and block is None:
                block = VectorBlock(*[np.concatenate(x) for x in zip(*held)])
                held = [()]  # the block has its own copy
            for at in range(first, len(batch) if block else 0, _ANCHORS):
                part = batch.slice(at, min(_ANCHORS, len(batch) - at))
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                allowed = [((block.labels == y) == same_label) & (block.ids != i) for i, y in zip(ids, labels)]
                wanted = part.column("windows").to_pylist()
                bounds = [[(w["low"], w["high"]) for w in ws] for ws in wanted]
                out = []
                found = block.search(_matrix(part.column("vector")), allowed, bounds, k)
                for i, ws, hits in zip(ids, wanted, found, strict=True):
                    for w, (places, scores) in zip(ws, hits, strict=True):
                        out.append(pd.DataFrame({"anchor_id": i, "positive_id": w["id"], "positive_score": w["score"],
                                                 "id": block.ids[places], "score": scores.astype(np.int64)}))
                yield pa.RecordBatch.from_pandas(pd.concat(out), schema=result, preserve_index=False)

    result = pa.schema([(c, pa.int64()) for c in ("anchor_id", "positive_id", "positive_score", "id", "score")])
    return together.repartitionById(blocks, F.col("place")).sortWithinPartitions("asks").mapInArrow(
        searched, "anchor_id long, positive_id long, positive_score long, id long, score long")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, block_rows: int = 100_000) -> DataFrame:
    """For each anchor and each of its nearest ``positives`` of the same label, the best rows of
    other labels that score between ``low`` and ``high`` percent of the positive.

    ``vectors`` has ``id``, ``label`` and ``vector``, an array of whole numbers; the score is the
    inner product, exact below 2**53, with zeros where one vector is shorter.  ``is_anchor`` is a condition on ``id``.  Ties go to
    the smaller id, and an anchor is never its own partner.  Rows with a null in them take no
    part; an anchor without positives, or a positive without such rows, has no result.
    """
    rows = vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                          F.col("vector").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                      & ~F.exists("vector", lambda x: x.isNull()))
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), width - F.size("vector"))))
    spread = min(vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(n / 2000))
    blocks = max(1, spread, math.ceil(n / block_rows))
    anchors = rows.where(is_anchor)

    whole = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score"),
                             F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")))
    near = _met(rows, anchors.withColumn("windows", whole), blocks, positives, same_label=True)
    best = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "id")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    window = F.struct("id", "score", F.ceil(F.col("score") * low / 100).cast("double").alias("low"),
                      F.floor(F.col("score") * high / 100).cast("double").alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows"))

    far = _met(rows, anchors.join(windows, "id"), blocks, negatives, same_label=False)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "id")
    return far.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every vector whose id is a multiple of 100, on whole numbers of
    1/256.  A seventh of the rows is given the next label, as noise that mining must bear."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(
        "label IS NOT NULL AND embedding IS NOT NULL "
        "AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return hard_negatives(rows.select(F.col("vec_id").alias("id"), label.alias("label"), vector.alias("vector")), F.col("id") % 100 == 0)
