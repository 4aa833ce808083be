"""Text quality by a small convolutional network over bytes.

Texts are cut into overlapping chunks that cover them whole.  In each chunk every
learned filter keeps its strongest response (max-pooling); a dense layer turns the
responses into a logit, and the mean logit of a text's chunks gives its probability.
Training and scoring are plain numpy; training takes a bounded sample of labelled
texts on the driver, scoring runs in the tasks that read the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from loglens.llm import text as texts_of

_CHUNK, _HOP = 384, 320


def chunks(data: bytes) -> np.ndarray:
    """Overlapping chunks of a text's bytes, padded with zeros; a short text is one."""
    raw = np.frombuffer(data, np.uint8)
    n = 1 + max(0, -(-(len(raw) - _CHUNK) // _HOP))
    padded = np.zeros(_CHUNK + (n - 1) * _HOP, np.uint8)
    padded[: len(raw)] = raw
    return np.lib.stride_tricks.sliding_window_view(padded, _CHUNK)[::_HOP]


class ByteNetwork:
    """Embedding of bytes, ``filters`` convolutions of ``width`` bytes, max-pooling,
    one hidden layer and a logit."""

    def __init__(self, filters: int = 32, width: int = 6, depth: int = 6, hidden: int = 16, seed: int = 7):
        r = np.random.default_rng(seed)
        scaled = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.width, self.depth = width, depth
        self.p = {"embed": r.standard_normal((256, depth)).astype(np.float32), "conv": scaled(width * depth, filters),
                  "conv_b": np.zeros(filters, np.float32), "dense": scaled(filters, hidden),
                  "dense_b": np.zeros(hidden, np.float32), "out": scaled(hidden, 1), "out_b": np.zeros(1, np.float32)}

    def _pooled(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each chunk, and where it is."""
        seen = self.p["embed"][batch].reshape(len(batch), -1)
        windows = np.lib.stride_tricks.sliding_window_view(seen, self.width * self.depth, axis=1)[:, ::self.depth]
        response = windows.reshape(-1, self.width * self.depth) @ self.p["conv"]
        response = response.reshape(len(batch), -1, response.shape[1])
        return response, windows

    def logits(self, batch: np.ndarray) -> np.ndarray:
        out = []
        for part in np.split(batch, range(128, len(batch), 128)):
            top = np.maximum(self._pooled(part)[0].max(axis=1) + self.p["conv_b"], 0)
            out.append(np.maximum(top @ self.p["dense"] + self.p["dense_b"], 0) @ self.p["out"] + self.p["out_b"])
        return np.concatenate(out)[:, 0]

    def _gradient(self, batch: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        p, rows = self.p, np.arange(len(batch))[:, None]
        response, windows = self._pooled(batch)
        at = response.argmax(axis=1)
        top = np.take_along_axis(response, at[:, None], axis=1)[:, 0] + p["conv_b"]
        pooled = np.maximum(top, 0)
        inner = pooled @ p["dense"] + p["dense_b"]
        hidden = np.maximum(inner, 0)
        chance = 1 / (1 + np.exp(-(hidden @ p["out"] + p["out_b"])[:, 0]))
        d_out = ((chance - label) * weight / len(batch)).astype(np.float32)[:, None]
        d_inner = d_out @ p["out"].T * (inner > 0)
        d_top = d_inner @ p["dense"].T * (top > 0)
        # only the place of the strongest response passes a gradient on
        chosen = windows[rows, at]
        d_seen = (d_top[:, :, None] * p["conv"].T[None]).reshape(-1, self.depth)
        used = batch[rows[..., None], at[:, :, None] + np.arange(self.width)].ravel()
        d_embed = np.stack([np.bincount(used, d_seen[:, i], 256) for i in range(self.depth)], axis=1)
        return {"embed": d_embed, "conv": np.einsum("nfk,nf->kf", chosen, d_top), "conv_b": d_top.sum(0),
                "dense": pooled.T @ d_inner, "dense_b": d_inner.sum(0), "out": hidden.T @ d_out, "out_b": d_out.sum(0)}

    def fit(self, samples: list[bytes], label: np.ndarray, weight: np.ndarray, steps: int = 1500, batch: int = 96,
            rate: float = 0.004, seed: int = 7) -> ByteNetwork:
        """Adam over random chunks of random texts."""
        r = np.random.default_rng(seed)
        cut = [chunks(s) for s in samples]
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            i = r.integers(len(cut), size=batch)
            part = np.stack([cut[j][r.integers(len(cut[j]))] for j in i])
            now = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in self._gradient(part, label[i], weight[i]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.p[k] -= (now * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
        return self

    def scores(self, batch: list[bytes]) -> np.ndarray:
        """Probability for each text, from all its chunks."""
        cut = [chunks(s) for s in batch]
        n = np.array([len(c) for c in cut])
        logit = np.add.reduceat(self.logits(np.concatenate(cut)), np.cumsum(n) - n) / n if len(n) else n
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30).astype(float)))


def held_out(doc_id: Column | str) -> Column:
    """A third of the documents, by their ids, on which no model is trained."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 4000) -> ByteNetwork:
    """A network fitted on at most ``per_class`` labelled texts of either class, picked
    by a hash of their ids among those not held out.  Classes are weighted by their
    true shares.  With labels of one class or none, every text gets that class's
    probability (or one half)."""
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label IN (0, 1) AND doc_id IS NOT NULL")
             .where(~held_out("doc_id")).distinct())
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    # at most per_class rows of each label leave this step
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_class).drop("_rank")
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
            .select("label", "text").collect())
    network = ByteNetwork()
    if len(shares) < 2 or not rows:
        network.p["out"][:] = 0
        network.p["out_b"][:] = 0 if not shares else 10 if 1 in shares else -10
        return network
    y = np.array([r["label"] for r in rows], np.float32)
    count = np.array([(y == c).sum() for c in (0, 1)])
    share = np.array([shares[0], shares[1]]) / sum(shares.values())
    return network.fit([r["text"].encode() for r in rows], y, (share * len(y) / np.maximum(count, 1))[y.astype(int)])


def score(docs: DataFrame, network: ByteNetwork, into: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of each whole text (a null text
    counts as empty) in column ``into``, which replaces one of that name."""
    docs = docs.drop(into)
    model = docs.sparkSession.sparkContext.broadcast(network)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in texts_of.slices(batch):
                found = pa.array(model.value.scores(texts.cast(pa.large_binary()).to_pylist()), pa.float64())
                yield pa.RecordBatch.from_arrays([*rows.columns, found], [*rows.schema.names, into])

    schema = StructType([*docs.schema.fields, StructField(into, DoubleType())])
    return docs.mapInArrow(scored, schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    network = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score(docs, network).select("doc_id", held_out("doc_id").alias("held_out"), "score",
                                       (F.col("score") >= 0.5).cast("int").alias("predicted"))
