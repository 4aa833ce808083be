"""Exact Jaccard join of documents on word shingles.

Two sets of similarity ``t`` differ in at most ``(1 - t) / (1 + t)`` of their
summed sizes, say in D shingles.  Shingles are ordered rare ones first, and each
document is indexed under a prefix of that order:

* its first D + 1 rare shingles, one by one: two similar documents that share any
  rare shingle share one of these;
* if it has at most D rare shingles, the prefix extends over its frequent ones,
  which are indexed in combinations: they are dealt into D + 1 cells by hash, and
  all shingles of a cell form one key.  D differences touch at most D cells, so
  similar documents agree on a whole cell, while a common passage alone does not
  bring documents together.

Documents that share a key are verified in place, and only the components that
their links form leave a task, so a group of copies never turns into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import text
from loglens.llm.filters import HashFilter
from loglens.llm.storage import stored

_SETS = "doc_id long, n long, node long, shingles binary"
_COUNTERS = 1 << 20
_SALT = 0x9E3779B97F4A7C15


def _pack(hashes: np.ndarray) -> bytes:
    """The upper six bytes of each hash."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n`` distinct shingles, ``node`` (a hash of
    the whole set; null for an empty one) and the sorted shingles."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text.slices(batch):
                hashes, bounds = text.shingle_hashes(texts, words)
                own = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
                nodes = [xxhash.xxh3_64_intdigest(x) - 2**63 if len(x) else None for x in own]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(x) for x in own], pa.int64()), pa.array(nodes, pa.int64()),
                     pa.array([_pack(x) for x in own], pa.binary())], ["doc_id", "n", "node", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, _SETS)


def _document_counts(sets: DataFrame) -> np.ndarray:
    """Upper bounds of the number of documents per shingle, in a fixed number of
    counters that many shingles share."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for data in batch.column(0).to_pylist():
                np.add.at(total, _unpack(data) >> np.uint64(44), 1)
        cells = np.minimum(total, 255).astype(np.uint8).reshape(64, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(64)), pa.array([c.tobytes() for c in cells])], ["part", "counts"])

    def summed(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.uint8).astype(np.int64) for c in group["counts"])
        return pd.DataFrame({"part": group["part"].iloc[:1], "counts": [np.minimum(total, 255).astype(np.uint8).tobytes()]})

    rows = (sets.select("shingles").mapInArrow(counted, "part long, counts binary")
            .groupBy("part").applyInPandas(summed, "part long, counts binary").collect())
    out = np.zeros((64, _COUNTERS // 64), np.uint8)
    for r in rows:
        out[r.part] = np.frombuffer(r.counts, np.uint8)
    return out.ravel()


class PrefixIndex:
    """Index keys of shingle sets for similarity ``t``."""

    def __init__(self, t: float, counts: np.ndarray, rare: int):
        self.counts, self.rare = counts, rare
        self.apart = (1 - t) / (1 + t)
        self.band = math.log(1 / t) + 1e-9 if t < 1 else 1e-9

    def differences(self, n: float) -> int:
        """Most differences between a set and a similar one, neither above ``n``."""
        return math.floor(2 * n * self.apart + 1e-6)

    def _cells(self, frequent: np.ndarray, level: int, cells: int) -> list[np.ndarray]:
        """One key per cell that isn't empty.

        Similar sets might agree in empty cells only.  Among few cells each empty one
        is therefore paired with every cell of a second deal, and among some dozens the
        second deal is indexed too.  Beyond that about a third of the cells agree, and
        the chance that all of them are empty is under 1e-11.
        """
        def deal(salt: int) -> np.ndarray:
            mixed = text._mixed(frequent ^ np.uint64(salt * _SALT % 2**64))
            sums, at = np.zeros(cells, np.uint64), mixed % np.uint64(cells)
            np.add.at(sums, at, text._mixed(mixed))
            return sums

        base = text._mixed(np.arange(cells, dtype=np.uint64) + np.uint64((level + 1) << 32))
        first = deal(1)
        keys = [text._mixed(base + first)[first != 0]]
        if cells <= 64 and (empty := np.flatnonzero(first == 0)).size:
            second = deal(2)
            whole = text._mixed(text._mixed(base + second))
            keys += [text._mixed(whole ^ base[e]) for e in empty] if cells <= 24 else [whole[second != 0]]
        return keys

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        n = len(shingles)
        level = int(math.log(n) / self.band)
        most = self.differences(n * math.exp(self.band))
        rare = self.counts[shingles >> np.uint64(44)] <= self.rare
        out = [text._mixed(shingles[rare][:most + 1])]
        if rare.sum() <= most:
            for at in (level, level + 1):  # a similar set lies in this size band or a neighbour
                out += self._cells(shingles[~rare], at, self.differences(math.exp(self.band * (at + 1))) + 1)
        return np.concatenate(out)


def _components(sets: list[np.ndarray], t: float) -> np.ndarray:
    """For each set the number of its component under links of similarity ``t``,
    comparing a set only with those that no component has yet."""
    sizes = np.array([len(s) for s in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    component = np.full(len(sets), -1)
    left = np.arange(len(sets))
    marked = np.zeros(len(distinct), np.int32)
    while len(left):
        queue, left = [left[0]], left[1:]
        component[queue[0]] = label = queue[0]
        while queue and len(left):
            x = queue.pop()
            near = left[(sizes[left] >= t * sizes[x] - 1e-6) & (t * sizes[left] <= sizes[x] + 1e-6)]
            if not len(near):
                continue
            own = codes[bounds[x]:bounds[x + 1]]
            marked[own] = 1
            n = sizes[near]
            ends = np.cumsum(n)
            at = np.repeat(bounds[near] - (ends - n), n) + np.arange(ends[-1])
            both = np.add.reduceat(marked[codes[at]], ends - n)
            marked[own] = 0
            linked = near[both >= t * (sizes[x] + n - both) - 1e-6]
            component[linked] = label
            queue.extend(linked)
            left = left[component[left] < 0]
    return component


def connected(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph given as ``a``, ``b``: ``node`` and ``root``,
    the smallest node of its component.  Each round links every node's neighbours to
    the smallest of them, first the larger ones, then the smaller ones."""
    def star(df: DataFrame, larger: bool) -> DataFrame:
        if larger:
            df = df.unionByName(df.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = df.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        joined = df.join(least, "a")
        out = joined.where("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        out = out if larger else out.unionByName(least.select("a", F.col("least").alias("b")))
        return out.where("a <> b").distinct()

    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before = None
    while True:
        edges = stored(star(star(edges, True), False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def jaccard_components(docs: DataFrame, words: int = 5, similarity: float = 0.8, rare: int = 4,
                       block: int = 2000) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``similarity``
    between their sets of ``words``-word shingles.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links reach.  A text of fewer
    words is one shingle; a null or empty one has none and stands alone under its own
    id.  Shingles counted in at most ``rare`` documents are indexed alone.  Candidate
    groups are verified in blocks of ``block`` sets, so any group fits a task.
    Rows that share an id are told apart by their texts.  Other columns are ignored.
    """
    spark = docs.sparkSession
    sets = stored(shingle_sets(docs, words), "shingle-sets")
    index = spark.sparkContext.broadcast(PrefixIndex(similarity, _document_counts(sets), rare))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = {n: s for n, s in zip(batch.column("node").to_pylist(), batch.column("shingles").to_pylist(), strict=True)
                   if n is not None}  # equal sets are one node
            found = [index.value.keys(_unpack(s)) for s in own.values()]
            if found:
                nodes = np.repeat(np.fromiter(own, np.int64, len(own)), [len(x) for x in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(nodes)],
                                                 ["key", "node"])

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each node of a key with the key's first node; keys of one node give nothing."""
        last_key, first, told = None, None, False
        for batch in batches:
            key, node = (batch.column(i).to_numpy() for i in (0, 1))
            if not len(key):
                continue
            new = np.concatenate([[last_key is None or key[0] != last_key], key[1:] != key[:-1]])
            starts = np.flatnonzero(new)
            lead = np.concatenate([[0 if first is None else first], node[starts]])[np.cumsum(new)]
            other = node != lead
            pairs = np.unique(np.stack([np.concatenate([node[other], lead[other]]), np.concatenate([lead[other]] * 2)]), axis=1)
            last_key, first = key[-1], lead[-1]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["node", "lead"])

    candidates = stored(
        sets.select("node", "shingles").mapInArrow(keys, "key long, node long")
        .repartition("key").sortWithinPartitions("key", "node").mapInArrow(grouped, "node long, lead long").distinct(),
        "candidate-groups")
    wanted = spark.sparkContext.broadcast(HashFilter.build(candidates.select("node")))

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column("node").to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(wanted.value.test(node.view(np.uint64))))

    # large groups are cut into blocks, and every two blocks meet in one task
    blocks = candidates.groupBy("lead").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    meetings = (candidates.join(blocks, "lead").withColumn("own", own)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("node", "lead", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    first = sets.where("node IS NOT NULL").groupBy("node").agg(F.min(F.coalesce("doc_id", F.lit(2**63 - 1))).alias("first"))
    one_each = (sets.where("node IS NOT NULL").select("node", "doc_id", "shingles")
                .mapInArrow(picked, "node long, doc_id long, shingles binary")
                .withColumn("first", F.coalesce("doc_id", F.lit(2**63 - 1))).join(first, ["node", "first"])
                .select("node", "shingles"))

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        component = _components([_unpack(s) for s in group["shingles"]], similarity)
        node = group["node"].to_numpy()
        return pd.DataFrame({"a": node, "b": node[component]})[node != node[component]]

    links = meetings.join(one_each, "node").groupBy("lead", "low", "high").applyInPandas(linked, "a long, b long")
    roots = connected(links)
    placed = sets.select("doc_id", "n", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, **how) -> DataFrame:
    """One document of each group: the one of smallest id; documents without an id stay.  Rows
    that share an id go together, and only if each of them is a copy."""
    groups = jaccard_components(docs, **how)
    extra = groups.groupBy(F.col("doc_id").alias("_extra")).agg(F.every(F.col("doc_id") != F.col("component_id")).alias("_copy"))
    return docs.join(extra.where("_copy").select("_extra"), docs["doc_id"] == F.col("_extra"), "left_anti")


def document_jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that share at least 90 % of their three-word shingles."""
    return jaccard_components(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, similarity=0.9)
