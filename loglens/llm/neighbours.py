"""Nearest neighbours of vectors, found through binary codes and verified on the vectors.

A code tells on which side of random planes a vector lies.  It is cut into segments, and
each segment has its own index.  A search first looks up codes that agree with the query
in a whole segment, then codes that are one bit off in a segment, and so on.  Codes not met
by radius r differ in more than r bits in every segment, so every code below a distance of
segments * (r + 1) has been met: once that covers the k-th distance, the k nearest codes
are proven.  Their vectors then tell how far the code of a better neighbour may lie, and
the radius grows until that distance is covered as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.storage import stored

_SEGMENTS, _WIDTH = 16, 16
_BITS = _SEGMENTS * _WIDTH
_ONES = np.bitwise_count(np.arange(1 << _WIDTH, dtype=np.uint16))
_FLIPS = [np.flatnonzero(_ONES == r) for r in range(_WIDTH + 1)]
_FOUND = "key string, neighbour_key string, neighbour_id long, distance int, similarity double"


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1; zero vectors stay as they are."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(largest > 0, largest, 1)
    length = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(length > 0, length, 1)


def binary_codes(units: np.ndarray, seed: int = 5) -> np.ndarray:
    """One row of 16 segments of 16 bits per vector: its sides of 256 random planes."""
    planes = np.random.default_rng(seed).standard_normal((units.shape[1], _BITS))
    return np.packbits(units @ planes > 0, axis=1).view(np.uint16)


def code_reach(similarity: float, deviations: float) -> float:
    """The distance that codes of vectors at least this similar stay within, up to
    ``deviations`` standard deviations: each plane parts two vectors with a chance of
    their angle over 180 degrees."""
    parted = math.acos(min(1.0, max(-1.0, similarity))) / math.pi
    return _BITS * parted + deviations * math.sqrt(_BITS * parted * (1 - parted))


class SegmentIndex:
    """Vectors of length 1 with an index of their codes for each segment.  ``weight`` is the
    number of rows that each of them stands for."""

    def __init__(self, units: np.ndarray, weight: np.ndarray):
        self.units, self.weight = units, weight
        self.codes = binary_codes(units)
        self.order = [np.argsort(own, kind="stable") for own in self.codes.T]
        self.starts = [np.searchsorted(own[order], np.arange((1 << _WIDTH) + 1))
                       for own, order in zip(self.codes.T, self.order, strict=True)]

    def _one_radius(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of the codes that are ``radius`` bits off in some segment."""
        found = []
        for s in range(_SEGMENTS):
            values = int(code[s]) ^ _FLIPS[radius]
            low, n = self.starts[s][values], self.starts[s][values + 1] - self.starts[s][values]
            found.append(self.order[s][np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())])
        return np.unique(np.concatenate(found))

    def _kth(self, order: np.ndarray, at: np.ndarray, k: int) -> int:
        """The place in ``order`` at which the weights of the rows ``at`` reach ``k``."""
        return int(np.searchsorted(np.cumsum(self.weight[at[order]]), k))

    def search(self, code: np.ndarray, unit: np.ndarray, k: int, deviations: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places, code distances and similarities of the candidates for the ``k`` nearest."""
        unseen = np.ones(len(self.codes), bool)
        at, distance, limit = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        for radius, flips in enumerate(_FLIPS):
            covered = _SEGMENTS * (radius + 1)
            if 4 * _SEGMENTS * len(flips) > len(self.codes) - len(at):  # comparing the rest costs less than looking it up
                rows, covered = np.flatnonzero(unseen), _BITS + 1
            else:
                rows = self._one_radius(code, radius)
                rows = rows[unseen[rows]]
            unseen[rows] = False
            at = np.concatenate([at, rows])
            distance = np.concatenate([distance, np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int64)])
            if limit is None:
                order = np.argsort(distance, kind="stable")
                kth = self._kth(order, at, k)
                if kth < len(order) and distance[order[kth]] < covered:
                    nearest = at[order[:kth + 1]]
                    similarity = self.units[nearest] @ unit
                    best = np.argsort(-similarity, kind="stable")
                    limit = max(distance[order[kth]], code_reach(similarity[best[self._kth(best, nearest, k)]], deviations))
            if covered > _BITS or (limit is not None and limit < covered):
                break
        if limit is not None:
            at, distance = at[distance <= limit], distance[distance <= limit]
        return at, distance, np.round(self.units[at] @ unit, 9)


def _matrix(lists: pa.ListArray, size: int) -> np.ndarray:
    return directions(lists.flatten().to_numpy().reshape(-1, size))


def _search_blocks(k: int, deviations: float):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.RecordBatch]] = {}
        indexes: dict[int, tuple[SegmentIndex, list, list]] = {}
        for batch in batches:
            sizes, asked = batch.column("size").to_numpy(), batch.column("asked").to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                held.setdefault(size, []).append(batch.filter(pa.array((sizes == size) & ~asked)))
                queries = batch.filter(pa.array((sizes == size) & asked))
                if not len(queries):
                    continue
                if size not in indexes:  # a task's queries come after all of its indexed rows
                    own = pa.Table.from_batches(held[size]).combine_chunks()
                    ids = own.column("ids").to_pylist()
                    units = np.concatenate([_matrix(part.column("v"), size) for part in held[size]])
                    indexes[size] = SegmentIndex(units, np.array([len(i) for i in ids], np.int64)), ids, own.column("key").to_pylist()
                    held[size] = []
                index, ids, keys = indexes[size]
                units = _matrix(queries.column("v"), size)
                out = []
                for key, unit, code in zip(queries.column("key").to_pylist(), units, binary_codes(units), strict=True):
                    at, distance, similarity = index.search(code, unit, k, deviations)
                    if len(at) > k:  # ties with the k-th stay until ids decide
                        kept = similarity >= -np.partition(-similarity, k - 1)[k - 1]
                        at, distance, similarity = at[kept], distance[kept], similarity[kept]
                    near = sorted((-s, i, int(d), keys[p]) for p, d, s in zip(at, distance, similarity, strict=True) for i in ids[p])
                    out += [(key, own_key, i, d, -float(s)) for s, i, d, own_key in near[:k]]
                names = ["key", "neighbour_key", "neighbour_id", "distance", "similarity"]
                types = [pa.string(), pa.string(), pa.int64(), pa.int32(), pa.float64()]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types, strict=True)], names)
    return searched


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            deviations: float = 2.0, index_block: int = 100_000) -> DataFrame:
    """The ``k`` rows most similar (by cosine) to every row that ``is_query`` (a condition
    on ``id``) picks: ``query_id, rank, neighbour_id, distance, similarity``, where
    ``distance`` is that of their codes.  Similarities equal to 9 places tie, and ties go to
    smaller ids.

    A neighbour is missed only if its code lies more than ``deviations`` standard deviations
    further than its angle suggests: with 2, about one in forty of those as far as the k-th,
    and fewer of the nearer ones.  Each task indexes one block of vectors once, and all
    queries stream past it.  Equal vectors are searched once, with their ``k + 1`` smallest ids.

    Rows without an id or a vector, or with a null, NaN or infinite component, take no part.
    Vectors of different lengths aren't compared, and a zero vector has similarity 0 to all.
    An id that occurs twice with different vectors counts as two rows; repeated rows count once.
    """
    v = F.col(vector_col)
    usable = v.isNotNull() & (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    same_zero = F.transform(v, lambda x: x.cast("double") + F.lit(0.0))
    rows = vectors.where(usable & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), same_zero.alias("v"))
    key = F.concat_ws("/", F.xxhash64("v"), F.xxhash64(F.lit(1), "v"))
    rows = stored(rows.withColumn("key", key).dropDuplicates(["id", "key"]), "vectors")
    smallest = Window.partitionBy("key").orderBy("id")
    index = (rows.withColumn("_rank", F.row_number().over(smallest)).where(F.col("_rank") <= k + 1)
             .groupBy("key").agg(F.first("v").alias("v"), F.sort_array(F.collect_list("id")).alias("ids")))
    queries = rows.where(is_query).select(F.col("id").alias("query_id"), "key")
    wanted = rows.where(is_query).dropDuplicates(["key"])
    blocks = max(1, math.ceil(rows.count() / index_block))
    indexed = index.select("key", "v", "ids", F.lit(False).alias("asked"), F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block"))
    asked = wanted.select("key", "v", F.array().cast("array<long>").alias("ids"), F.lit(True).alias("asked"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    dealt = indexed.unionByName(asked).withColumn("size", F.size("v")).repartitionById(blocks, F.col("block"))
    found = dealt.sortWithinPartitions("asked").drop("block").mapInArrow(_search_blocks(k + 1, deviations), _FOUND)
    order = [F.col("similarity").desc(), F.col("neighbour_id"), F.col("neighbour_key")]
    best = found.withColumn("_rank", F.row_number().over(Window.partitionBy("key").orderBy(*order))).where(F.col("_rank") <= k + 1)
    own = Window.partitionBy("query_id", "key").orderBy(*order)
    return (queries.join(best.drop("_rank"), "key").where("NOT (query_id = neighbour_id AND key = neighbour_key)")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", "neighbour_id", "distance", "similarity"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten nearest vectors of every vector whose id is a multiple of 100."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("id") % 100 == 0)
