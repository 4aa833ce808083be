"""What each of several document filters removes, alone and beside the others.

Filters that overlap get different credit in different orders.  For a set of filters
let v(S) be the number of documents that fail at least one filter of S.  The potential
of this game, P(S) = (v(S) + sum of P(S without i) over i in S) / |S| with P({}) = 0,
gives each filter's mean over all orders, its Shapley value, as P(all) - P(all without
it); every step of every order is a difference of two v.  So one pass over the texts and
32 counts per part of the corpus answer for all 120 orders.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.text import slices, words

FILTERS = "ABCDE"
_COALITIONS = 1 << len(FILTERS)
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#$%&*|", np.uint8))
_CAPITALS = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
_STARTS = np.arange(256) & 0xC0 != 0x80  # bytes that begin a code point


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def text_failures(texts: pa.Array, min_words: int = 200, distinct_percent: int = 50, capital_percent: int = 2) -> np.ndarray:
    """One bit per filter that each text fails by itself: A too few words, B too few
    distinct ones, C too many capitals, D any of the characters ``#$%&*|``."""
    texts = texts.cast(pa.large_binary())
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
    distinct, codes, ends = words(texts.cast(pa.large_string()), lower=False)
    n_words = np.diff(ends)
    owned = np.sort(np.repeat(np.arange(len(texts)), n_words) * max(1, len(distinct)) + codes)
    first = np.diff(owned, prepend=-1) != 0
    n_distinct = np.bincount(owned[first] // max(1, len(distinct)), minlength=len(texts))
    points = _per_text(_STARTS[data], bounds)
    failed = [n_words < min_words, 100 * n_distinct < distinct_percent * n_words,
              100 * _per_text(_CAPITALS[data], bounds) > capital_percent * points, _per_text(_SYMBOLS[data], bounds) > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(failed))


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source, null as the empty string), ``digest`` of the text
    and ``failed``, the bits of the filters A to D that the text fails."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                digest = [hashlib.sha256(t.as_buffer()).digest() for t in texts.cast(pa.large_binary())]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pc.fill_null(rows.column("part"), ""), pa.array(digest, pa.binary()),
                     pa.array(text_failures(texts), pa.int32())], ["doc_id", "part", "digest", "failed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("part"), "text").mapInArrow(
        judged, "doc_id long, part string, digest binary, failed int")


def failure_patterns(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones per ``part`` and set of failed filters.

    Filter E fails a text that a smaller doc_id holds too.  Copies are counted before
    they are compared, so a text that fills a third of the corpus makes a few rows.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    rows = failures(docs).join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
    kind = ["digest", "part", "failed", "good", "toxic"]
    copies = (rows.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"),
                                  F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed")))
    each = copies.withColumn("smallest", F.min("first.doc_id").over(Window.partitionBy("digest")))
    original = F.col("unnamed") + F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    split = F.explode(F.array(F.struct(F.col("failed").alias("mask"), original.alias("docs")),
                              F.struct((F.col("failed") + 16).alias("mask"), (F.col("n") - original).alias("docs"))))
    return (each.select("part", "good", "toxic", split.alias("s")).groupBy("part", "s.mask")
            .agg(F.sum("s.docs").alias("docs"), F.sum(F.when(F.col("good"), F.col("s.docs")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("s.docs")).otherwise(0)).alias("toxic")))


def potentials(removed: np.ndarray) -> np.ndarray:
    """Potential of every coalition, times the least common multiple that keeps all of
    them whole, from the number that each coalition removes (last axis)."""
    n = removed.shape[-1].bit_length() - 1
    scale = math.lcm(*[size * math.comb(size, k) for size in range(1, n + 1) for k in range(1, size + 1)])
    out = np.zeros(removed.shape, np.int64)
    for s in range(1, 1 << n):  # a coalition's parts have smaller numbers
        members = [i for i in range(n) if s >> i & 1]
        out[..., s] = (scale * removed[..., s] + sum(out[..., s ^ 1 << i] for i in members)) // len(members)
    return out


def shapley_totals(removed: np.ndarray) -> np.ndarray:
    """What each player removes, summed over all orders of the players."""
    n = removed.shape[-1].bit_length() - 1
    every = (1 << n) - 1
    scale = math.lcm(*[size * math.comb(size, k) for size in range(1, n + 1) for k in range(1, size + 1)])
    p = potentials(removed)
    return np.stack([(p[..., every] - p[..., every ^ 1 << i]) * math.factorial(n) // scale for i in range(n)], -1)


def _orders() -> pd.DataFrame:
    """Every step of every order: its filter and the filters applied before it."""
    steps = []
    for order in itertools.permutations(range(len(FILTERS))):
        before = 0
        for k, i in enumerate(order):
            steps.append(("".join(FILTERS[j] for j in order), k + 1, i, before))
            before |= 1 << i
    return pd.DataFrame(steps, columns=["filter_order", "step", "filter", "before"])


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every step of all 120 orders of the filters A to E, for each source of the documents.

    ``kept`` remain after the step and ``removed`` go with it; ``redundant`` fail its filter
    but went before; ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are
    the removed ones so labelled; ``shapley`` is what its filter removes, over all orders.

    Null texts are empty.  A row without doc_id has no labels and counts as an original;
    rows that share a doc_id and a text count one by one, none as the other's copy.  If
    labels repeat a doc_id, any mark counts.  No documents give no rows.
    """
    patterns = failure_patterns(docs, labels).groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("patterns"))
    met = (np.arange(_COALITIONS)[:, None] & np.arange(_COALITIONS)) != 0  # coalition, pattern

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orders = _orders()
        own, before = orders["filter"].to_numpy(), orders["before"].to_numpy()
        after, alone, others = before | 1 << own, 1 << own, (_COALITIONS - 1) ^ 1 << own
        for batch in batches:
            for part, found in zip(batch["part"], batch["patterns"], strict=True):
                counts = np.zeros((_COALITIONS, 3), np.int64)
                for p in found:
                    counts[p["mask"]] = p["docs"], p["good"], p["toxic"]
                v, good, toxic = (met @ counts).T
                removed = v[after] - v[before]
                yield orders[["filter_order", "step"]].assign(
                    part=part, kept=counts[:, 0].sum() - v[after], removed=removed, redundant=v[alone] - removed,
                    unique_fails=v[-1] - v[others], good_lost=good[after] - good[before],
                    toxic_lost=toxic[after] - toxic[before], shapley=shapley_totals(v)[own])

    return patterns.mapInPandas(steps, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                    "unique_fails long, good_lost long, toxic_lost long, shapley long")


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All orders of five quality filters over the documents, by source."""
    return filter_audit(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
