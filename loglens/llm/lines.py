"""Remove lines that an earlier document already holds.

Hashes of all lines seen so far are kept in sorted runs, bucketed by hash.  A
new batch of documents is joined with the runs bucket by bucket, without
shuffling them; lines that no run holds become a run of their own.  When a level
has ``fanout`` runs they are merged into one run of the next level, so a batch
meets only a few runs however many came before it.
"""

from __future__ import annotations

import functools
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loglens.llm.storage import stored
from loglens.llm.text import SPACES

_KEY = ["_line_a", "_line_b"]
_LAST = 2**63 - 1
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """The line hashes of all batches so far, each with the first document that
    holds it, as levelled runs in catalog tables."""

    def __init__(self, spark: SparkSession, fanout: int = 3, buckets: int | None = None):
        self.spark, self.fanout = spark, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"line_runs_{uuid.uuid4().hex[:12]}"
        self.levels: list[list[str]] = []
        self.made = 0

    def _write(self, level: int, keys: DataFrame) -> None:
        table = f"{self.name}_{self.made}"
        self.made += 1
        (keys.repartition(self.buckets, *_KEY).write.bucketBy(self.buckets, *_KEY).sortBy(*_KEY)
         .format("parquet").saveAsTable(table))
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(table)
        if len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = self.levels[level], []
            self._write(level + 1, functools.reduce(DataFrame.unionByName, map(self.spark.table, merged)))
            self._drop(merged)

    def _drop(self, tables: list[str]) -> None:
        for table in tables:
            self.spark.sql(f"DROP TABLE {table}")

    def add(self, keys: DataFrame) -> None:
        """Keep those of a batch's distinct keys that no run holds as a new run.
        Batches come in ascending document order."""
        for table in [t for level in self.levels for t in level]:
            keys = keys.join(self.spark.table(table), _KEY, "left_anti")
        self._write(0, keys)

    def close(self) -> DataFrame:
        """All keys with their first documents, stored outside the runs, which are dropped."""
        tables = [t for level in self.levels for t in level]
        out = stored(functools.reduce(DataFrame.unionByName, map(self.spark.table, tables)), "first-lines")
        self._drop(tables)
        self.levels = []
        return out


def _line_key(line: Column) -> Column:
    return F.btrim(F.translate(line, _UPPER, _LOWER), F.lit(SPACES))


@F.pandas_udf(StringType())
def _without(text: pd.Series, dropped: pd.Series) -> pd.Series:
    """Texts without the lines at the given places; null where none is dropped."""
    def kept(t, places):
        if places is None:
            return None
        gone = set(places.tolist())
        return "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone)

    return pd.Series([kept(t, p) for t, p in zip(text, dropped, strict=True)], dtype=object)


def dedup_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, fanout: int = 3) -> DataFrame:
    """Drop every line of ``docs`` (``doc_id``, ``text``, ...) whose key a document
    of smaller id also holds.

    A line's key is the line without ASCII white space at its ends and with A-Z in
    lower case; keys under ``min_chars`` characters are left alone.  Documents are
    added in ``batches`` of ascending ids.  The result has all columns of ``docs``
    with the remaining lines as ``text``, plus ``n_lines`` (before) and ``n_dropped``,
    which replace columns of these names.  A null text counts as one empty line.
    Rows with the same id are one document; those without an id are one document
    that comes last.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped").withColumn("text", F.coalesce("text", F.lit("")))
    owner = F.coalesce("doc_id", F.lit(_LAST)).alias("_doc")
    version = F.xxhash64("text").alias("_version")
    lines = (docs.select(owner, version, F.posexplode(F.split("text", "\n")).alias("_at", "_line"))
             .withColumn("_line", _line_key(F.col("_line"))).where(F.length("_line") >= min_chars)
             .select("_doc", "_version", "_at", F.xxhash64("_line").alias(_KEY[0]),
                     F.xxhash64(F.lit("second"), "_line").alias(_KEY[1])))
    lines = stored(lines, "lines")
    cuts = lines.approxQuantile("_doc", [i / batches for i in range(1, batches)], 0.01)
    bounds = [None, *sorted({int(c) for c in cuts}), None]

    runs = LineRuns(spark, fanout)
    for low, high in zip(bounds, bounds[1:]):
        batch = lines
        batch = batch.where(F.col("_doc") > low) if low is not None else batch
        batch = batch.where(F.col("_doc") <= high) if high is not None else batch
        runs.add(batch.groupBy(*_KEY).agg(F.min("_doc").alias("_first")))
    first = runs.close()

    dropped = (lines.join(first, _KEY).where("_doc > _first").groupBy("_doc", "_version")
               .agg(F.collect_set("_at").alias("_dropped")))
    joined = docs.withColumns({"_doc": owner, "_version": version}).join(dropped, ["_doc", "_version"], "left")
    kept = _without(F.when(F.col("_dropped").isNotNull(), F.col("text")), "_dropped")
    return joined.select(
        *[F.coalesce(kept, "text").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def document_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without lines of earlier documents."""
    kept = dedup_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
