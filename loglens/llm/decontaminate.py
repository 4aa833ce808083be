"""Find test items inside training documents.

A short item has a tiny Jaccard similarity to a long document that holds it, so
the search asks for containment instead.  Items are partitioned by size; from
each item the shingles with the smallest hashes (its MinHash sketch) are looked
up in the documents, as many as its partition needs so that no document with
enough of the item can lack all of them.  Candidates are then verified on all of
the item's shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm import text
from loglens.llm.filters import HashFilter
from loglens.llm.storage import stored

_LAST = 2**63 - 1


def _item_shingles(items: DataFrame, item_id: str, item_text: str, words: int) -> DataFrame:
    """Distinct shingles of every item: ``item_id``, ``hash``."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text.slices(batch, "t"):
                hashes, bounds = text.shingle_hashes(texts, words)
                ids = rows.column("i").take(pa.array(np.repeat(np.arange(len(texts)), np.diff(bounds))))
                yield pa.RecordBatch.from_arrays([ids, pa.array(hashes.view(np.int64))], ["item_id", "hash"])

    kind = dict(items.dtypes)[item_id]
    picked = items.select(F.col(item_id).alias("i"), F.col(item_text).alias("t"))
    return picked.mapInArrow(shingles, f"item_id {kind}, hash long").distinct()


def contained_items(docs: DataFrame, items: DataFrame, words: int = 5, containment: float = 0.8,
                    item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and an item of which the document holds at least
    ``containment`` of the distinct ``words``-word shingles.

    Returns ``doc_id, item_id, n_shared, n_shingles, containment``.  Words are
    split at white space and A-Z is lower-cased.  An item with fewer words only
    matches a text that equals it; one without words matches nothing.  Rows of
    ``docs`` that share an id, or have none, are searched as one document.  Other
    columns are ignored.
    """
    by_item = Window.partitionBy("item_id")
    shingles = _item_shingles(items, item_id, item_text, words)
    spread = shingles.withColumn("_items", F.count("*").over(Window.partitionBy("hash")))
    # size partitions double; all items of one get the sketch size of its largest
    upper = F.pow(F.lit(2), F.ceil(F.log2("n")))
    sketch = F.floor((1 - containment) * upper + 1e-9) + 1
    index = stored(
        spread.withColumn("n", F.count("*").over(by_item))
        # of equally good shingles, those of few items keep boilerplate from pairing everything
        .withColumn("_rank", F.row_number().over(by_item.orderBy("_items", "hash")))
        .select("item_id", "hash", "n", (F.col("_rank") <= sketch).alias("in_sketch")), "test-items")
    spark = docs.sparkSession
    sketches = spark.sparkContext.broadcast(HashFilter.build(index.where("in_sketch").select("hash")))
    everything = spark.sparkContext.broadcast(HashFilter.build(index.select("hash")))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text.slices(batch):
                hashes, bounds = text.shingle_hashes(texts, words)
                row = np.repeat(np.arange(len(texts)), np.diff(bounds))
                wanted = np.zeros(len(texts), bool)
                wanted[row[sketches.value.test(hashes)]] = True
                some = np.flatnonzero(wanted[row])
                some = some[everything.value.test(hashes[some])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc").take(pa.array(row[some])), pa.array(hashes[some].view(np.int64))], ["doc", "hash"])

    found = stored(docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), "text")
                   .mapInArrow(hits, "doc long, hash long").distinct(), "test-item-shingles")
    candidates = found.join(index.where("in_sketch"), "hash").select("doc", "item_id").distinct()
    shared = (candidates.join(index.select("item_id", "hash", "n"), "item_id").join(found, ["doc", "hash"])
              .groupBy("doc", "item_id", "n").agg(F.count("*").alias("n_shared")))
    return (shared.where(F.col("n_shared") >= F.lit(containment) * F.col("n") - 1e-9)
            .select(F.when(F.col("doc") != _LAST, F.col("doc")).alias("doc_id"), "item_id", "n_shared",
                    F.col("n").alias("n_shingles"), (F.col("n_shared") / F.col("n")).alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame, **how) -> DataFrame:
    """``docs`` without the rows that hold a test item.  Each row is judged by its own text,
    also where rows share a doc_id or have none."""
    row = F.xxhash64("doc_id", "text")
    held = contained_items(docs.select(row.alias("doc_id"), "text"), items, **how).select(F.col("doc_id").alias("_held")).distinct()
    return docs.join(held, row == held["_held"], "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contained_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
