"""From raw documents to packed training windows.

``STAGES`` are applied in order; each takes the documents that its predecessor kept,
and all but the last return documents with their own columns.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontaminate, jaccard, lines, packing, quality
from loglens.llm.storage import delete, discarding
from loglens.llm.text import tokenizer_file
from loglens.workspace import new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network, trained on the labelled ones, accepts."""
    network = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(docs, network, into="_quality").where("_quality >= 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one holds; ``n_chars`` follows the text."""
    own = {c: f"_own_{c}" for c in ("n_lines", "n_dropped") if c in docs.columns}  # the counts have these names
    kept = lines.dedup_lines(docs.withColumnsRenamed(own)).withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return jaccard.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token windows of the remaining documents, one row per piece."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with ExitStack() as before:  # what the stage before wrote, needed until this one is written
        for name, stage in STAGES[:-1]:
            path = new_run_dir(spark, f"pipeline-{name.replace(' ', '-')}")
            with discarding(spark):
                stage(spark, docs, sf_dir).write.parquet(path)
            before.close()
            docs = spark.read.parquet(path)
            before.callback(delete, spark, path)
        before.pop_all()
    return STAGES[-1][1](spark, docs, sf_dir)
