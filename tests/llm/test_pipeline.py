"""The whole pipeline over odd and empty tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus import documents

COLUMNS = "doc_id", "text", "source", "score", "n_lines", "n_dropped"


@pytest.fixture
def tables(spark, tmp_dir):
    docs, _ = documents(spark)
    leak = "exact words of a test item that one document without an id holds in full"
    more = spark.createDataFrame([(None, leak), (None, "a clean text without an id " * 9), (3, "a unique text that shares its id " * 9)],
                                 "doc_id long, text string")
    docs = docs.select("doc_id", "text", "source").unionByName(more.withColumn("source", F.lit("x")))
    docs = docs.withColumns({"score": F.lit("own"), "n_lines": F.lit("own"), "n_dropped": F.lit(7)})
    docs.write.parquet(os.path.join(tmp_dir, "documents.parquet"))
    docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).distinct().write.parquet(os.path.join(tmp_dir, "labels.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(os.path.join(tmp_dir, "benchmark.parquet"))
    return docs, tmp_dir


def test_each_stage_keeps_clean_rows_and_columns(spark, tables):
    docs, folder = tables
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == list(COLUMNS)
        assert docs.where("score <> 'own' OR n_lines <> 'own' OR n_dropped <> 7").count() == 0
    texts = {r.text for r in docs.collect()}
    assert {"a clean text without an id " * 9, "a unique text that shares its id " * 9} <= texts
    assert not any(t and t.startswith("exact words") for t in texts)


def test_run_leaves_only_the_last_documents_behind(spark, tables):
    from loglens.workspace import work_root

    _, folder = tables
    root = work_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    assert corpus_pipeline.run(spark, folder).count() > 0
    assert {name.rsplit("-", 1)[0] for name in set(os.listdir(root)) - before} & {"pipeline-quality", "lines", "pipeline-near-copies"} == set()


def test_empty_tables(spark, tables, tmp_path):
    _, folder = tables
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
