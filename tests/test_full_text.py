"""The full-text index: phrase and word lookups against a scan, and ranking over odd texts."""

import re

import pytest

from loglens.operators import postings


@pytest.fixture
def texts():
    colours = ["red", "green", "Blue", "été", "the"]
    made = [(i, " ".join(colours[(i * j + j // 3) % 5] for j in range(i % 9)) + " the") for i in range(60)]
    return [*made, (100, None), (101, ""), (102, "!?"), (103, "the-the, RED"), (None, "red")]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(postings, "BLOCK_DOCUMENTS", 7)


def _words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def test_lookups_match_a_scan(spark, texts, small_blocks):
    index = postings.build_index(spark.createDataFrame(texts, "id long, text string"), "id", "text").cache()
    assert index.where("word = 'the'").count() > 5  # a word of all documents is spread over blocks
    phrases = [(1, "red green"), (2, "The the"), (3, "été"), (4, "blue the"), (5, "green missing"), (6, ""), (7, None), (8, "the red the")]
    asked = spark.createDataFrame(phrases, "p long, text string")
    holds = {True: lambda p, w: any(w[i:i + len(p)] == p for i in range(len(w))), False: lambda p, w: set(p) <= set(w)}
    for in_order, test in holds.items():
        want = {(p, d) for p, phrase in phrases for d, text in texts if d is not None and _words(phrase) and test(_words(phrase), _words(text))}
        assert {tuple(r) for r in postings.find_phrases(index, asked, "p", "text", in_order).collect()} == want


def test_ranking_is_the_same_for_any_blocks(spark, texts, monkeypatch):
    docs = spark.createDataFrame(texts, "id long, text string")
    asked = spark.createDataFrame([(1, "the"), (2, "RED été red"), (3, "missing"), (4, None)], "s long, text string")

    def ranked():
        found = postings.rank_documents(postings.build_index(docs, "id", "text"), asked, "s", "text", 5)
        return sorted((r.search_id, r["rank"], r.doc_id, round(r.score, 9)) for r in found.collect())

    whole = ranked()
    monkeypatch.setattr(postings, "BLOCK_DOCUMENTS", 7)
    monkeypatch.setattr(postings, "_SEARCHES_AT_ONCE", 1)
    assert ranked() == whole and [r[:2] for r in whole] == [(s, n) for s in (1, 2) for n in range(1, 6)]
    empty = postings.build_index(docs.limit(0), "id", "text")
    assert postings.rank_documents(empty, asked, "s", "text").count() == 0


def test_documents_are_shuffled_whole_into_blocks_of_bounded_size(spark, texts, monkeypatch):
    monkeypatch.setattr(postings, "_BLOCK_CHARACTERS", 100)
    index = postings.build_index(spark.createDataFrame(texts, "id long, text string"), "id", "text")
    plan = index._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Aggregate" not in plan  # no row per word before the shuffle
    assert index.select("block").distinct().count() > 5
    entry, = index.where("word = 'red'").selectExpr("inline(entries)").where("doc = 103").collect()
    assert (entry.length, entry.positions) == (3, [2])


def test_ranking_reads_the_index_twice(spark, texts, small_blocks, tmp_dir):
    postings.build_index(spark.createDataFrame(texts, "id long, text string"), "id", "text").write.parquet(f"{tmp_dir}/index")
    index, read = spark.read.parquet(f"{tmp_dir}/index"), spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    asked = spark.createDataFrame([(1, "the"), (2, "RED été red"), (None, "blue"), (4, "")], "s long, text string")
    found = postings.rank_documents(index.mapInArrow(watched, index.schema), asked, "s", "text", 5)
    assert {r.search_id for r in found.collect()} == {1, 2}
    assert read.value == 2 * index.count()  # once for word and document counts, once for the scores
