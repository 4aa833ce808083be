"""Full-text index and search.

The index holds one row per word and block of documents.  A word that every document
has is thus spread over as many rows as there are blocks, and whatever looks for
several words at once compares them block by block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators import ranking
from loglens.workspace import work_root

BLOCK_DOCUMENTS = 4096
_BLOCK_CHARACTERS = 16_000_000
_SEARCHES_AT_ONCE = 2000


def letter_words(text: Column | str) -> Column:
    """The longest runs of letters and decimal digits in the lower-cased text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), 1)


def _index_block(docs: pa.Table) -> pa.Table:
    """The index rows of one block from its ``doc``, ``block`` and ``words``."""
    docs = docs.append_column("length", pc.list_value_length(docs["words"])).sort_by(
        [("doc", "ascending"), ("length", "ascending")])
    ids, lengths = docs["doc"].to_numpy(), docs["length"].to_numpy()
    coded = pa.concat_arrays([c.flatten() for c in docs["words"].chunks]).dictionary_encode()
    codes = coded.indices.to_numpy()
    # rows that share id and length count as one document
    same = np.cumsum(np.r_[True, (ids[1:] != ids[:-1]) | (lengths[1:] != lengths[:-1])]) - 1
    owner = np.repeat(same, lengths)
    position = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = np.lexsort((position, owner, codes))
    codes, owner, position = codes[order], owner[order], position[order]
    entry = np.flatnonzero(np.r_[True, (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])])
    row = np.searchsorted(same, owner[entry])
    positions = pa.ListArray.from_arrays(pa.array(np.r_[entry, len(codes)], pa.int32()), pa.array(position, pa.int32()))
    entries = pa.StructArray.from_arrays([pa.array(ids[row]), pa.array(lengths[row], pa.int32()), positions], ["doc", "length", "positions"])
    word = np.flatnonzero(np.r_[True, codes[entry][1:] != codes[entry][:-1]])
    return pa.table({"word": coded.dictionary.take(pa.array(codes[entry][word])), "block": pa.array(np.full(len(word), docs["block"][0].as_py()), pa.int32()),
                     "entries": pa.ListArray.from_arrays(pa.array(np.r_[word, len(entry)], pa.int32()), entries)})


def build_index(docs: DataFrame, doc_col: str, text_col: str) -> DataFrame:
    """``word, block, entries``: for each document of the block that has the word, its ``doc``
    id, its ``length`` in words and the 0-based ``positions`` of the word, by ascending id.

    Ids must be unique.  Documents without an id or a word are left out.  Blocks are dealt by a
    hash of the id and hold about 4,096 documents, however ids are spread, or fewer if these are
    long.  Each is indexed in one task, so documents are shuffled whole and not word by word.
    """
    n_docs, characters = docs.agg(F.count(F.lit(1)), F.sum(F.length(text_col))).first()
    blocks = max(1, math.ceil(n_docs / BLOCK_DOCUMENTS), math.ceil((characters or 0) / _BLOCK_CHARACTERS))
    words = docs.where(F.col(doc_col).isNotNull()).select(F.col(doc_col).cast("long").alias("doc"), letter_words(text_col).alias("words"))
    dealt = words.where(F.size("words") > 0).select("doc", F.pmod(F.xxhash64("doc"), F.lit(blocks)).cast("int").alias("block"), "words")
    return dealt.groupBy("block").applyInArrow(
        _index_block, "word string, block int, entries array<struct<doc: long, length: int, positions: array<int>>>")


def find_phrases(index: DataFrame, phrases: DataFrame, id_col: str, text_col: str, in_order: bool = True) -> DataFrame:
    """``phrase_id, doc``: the documents that hold all words of a phrase, side by side and in
    order, or anywhere if ``in_order`` is false.  Phrases without a word match nothing.

    Only blocks in which every word of the phrase occurs are opened.
    """
    asked = phrases.select(F.col(id_col).alias("phrase_id"), letter_words(text_col).alias("_w")).select(
        "phrase_id", F.size("_w").alias("n"), F.posexplode("_w").alias("offset", "word"))
    met = asked.join(index, "word")
    full = met.groupBy("phrase_id", "block").agg(F.count(F.lit(1)).alias("_met"), F.first("n").alias("_n")).where("_met = _n")
    opened = met.join(full, ["phrase_id", "block"], "left_semi").select("phrase_id", "n", "offset", F.explode("entries").alias("e"))
    starts = F.transform("e.positions", lambda p: p - F.col("offset"))
    docs = opened.select("phrase_id", "n", F.col("e.doc").alias("doc"), starts.alias("starts")).groupBy("phrase_id", "doc").agg(
        F.first("n").alias("n"), F.collect_list("starts").alias("all")).where(F.size("all") == F.col("n"))
    if in_order:
        docs = docs.where(F.size(F.reduce("all", F.col("all")[0], F.array_intersect)) > 0)
    return docs.select("phrase_id", "doc")


def _score_block(n: int, mean_length: float):
    """A function that finds the ``n`` best documents of one block for each search."""

    def scored(postings: pd.DataFrame, searches: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(postings) and len(searches):
            docs = np.unique(np.concatenate(postings["docs"].tolist()))
            weights = {}
            for word, own, counts, lengths in zip(postings["word"], postings["docs"], postings["counts"], postings["lengths"], strict=True):
                weights[word] = np.searchsorted(docs, own), 2.2 * counts / (counts + 1.2 * (0.25 + 0.75 * lengths / mean_length))
            for search, words, rarity in zip(searches["search_id"], searches["words"], searches["rarity"], strict=True):
                score = np.zeros(len(docs))
                for word, r in zip(words, rarity, strict=True):
                    if word in weights:
                        at, weight = weights[word]
                        score[at] += r * weight
                places = np.flatnonzero(score)
                best = places[np.lexsort((docs[places], -np.round(score[places], 6)))[:n]]
                out.append(pd.DataFrame({"search_id": search, "doc_id": docs[best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"search_id": [], "doc_id": [], "score": []})
    return scored


def rank_documents(index: DataFrame, searches: DataFrame, id_col: str, text_col: str, n: int = 10) -> DataFrame:
    """The ``n`` documents that match each search text best (BM25, k1 1.2 and b 0.75):
    ``search_id, rank, doc_id, score``.  Scores equal to 6 places tie, ties go to smaller ids.

    ``index`` should be stored, as it is read several times.  Searches must have unique ids.
    Each block returns only its own best documents, so a word that all documents have costs
    no shuffle of all documents for each search.
    """
    asked = searches.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("search_id"), F.explode(F.array_distinct(letter_words(text_col))).alias("word"))
    words = asked.select("word").distinct()
    # every document has one word at its first position, so these entries are the documents
    firsts = F.filter("entries", lambda e: e["positions"][0] == 0).alias("firsts")
    sizes = index.select("word", "block", F.size("entries").alias("d"), firsts).select(
        "word", "block", "d", F.size("firsts").alias("docs"), F.reduce("firsts.length", F.lit(0).cast("long"), lambda a, b: a + b).alias("length"))
    # one pass for the totals and the words asked for; all other words share the row without one
    work_root(index.sparkSession)  # names the folder for checkpoints
    counts = sizes.join(words.withColumnRenamed("word", "asked"), F.col("word") == F.col("asked"), "left").groupBy(
        F.col("asked").alias("word")).agg(*[F.sum(c).alias(c) for c in ("d", "docs", "length")], F.max("block").alias("block")).checkpoint()
    n_docs, length, last_block = (total or 0 for total in counts.agg(F.sum("docs"), F.sum("length"), F.max("block")).first())
    mean_length = length / n_docs if n_docs else 1.0
    needed = index.join(words, "word", "left_semi")
    having = counts.select("word", "d")
    rarity = F.log1p((F.lit(n_docs) - F.col("d") + 0.5) / (F.col("d") + 0.5))
    worded = asked.join(having, "word").groupBy("search_id").agg(F.sort_array(F.collect_list(F.struct("word", rarity.alias("rarity")))).alias("w"))
    parts = max(1, math.ceil(searches.count() / _SEARCHES_AT_ONCE))
    part = F.pmod(F.xxhash64("search_id"), F.lit(parts)).cast("int")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = needed.select("block", every_part.alias("part"), "word", F.col("entries.doc").alias("docs"), F.col("entries.length").alias("lengths"),
                         F.transform("entries", lambda e: F.size(e["positions"])).alias("counts"))
    right = worded.select(F.explode(F.sequence(F.lit(0), F.lit(last_block))).alias("block"), part.alias("part"), "search_id",
                          F.col("w.word").alias("words"), F.col("w.rarity").alias("rarity"))
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(
        _score_block(n, mean_length), "search_id long, doc_id long, score double")
    order = [F.round("score", 6).desc(), F.col("doc_id")]
    return ranking.top_n_per_group(found, ["search_id"], order, n).select("search_id", "rank", "doc_id", "score")
