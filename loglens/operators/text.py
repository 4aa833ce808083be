"""Text operators: tokens, word counts and the inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.parsing import tokens


def word_counts(df: DataFrame, text_col: str, sep_regex: str = " ", keys: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each token (per ``keys``); empty tokens are dropped."""
    toks = df.select(*keys, F.explode(tokens(text_col, sep_regex)).alias("word"))
    return toks.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def word_doc_pairs(df: DataFrame, doc_col: str, text_col: str, sep_regex: str = r"\s+") -> DataFrame:
    """Distinct (word, document) pairs: the flat, unbounded-safe form of the index."""
    return _document_words(df, doc_col, text_col, sep_regex).distinct()


def _document_words(df: DataFrame, doc_col: str, text_col: str, sep_regex: str) -> DataFrame:
    """(word, document) pairs, each once per row of ``df``."""
    words = F.explode(F.array_distinct(F.split(F.col(text_col), sep_regex, -1)))
    return df.select(words.alias("word"), F.col(doc_col).alias("doc")).where("word <> ''")


def inverted_index(df: DataFrame, doc_col: str, text_col: str, sep_regex: str = r"\s+") -> DataFrame:
    """Per word, the ascending array of distinct documents containing it.

    Words repeated inside a row are dropped before anything is shuffled; a document
    spread over several rows is still listed once.
    """
    pairs = _document_words(df, doc_col, text_col, sep_regex)
    return pairs.groupBy("word").agg(F.sort_array(F.collect_set("doc")).alias("docs"))


def index_lines(index: DataFrame, word_col: str = "word", docs_col: str = "docs") -> DataFrame:
    """Render index rows as text lines ``word<TAB>doc1 doc2 ...``."""
    return index.select(F.concat(F.col(word_col), F.lit("\t"),
                                 F.array_join(F.transform(docs_col, lambda d: d.cast("string")), " "))
                        .alias("value"))
