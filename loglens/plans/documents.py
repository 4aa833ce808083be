"""Jobs over the ``documents`` text table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import postings, ranking, text
from loglens.sources.files import read_table, write_lines, write_parquet
from loglens.workspace import new_run_dir


def inverted_index_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per whitespace token, the sorted distinct documents containing it; the
    index is also written as ``word<TAB>doc1 doc2 ...`` text lines.

    The index is computed once and stored as Parquet; the text lines and the
    returned table are both read from that copy.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    index = text.inverted_index(docs, "doc_id", "text").select("word", "docs", F.size("docs").cast("long").alias("n_docs"))
    out = out_dir or new_run_dir(spark, "inverted_index")
    write_parquet(index, f"{out}/index", mode="overwrite")
    stored = spark.read.parquet(f"{out}/index")
    write_lines(text.index_lines(stored), f"{out}/lines", mode="overwrite")
    return stored


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every whitespace token over all document texts."""
    docs = read_table(spark, data_dir, "documents").select("text")
    return text.word_counts(docs, "text", r"\s+")


def document_top_words_per_source(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent whitespace tokens of each document source, ties to
    the smaller token, with their count and rank."""
    docs = read_table(spark, data_dir, "documents").select("source", "text")
    counts = text.word_counts(docs, "text", r"\s+", keys=("source",))
    top = ranking.top_n_per_group(counts, ["source"], [F.col("n").desc(), F.col("word").asc()], n)
    return top.select("source", "word", "n", "rank")


def document_search_ranking(spark: SparkSession, data_dir: str, n: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ``n`` documents that best match each text of ``benchmark``, best first.  The
    full-text index stays in ``out_dir`` for further searches."""
    out = out_dir or new_run_dir(spark, "full_text_index")
    write_parquet(postings.build_index(read_table(spark, data_dir, "documents"), "doc_id", "text"), out, mode="overwrite")
    found = postings.rank_documents(spark.read.parquet(out), read_table(spark, data_dir, "benchmark"), "item_id", "text", n)
    return found.withColumnRenamed("search_id", "item_id")


DOCUMENT_TOKENS_CTE = r"""
toks AS (SELECT source, unnest(list_filter(regexp_split_to_array(text, '\s+'), lambda w: w <> '')) AS word
         FROM documents)
"""

REFERENCE_SQL = {
    "document_search_ranking": r"""
        WITH t AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS word FROM documents),
        f AS (SELECT doc_id, word, count(*) AS f FROM t GROUP BY ALL),
        l AS (SELECT doc_id, count(*) AS l FROM t GROUP BY ALL),
        d AS (SELECT word, ln(1 + ((SELECT count(*) FROM l) - count(*) + 0.5) / (count(*) + 0.5)) AS rarity FROM f GROUP BY ALL),
        q AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS word FROM benchmark),
        s AS (SELECT item_id, doc_id, sum(rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / (SELECT avg(l) FROM l)))) AS score
              FROM q JOIN d USING (word) JOIN f USING (word) JOIN l USING (doc_id) GROUP BY ALL),
        r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 6) DESC, doc_id) AS rank FROM s)
        SELECT item_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM r WHERE rank <= 10""",
    "document_word_count": "WITH " + DOCUMENT_TOKENS_CTE + "SELECT word, count(*) AS n FROM toks GROUP BY word",
    "document_top_words_per_source": "WITH " + DOCUMENT_TOKENS_CTE + """,
        c AS (SELECT source, word, count(*) AS n FROM toks GROUP BY 1, 2),
        r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY n DESC, word) AS rank FROM c)
        SELECT source, word, n, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 3""",
    "inverted_index_documents": r"""
        WITH t AS (SELECT doc_id, unnest(list_filter(regexp_split_to_array(text, '\s+'), lambda w: w <> '')) AS word
                   FROM documents),
        p AS (SELECT DISTINCT word, doc_id FROM t)
        SELECT word, list_sort(list(doc_id)) AS docs, count(*) AS n_docs FROM p GROUP BY word""",
}

JOBS = [
    "inverted_index_documents",
    "document_word_count",
    "document_top_words_per_source",
    "document_search_ranking",
]
