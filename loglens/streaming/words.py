"""Word-count streams: per period, sliding windows, running totals, distinct
words and per-period volumes, over socket lines, files or broker messages.

Tokens are the pieces of a line split on single spaces, empty pieces dropped;
case, tabs and punctuation stay.  Periods are tumbling windows of event time
aligned to 00:00:00 UTC.  Each batch stores what it adds to its periods, and
reading adds the batches up, so a row counts in its own period however late it
arrives and a resumed stream gives the same result as a fresh run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.parsing import tokens, utf8_text
from loglens.operators import ranking
from loglens.streaming import sinks, sources, state, windows
from loglens.workspace import new_run_dir

MESSAGE_KEY = ["topic", "part_no", "msg_offset"]


def socket_word_lines(spark: SparkSession, data_dir: str | None, host: str | None = None,
                      port: int | None = None) -> DataFrame:
    """The word channel as a stream of ``recv_ts, line``: from a live socket when
    ``host`` is given, else replayed from the stored ``socket_lines`` table."""
    if host is not None:
        return sources.socket_lines(spark, host, int(port))
    s = sources.table_stream(spark, data_dir, "socket_lines")
    return s.where(F.col("channel") == "words").select("recv_ts", "line")


def message_stream(spark: SparkSession, data_dir: str | None, topics: Sequence[str],
                   bootstrap_servers: str | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """Messages of ``topics`` as they come, redelivered copies included: from a live broker
    when ``bootstrap_servers`` is given, else replayed from the stored ``topic_messages``."""
    if bootstrap_servers is not None:
        m = sources.kafka_messages(spark, bootstrap_servers, list(topics), starting_offsets)
    else:
        m = sources.table_stream(spark, data_dir, "topic_messages")
    return m.where(F.col("topic").isin(list(topics)))


def topic_stream(spark: SparkSession, data_dir: str | None, topics: Sequence[str],
                 bootstrap_servers: str | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """Messages of ``topics`` as ``ts, line`` with their ``MESSAGE_KEY``, redelivered
    copies included.  Values are decoded as UTF-8 with bad bytes replaced by U+FFFD."""
    m = message_stream(spark, data_dir, topics, bootstrap_servers, starting_offsets)
    return m.select(*MESSAGE_KEY, "ts", utf8_text("msg_value").alias("line"))


def token_rows(lines: DataFrame, ts_col: str, line_col: str = "line") -> DataFrame:
    return lines.select(F.col(ts_col).alias("ts"), F.explode(tokens(line_col, " ")).alias("word"))


def period_word_counts(lines: DataFrame, ts_col: str, seconds: int) -> DataFrame:
    """(period_start, word, n) counts of the given lines."""
    agg = token_rows(lines, ts_col).groupBy(F.window("ts", f"{int(seconds)} seconds").alias("w"), "word").agg(
        F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("w.start").alias("period_start"), "word", "n")


def run_additive_query(spark: SparkSession, stream: DataFrame, summarize: Callable[[DataFrame], DataFrame],
                       keys: Sequence[str], sums: Sequence[str], run_dir: str, skip_empty: bool = False, extra=(),
                       once: Sequence[str] = (), folds: Mapping[str, Callable[[str], Column]] | None = None,
                       horizon: str | None = None) -> DataFrame:
    """Run a stream whose batches only add to the sums of their ``keys``, and return
    the sums over all batches.  ``folds`` names further columns with the aggregate, such
    as a minimum, that merges them.

    ``summarize`` turns a batch's rows into its ``keys`` and ``sums``.  With ``once``,
    rows that share these columns count once, in whichever batch they come, or only within
    a ``horizon`` such as ``"1 day"`` (see :func:`state.first_deliveries`).
    Re-running with the same ``run_dir`` resumes from the checkpoint; a replayed
    batch overwrites its own part.
    """
    history = f"{run_dir}/history"
    write = sinks.history_writer(history, skip_empty, extra)
    if once:
        stream = state.first_deliveries(stream, once, horizon)
    sinks.run_available(stream.writeStream.foreachBatch(lambda df, i: write(df, i, summarize)),
                        f"{run_dir}/checkpoint", output_mode="append")
    schema = summarize(stream).schema
    merged = dict.fromkeys(sums, F.sum) | dict(folds or {})
    total = sinks.read_history(spark, history, schema).groupBy(*keys).agg(*[merge(c).alias(c) for c, merge in merged.items()])
    return total.select(*keys, *[F.col(c).cast(schema[c].dataType).alias(c) for c in merged])


def run_update_query(spark: SparkSession, stream: DataFrame, keys: Sequence[str], values: Sequence[str],
                     run_dir: str, skip_empty: bool = False, extra=(), output_mode: str = "update") -> DataFrame:
    """Run a stream whose rows replace earlier ones of their ``keys`` to the end of its
    input and return, per key, its latest values.  Re-running with the same ``run_dir`` resumes from the
    checkpoint and replays no finished batch."""
    history = f"{run_dir}/history"
    sinks.run_available(stream.writeStream.foreachBatch(sinks.history_writer(history, skip_empty, extra)),
                        f"{run_dir}/checkpoint", output_mode=output_mode)
    return sinks.latest_per_key(sinks.read_history(spark, history, stream.schema), keys, values)


def stream_socket_word_count(spark: SparkSession, data_dir: str, host: str | None = None, port: int | None = None,
                             run_dir: str | None = None, seconds: int = 15) -> DataFrame:
    """Word counts per 15-second period of the socket word stream (not cumulative)."""
    run = run_dir or new_run_dir(spark, "socket_word_count")
    return run_additive_query(spark, socket_word_lines(spark, data_dir, host, port),
                              lambda lines: period_word_counts(lines, "recv_ts", seconds), ["period_start", "word"], ["n"], run)


def stream_topic_word_count(spark: SparkSession, data_dir: str, topics: Sequence[str] = ("word_lines",),
                            bootstrap_servers: str | None = None, starting_offsets: str = "earliest",
                            run_dir: str | None = None, seconds: int = 15, horizon: str | None = None) -> DataFrame:
    """Word counts per 15-second period of broker messages, each message once, or with a
    ``horizon`` once within that time of its first delivery."""
    run = run_dir or new_run_dir(spark, "topic_word_count")
    return run_additive_query(spark, topic_stream(spark, data_dir, topics, bootstrap_servers, starting_offsets),
                              lambda lines: period_word_counts(lines, "ts", seconds), ["period_start", "word"], ["n"], run,
                              once=MESSAGE_KEY, horizon=horizon)


def stream_event_body_word_count(spark: SparkSession, data_dir: str, bootstrap_servers: str | None = None,
                                 run_dir: str | None = None, seconds: int = 15) -> DataFrame:
    """Word counts per 15-second period of binary event bodies decoded to text."""
    return stream_topic_word_count(spark, data_dir, ("event_bodies",), bootstrap_servers,
                                   run_dir=run_dir or new_run_dir(spark, "event_body_word_count"), seconds=seconds)


def stream_sliding_word_count(spark: SparkSession, data_dir: str, host: str | None = None, port: int | None = None,
                              run_dir: str | None = None, length: int = 90, slide: int = 30) -> DataFrame:
    """Word counts over 90-second windows sliding by 30 seconds, labelled by window end.

    Each batch goes to two outputs: the result history and a JSON audit log of
    what it adds to its windows."""
    run = run_dir or new_run_dir(spark, "sliding_word_count")

    def audit(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").json(f"{run}/audit/batch_id={batch_id}")

    counts = windows.sliding_word_counts(socket_word_lines(spark, data_dir, host, port), "recv_ts", tokens("line", " "), length, slide)
    return run_additive_query(spark, counts, lambda added: added, ["window_end", "word"], ["n"], run, extra=[audit])


def stream_hottest_words_window(spark: SparkSession, data_dir: str, host: str | None = None,
                                port: int | None = None, run_dir: str | None = None, n: int = 3) -> DataFrame:
    """The three most frequent words of each sliding 90-second window (ties to the smaller word)."""
    counts = stream_sliding_word_count(spark, data_dir, host, port, run_dir or new_run_dir(spark, "hottest_words"))
    top = ranking.top_n_per_group(counts, ["window_end"], [F.col("n").desc(), F.col("word").asc()], n)
    return top.select("window_end", "rank", "word", "n")


def stream_running_word_count(spark: SparkSession, data_dir: str, host: str | None = None, port: int | None = None,
                              run_dir: str | None = None) -> DataFrame:
    """Word counts since the start of the stream, kept in the checkpoint across
    restarts (state never expires, as every word stays reportable)."""
    run = run_dir or new_run_dir(spark, "running_word_count")
    toks = token_rows(socket_word_lines(spark, data_dir, host, port), "recv_ts")
    counts = toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return run_update_query(spark, counts, ["word"], ["n"], run)


def stream_distinct_words_recoverable(spark: SparkSession, data_dir: str, topics: Sequence[str] = ("word_lines",),
                                      bootstrap_servers: str | None = None, run_dir: str | None = None,
                                      seconds: int = 15) -> DataFrame:
    """Distinct words of each 15-second period of a topic stream.  Restarted with
    the same ``run_dir`` it resumes from its checkpoint; replayed batches
    overwrite their own output, so no period is lost or written twice."""
    run = run_dir or new_run_dir(spark, "distinct_words")
    return stream_topic_word_count(spark, data_dir, topics, bootstrap_servers, run_dir=run, seconds=seconds).select(
        "period_start", "word")


def stream_skip_empty_batches(spark: SparkSession, data_dir: str, host: str | None = None, port: int | None = None,
                              run_dir: str | None = None, seconds: int = 15) -> DataFrame:
    """Lines and words per 15-second period; batches without rows write nothing."""
    run = run_dir or new_run_dir(spark, "period_volumes")

    def volumes(lines: DataFrame) -> DataFrame:
        per_line = lines.select("recv_ts", F.size(tokens("line", " ")).alias("k"))
        agg = per_line.groupBy(F.window("recv_ts", f"{int(seconds)} seconds").alias("w")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("k").cast("long").alias("words"))
        return agg.select(F.col("w.start").alias("period_start"), "lines", "words")

    return run_additive_query(spark, socket_word_lines(spark, data_dir, host, port), volumes, ["period_start"],
                              ["lines", "words"], run, skip_empty=True)


JOBS = [
    "stream_socket_word_count",
    "stream_topic_word_count",
    "stream_event_body_word_count",
    "stream_sliding_word_count",
    "stream_hottest_words_window",
    "stream_running_word_count",
    "stream_distinct_words_recoverable",
    "stream_skip_empty_batches",
]


def _period(col: str, seconds: int) -> str:
    return f"to_timestamp((epoch_us({col}) // {seconds * 1_000_000}) * {seconds})"


WORD_TOKENS_CTE = """
word_rows AS (SELECT recv_ts, line FROM socket_lines WHERE channel = 'words'),
toks AS (SELECT recv_ts, unnest(list_filter(string_split(line, ' '), lambda w: w <> '')) AS word FROM word_rows)
"""

TOPIC_TOKENS_CTE = """
msgs AS (SELECT DISTINCT ON (topic, part_no, msg_offset) ts, msg_value FROM topic_messages
         WHERE topic = 'word_lines'),
toks AS (SELECT ts, unnest(list_filter(string_split(decode(msg_value), ' '), lambda w: w <> '')) AS word
         FROM msgs WHERE msg_value IS NOT NULL)
"""

SLIDING_SQL = "WITH " + WORD_TOKENS_CTE + """,
ends AS (SELECT to_timestamp((epoch_us(recv_ts) // 30000000) * 30 + 30 + k * 30) AS window_end, word
         FROM toks, range(0, 3) r(k)),
cut AS (SELECT to_timestamp((max(epoch_us(recv_ts)) // 30000000) * 30 + 30) AS c FROM word_rows)
SELECT window_end, word, count(*) AS n FROM ends, cut WHERE window_end <= c GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "stream_socket_word_count": "WITH " + WORD_TOKENS_CTE + f"""
        SELECT {_period("recv_ts", 15)} AS period_start, word, count(*) AS n FROM toks GROUP BY 1, 2""",
    "stream_topic_word_count": "WITH " + TOPIC_TOKENS_CTE + f"""
        SELECT {_period("ts", 15)} AS period_start, word, count(*) AS n FROM toks GROUP BY 1, 2""",
    "stream_distinct_words_recoverable": "WITH " + TOPIC_TOKENS_CTE + f"""
        SELECT DISTINCT {_period("ts", 15)} AS period_start, word FROM toks""",
    "stream_sliding_word_count": SLIDING_SQL,
    "stream_hottest_words_window": "WITH s AS (" + SLIDING_SQL + """),
        r AS (SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY n DESC, word) AS rank, word, n
              FROM s)
        SELECT window_end, CAST(rank AS INTEGER) AS rank, word, n FROM r WHERE rank <= 3""",
    "stream_running_word_count": "WITH " + WORD_TOKENS_CTE + "SELECT word, count(*) AS n FROM toks GROUP BY word",
    "stream_skip_empty_batches": f"""
        SELECT {_period("recv_ts", 15)} AS period_start, count(*) AS lines,
               CAST(sum(len(list_filter(string_split(line, ' '), lambda w: w <> ''))) AS BIGINT) AS words
        FROM socket_lines WHERE channel = 'words' GROUP BY 1""",
}
