"""Search sessions kept up to date while log files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.parsing import parse_once
from loglens.operators import trends
from loglens.plans import search_log, searches
from loglens.streaming import sinks, sources, words
from loglens.workspace import new_run_dir


PARSED = ["src_file", "line_no", "createtime", "userid", "word", "ranking"]


def _parsed(lines: DataFrame) -> DataFrame:
    return search_log.classify_split(parse_once(search_log.with_fields(lines))).select(*PARSED, "reason")


def _clean(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reason").isNull()).select(*PARSED)


def stream_search_sessions(spark: SparkSession, data_dir: str, gap: int = searches.GAP_SECONDS,
                           run_dir: str | None = None) -> DataFrame:
    """Sessions of every search user: first and last time, searches, distinct queries and
    best ranking.  More than ``gap`` seconds without a search end a session.

    Each batch stores what it adds to its users' time slots, each log line once.  Late
    lines thus extend or merge sessions however late they are, and a run with the same
    ``run_dir`` and ``gap`` goes on where the last one stopped.

    A slot that goes on with the session of the one before looks up where that began; any
    other slot begins its own, so few slots are joined with the stored rows.
    """
    run = run_dir or new_run_dir(spark, "search_sessions")

    def activity(rows: DataFrame) -> DataFrame:
        return searches.with_slots(_clean(rows), gap).groupBy(
            "userid", "slot", "word").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"),
                                          F.min("ranking").alias("best"))

    lines = sources.table_stream(spark, data_dir, "query_log_raw").select("src_file", "line_no", "line")
    # parsed first, so that copies are looked for without carrying whole lines along
    kept = words.run_additive_query(spark, _parsed(lines), activity, ["userid", "slot", "word"], ["n"], run, once=["src_file", "line_no"],
                                    folds={"first": F.min, "last": F.max, "best": F.min})
    # what the batches added need not be merged by query first: all figures below add up
    added = sinks.read_history(spark, f"{run}/history", kept.schema)
    slots = added.groupBy("userid", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    going_on = searches.slot_sessions(slots, gap).where("session < first").select("userid", "slot", "session")
    begin = F.coalesce(F.floor(F.col("session") / gap), "slot").alias("begin")
    return (added.join(going_on, ["userid", "slot"], "left").groupBy("userid", begin)
            .agg(F.min("first").alias("_start"), F.max("last").alias("_end"), F.sum("n").alias("searches"),
                 F.count_distinct("word").alias("queries"), F.min("best").alias("best_ranking"))
            .select("userid", F.timestamp_seconds("_start").alias("session_start"), F.timestamp_seconds("_end").alias("session_end"),
                    "searches", "queries", "best_ranking"))


def search_trending_queries(spark: SparkSession, data_dir: str, n: int = 10, hours: int = 24,
                            run_dir: str | None = None) -> DataFrame:
    """For every full hour, the ``n`` queries whose clicks over the last ``hours`` rose most
    against as many hours before, from log files as they arrive.

    The stream adds to clicks per query and hour, each log line once, so files may come in
    any order; a run with the same ``run_dir`` goes on where the last one stopped.
    """
    run = run_dir or new_run_dir(spark, "trending_queries")

    def hourly(clicks: DataFrame) -> DataFrame:
        return clicks.groupBy("query", "hour").agg(F.count(F.lit(1)).alias("n"))

    lines = sources.table_stream(spark, data_dir, "query_log_raw").select("src_file", "line_no", "line")
    # parsed first, so that copies are looked for without carrying whole lines along
    clicks = searches.with_slots(_clean(_parsed(lines))).select(
        "src_file", "line_no", searches.query_text().alias("query"), F.floor(F.col("at") / 3600).alias("hour"))
    kept = words.run_additive_query(spark, clicks, hourly, ["query", "hour"], ["n"], run, once=["src_file", "line_no"])
    added = sinks.read_history(spark, f"{run}/history", kept.schema)
    first, last = added.agg(F.min("hour"), F.max("hour")).first()
    top = trends.top_rises(added, "query", "hour", "n", hours, n, (first or 0) + 2 * hours, (last or 0) + 1).withColumnsRenamed(
        {"recent": "clicks", "before": "clicks_before"})
    return top.select(F.timestamp_seconds(F.col("end") * 3600).alias("window_end"), "rank", "query", "clicks", "clicks_before", "rise")


JOBS = ["stream_search_sessions", "search_trending_queries"]

REFERENCE_SQL = {
    "stream_search_sessions": searches.SESSIONS_SQL,
    "search_trending_queries": "WITH " + searches.TIMED_CTE + """,
h AS (SELECT query, CAST(floor(sec / 3600) AS BIGINT) AS hour, count(*) AS n FROM timed WHERE sec IS NOT NULL GROUP BY 1, 2),
e AS (SELECT unnest(generate_series(min(hour) + 48, max(hour) + 1)) AS hour_end FROM h),
c AS (SELECT hour_end, query, coalesce(sum(n) FILTER (hour >= hour_end - 24), 0) AS clicks,
             coalesce(sum(n) FILTER (hour < hour_end - 24), 0) AS clicks_before
      FROM e JOIN h ON hour < hour_end AND hour >= hour_end - 48 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_end ORDER BY clicks - clicks_before DESC, query) AS rank
      FROM c WHERE clicks > clicks_before)
SELECT to_timestamp(hour_end * 3600) AS window_end, CAST(rank AS INTEGER) AS rank, query, CAST(clicks AS BIGINT) AS clicks,
       CAST(clicks_before AS BIGINT) AS clicks_before, CAST(clicks - clicks_before AS BIGINT) AS rise
FROM r WHERE rank <= 10
""",
}
