"""How far running streams are behind the topics they read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.streaming import sources, words
from loglens.workspace import new_run_dir


def stream_topic_offset_lag(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per stream and partition of the topics it reads: the next offset, the last offset
    the stream reported, and how many offsets are left to process.

    The latest report by its own time counts, whenever it arrives.  A partition without
    a report is read from its first message on.  Both inputs are streams that go on from
    where the last run with the same ``run_dir`` stopped.
    """
    run = run_dir or new_run_dir(spark, "topic_offset_lag")
    ends = words.run_additive_query(
        spark, sources.table_stream(spark, data_dir, "topic_messages"),
        lambda m: m.groupBy("topic", "part_no").agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")),
        ["topic", "part_no"], [], f"{run}/messages", folds={"first": F.min, "last": F.max})
    report = F.when(F.col("last_offset").isNotNull(), F.struct("commit_ts", "last_offset"))
    reports = words.run_additive_query(
        spark, sources.table_stream(spark, data_dir, "topic_commits"),
        lambda c: c.groupBy("stream_id", "topic", F.col("part_no").cast("int").alias("part_no")).agg(F.max(report).alias("report")),
        ["stream_id", "topic", "part_no"], [], f"{run}/commits", folds={"report": F.max})
    read = reports.select("stream_id", "topic").distinct().join(ends, "topic")
    last = F.col("report.last_offset")
    return read.join(reports, ["stream_id", "topic", "part_no"], "left").select(
        "stream_id", "topic", "part_no", (F.col("last") + 1).alias("next_offset"), last.alias("last_offset"),
        (F.col("last") + 1 - F.coalesce(last + 1, F.col("first"))).alias("lag"))


JOBS = ["stream_topic_offset_lag"]

REFERENCE_SQL = {
    "stream_topic_offset_lag": """
WITH e AS (SELECT topic, part_no, min(msg_offset) AS a, max(msg_offset) + 1 AS z FROM topic_messages GROUP BY 1, 2),
c AS (SELECT DISTINCT ON (stream_id, topic, part_no) * FROM topic_commits WHERE last_offset IS NOT NULL
      ORDER BY stream_id, topic, part_no, commit_ts DESC, last_offset DESC),
s AS (SELECT DISTINCT stream_id, topic FROM topic_commits)
SELECT s.stream_id, s.topic, e.part_no, e.z AS next_offset, c.last_offset, e.z - coalesce(c.last_offset + 1, e.a) AS lag
FROM s JOIN e ON s.topic = e.topic
LEFT JOIN c ON c.stream_id = s.stream_id AND c.topic = s.topic AND c.part_no = e.part_no
"""}
