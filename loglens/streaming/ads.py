"""Ad-click stream filtered against a static blacklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import relational
from loglens.sources.files import read_table
from loglens.streaming import sinks, sources
from loglens.workspace import new_run_dir


def advertiser(line_col: str = "line"):
    """Field 1 of the line split on single spaces (a double space gives ''),
    null when the line has one field."""
    return F.get(F.split(F.col(line_col), " ", -1), 1)


def filter_ads(ads: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop ad lines whose advertiser is listed with flag true (stream-static
    anti join, applied to every micro-batch)."""
    return relational.blacklist_filter(ads, advertiser(), blacklist, "name", "flag")


def stream_ad_blacklist_filter(spark: SparkSession, data_dir: str, host: str | None = None,
                               port: int | None = None, run_dir: str | None = None) -> DataFrame:
    """Ad lines that survive the blacklist, with their arrival time, repeats kept."""
    run = run_dir or new_run_dir(spark, "ad_filter")
    if host is not None:
        ads = sources.socket_lines(spark, host, int(port))
    else:
        ads = sources.table_stream(spark, data_dir, "socket_lines").where(F.col("channel") == "ads")
    kept = filter_ads(ads.select("recv_ts", "line"), read_table(spark, data_dir, "ad_blacklist"))
    history = f"{run}/history"
    sinks.run_available(kept.writeStream.foreachBatch(sinks.history_writer(history)), f"{run}/checkpoint",
                        output_mode="append")
    return sinks.read_history(spark, history, kept.schema).select("recv_ts", "line")


REFERENCE_SQL = {
    "stream_ad_blacklist_filter": """
        SELECT recv_ts, line FROM socket_lines a
        WHERE channel = 'ads'
          AND NOT EXISTS (SELECT 1 FROM ad_blacklist b
                          WHERE b.flag AND b.name = string_split(a.line, ' ')[2]
                            AND len(string_split(a.line, ' ')) >= 2)""",
}

JOBS = [
    "stream_ad_blacklist_filter",
]
