"""Sales-trend streams.

``stream_sales_change`` keeps the totals of each sector's periods as state in the
checkpoint.  A batch writes the periods that it adds or changes, with the total of the period
before, into a history keyed by batch id; a timer does so for sectors without sales.  The
trend reports need no such live rows: their batches only store sums per sector and period,
from which the same code as for stored tables computes trends and rankings.  Raw sales are
summed before they reach a sector, as one sector holds a large share of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import trends
from loglens.plans import sales
from loglens.sources.files import read_table
from loglens.streaming import sources, state
from loglens.streaming.words import run_additive_query, run_update_query
from loglens.workspace import new_run_dir


def sales_line_stream(spark: SparkSession, data_dir: str | None, host: str | None = None,
                      port: int | None = None) -> DataFrame:
    """The sales channel as ``recv_ts, line``: a live socket or the stored table replayed."""
    if host is not None:
        return sources.socket_lines(spark, host, int(port))
    s = sources.table_stream(spark, data_dir, "socket_lines")
    return s.where(F.col("channel") == "sales").select("recv_ts", "line")


def stream_sector_totals(spark: SparkSession, data_dir: str, host: str | None = None, port: int | None = None,
                         run_dir: str | None = None, seconds: int = sales.PERIOD_SECONDS) -> DataFrame:
    """Run the sales stream to the end of its input; return the final
    (sector_id, period_start, cur) totals.  Late rows count in their own period."""
    run = run_dir or new_run_dir(spark, "sector_totals")
    sectors = read_table(spark, data_dir, "sector_map")

    def totals(lines: DataFrame) -> DataFrame:
        looked = sales.with_sectors(sales.parse_sales(lines), sectors)
        return trends.period_totals(looked, ["sector_id"], "recv_ts", "amount", seconds)

    return run_additive_query(spark, sales_line_stream(spark, data_dir, host, port), totals,
                              ["sector_id", "period_start"], ["cur"], run)


def _changes(totals: DataFrame, first_sight_prev: str = "zero", seconds: int = sales.PERIOD_SECONDS) -> DataFrame:
    series = trends.gap_free_series(totals, ["sector_id"], seconds)
    return trends.with_change(series, ["sector_id"], first_sight_prev)


def stream_sales_change(spark: SparkSession, data_dir: str, host: str | None = None, port: int | None = None,
                        run_dir: str | None = None, seconds: int = sales.PERIOD_SECONDS) -> DataFrame:
    """Every seen sector in every later period: total, previous, change, direction.  Run again
    with the same ``run_dir`` it goes on from each sector's stored totals."""
    run = run_dir or new_run_dir(spark, "sales_change")
    lines = sales.parse_sales(sales_line_stream(spark, data_dir, host, port))
    looked = sales.with_sectors(lines, read_table(spark, data_dir, "sector_map"))
    series = run_update_query(spark, state.period_series(looked, "sector_id", "recv_ts", "amount", seconds),
                              ["sector_id", "period_start"], ["cur", "prev"], run, output_mode="append")
    return trends.with_direction(series.withColumn("prev", F.coalesce("prev", F.lit(0).cast("decimal(38,2)"))))


def stream_sales_trend(spark: SparkSession, data_dir: str, host: str | None = None, port: int | None = None,
                       run_dir: str | None = None) -> DataFrame:
    """Per sector and period: totals and direction scores over the last two periods (60 s)."""
    return sales.trend_from_changes(_changes(stream_sector_totals(spark, data_dir, host, port, run_dir)))


def stream_top_rising_sectors(spark: SparkSession, data_dir: str, host: str | None = None, port: int | None = None,
                              run_dir: str | None = None, n: int = 3) -> DataFrame:
    """Per period, up to three sectors with a positive trend score, best first."""
    trend = sales.trend_from_changes(_changes(stream_sector_totals(spark, data_dir, host, port, run_dir)))
    return sales.top_rising_from_trend(trend, n)


def stream_sales_summary(spark: SparkSession, data_dir: str, host: str | None = None, port: int | None = None,
                         run_dir: str | None = None) -> DataFrame:
    """Draft summary per sector and period: previous plus current, and the rise."""
    totals = stream_sector_totals(spark, data_dir, host, port, run_dir)
    return sales.summary_from_changes(_changes(totals, "same"))


REFERENCE_SQL = {
    "stream_sales_change": sales.REFERENCE_SQL["sales_period_change"],
    "stream_sales_trend": sales.REFERENCE_SQL["sales_trend"],
    "stream_top_rising_sectors": sales.REFERENCE_SQL["sales_top_rising"],
    "stream_sales_summary": sales.REFERENCE_SQL["sales_summary"],
}

JOBS = [
    "stream_sales_change",
    "stream_sales_trend",
    "stream_top_rising_sectors",
    "stream_sales_summary",
]
