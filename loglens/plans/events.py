"""Reports over the event table: daily users and hourly values per event type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import funnels, trends
from loglens.sources.files import read_table


def amount(value: Column) -> Column:
    """A double as its decimal text reads, rounded once to 2 places (halves away from
    zero); null, NaN and infinite values are 0."""
    return F.coalesce(value.cast("string").try_cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))


def dated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that have a time, with ``ts`` as an instant and ``value`` as an amount.
    Times stored without a zone are UTC, whatever zone the session has."""
    events = read_table(spark, data_dir, "events").where(F.col("ts").isNotNull())
    if dict(events.dtypes)["ts"] == "timestamp_ntz":
        events = events.withColumn("ts", F.concat(F.col("ts").cast("string"), F.lit("+00:00")).cast("timestamp"))
    return events.withColumn("value", amount(F.col("value")))


def event_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct users and total value of the events of each UTC day."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    return (dated_events(spark, data_dir).groupBy(day.alias("event_date"))
            .agg(F.count_distinct("user_id").alias("users"), F.sum("value").cast("decimal(38,2)").alias("total")))


def event_type_hourly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type and UTC hour, from the type's first hour to the last hour of all
    events: total value, the hour before's total, the change and its direction."""
    totals = trends.period_totals(dated_events(spark, data_dir), ["event_type"], "ts", "value", 3600)
    changes = trends.with_change(trends.gap_free_series(totals, ["event_type"], 3600), ["event_type"])
    return changes.select("event_type", F.col("period_start").alias("hour_start"), F.col("cur").alias("total"),
                          "prev", "change", "direction")


def event_conversion_funnel(spark: SparkSession, data_dir: str, steps: Sequence[str] = ("view", "click", "purchase"),
                            within_seconds: int = 86400) -> DataFrame:
    """Of the users who view on a day, how many go on to click and then to purchase, at most
    ``within_seconds`` after the view."""
    days = funnels.funnel_days(dated_events(spark, data_dir), "user_id", "ts", "event_type", list(steps), within_seconds)
    viewers, clickers, buyers = (F.count_if(F.col("reached") >= n) for n in (1, 2, 3))
    return days.groupBy("event_date").agg(viewers.alias("viewers"), clickers.alias("clickers"), buyers.alias("buyers"),
                                          (buyers / viewers).alias("conversion"))


AMOUNT_SQL = "coalesce(try_cast(CAST(value AS VARCHAR) AS DECIMAL(38,2)), 0)"

REFERENCE_SQL = {
    "event_conversion_funnel": """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
v AS (SELECT user_id, ts, CAST(ts AS DATE) AS event_date FROM e WHERE event_type = 'view'),
c AS (SELECT v.*, e.ts AS clicked FROM v JOIN e ON e.user_id = v.user_id AND e.event_type = 'click'
                                               AND e.ts > v.ts AND e.ts <= v.ts + INTERVAL 24 HOUR),
b AS (SELECT c.* FROM c JOIN e ON e.user_id = c.user_id AND e.event_type = 'purchase'
                              AND e.ts > c.clicked AND e.ts <= c.ts + INTERVAL 24 HOUR),
n AS (SELECT event_date, count(DISTINCT v.user_id) AS viewers FROM v GROUP BY 1),
k AS (SELECT event_date, count(DISTINCT user_id) AS clickers FROM c GROUP BY 1),
p AS (SELECT event_date, count(DISTINCT user_id) AS buyers FROM b GROUP BY 1)
SELECT event_date, viewers, coalesce(clickers, 0) AS clickers, coalesce(buyers, 0) AS buyers,
       coalesce(buyers, 0) / viewers AS conversion
FROM n LEFT JOIN k USING (event_date) LEFT JOIN p USING (event_date)
""",
    "event_daily_users": f"""
SELECT CAST(ts AS DATE) AS event_date, count(DISTINCT user_id) AS users,
       CAST(sum({AMOUNT_SQL}) AS DECIMAL(38,2)) AS total
FROM events WHERE ts IS NOT NULL GROUP BY 1
""",
    "event_type_hourly_change": f"""
WITH t AS (SELECT event_type, date_trunc('hour', ts) AS h, sum({AMOUNT_SQL}) AS total
           FROM events WHERE ts IS NOT NULL GROUP BY 1, 2),
g AS (SELECT event_type, unnest(generate_series(min(h), (SELECT max(h) FROM t), INTERVAL 1 HOUR)) AS h
      FROM t GROUP BY 1),
s AS (SELECT g.event_type, g.h, coalesce(t.total, 0) AS total
      FROM g LEFT JOIN t ON t.event_type IS NOT DISTINCT FROM g.event_type AND t.h = g.h),
p AS (SELECT *, lag(total, 1, 0) OVER (PARTITION BY event_type ORDER BY h) AS prev FROM s)
SELECT event_type, h AT TIME ZONE 'UTC' AS hour_start, CAST(total AS DECIMAL(38,2)) AS total,
       CAST(prev AS DECIMAL(38,2)) AS prev, CAST(total - prev AS DECIMAL(38,2)) AS change,
       CASE WHEN total > prev THEN 1 ELSE -1 END AS direction
FROM p
""",
}
