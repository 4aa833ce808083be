"""Event reports, gap-free series, the delivery audit and log plans on known rows."""

import datetime as dt
import os
import re
from decimal import Decimal

from loglens.plans import events, search_log


def test_event_reports_on_known_rows(spark, tmp_dir):
    # made-up events for the test: a null type, an odd value, a repeated row, a gap of one hour
    rows = [("2026-03-02 00:10:00", 1, "buy", 1.005), ("2026-03-02 00:10:00", 1, "buy", 1.005),
            ("2026-03-02 02:59:59", None, "buy", 5.0), ("2026-03-02 01:00:00", 2, None, float("nan")),
            (None, 3, "buy", 9.0)]
    made = spark.createDataFrame(rows, "ts string, user_id long, event_type string, value double")
    made.withColumn("ts", made.ts.cast("timestamp_ntz")).write.parquet(os.path.join(tmp_dir, "events.parquet"))

    daily = events.event_daily_users(spark, tmp_dir).collect()
    assert [tuple(r) for r in daily] == [(dt.date(2026, 3, 2), 2, Decimal("7.02"))]
    hourly = {(r.event_type, r.hour_start.hour): (r.total, r.change, r.direction)
              for r in events.event_type_hourly_change(spark, tmp_dir).collect()}
    zero = Decimal("0.00")
    assert hourly == {("buy", 0): (Decimal("2.02"), Decimal("2.02"), 1), ("buy", 1): (zero, Decimal("-2.02"), -1),
                      ("buy", 2): (Decimal("5.00"), Decimal("5.00"), 1), (None, 1): (zero, zero, -1),
                      (None, 2): (zero, zero, -1)}


def test_delivery_audit_on_known_lines(spark, tmp_dir):
    # made-up log lines: one delivered twice, one missing, one repaired, two refused
    good, tabbed = "00:00:01\tu\t[x]\t1 1\th/a", "00:00:02\tu\t[x\ty]\t1 2\th/b"
    rows = [("f", 1, good), ("f", 1, good), ("f", 3, tabbed), ("f", 4, "short"), ("f", 5, "t\tu\t[x]\t1\th/a")]
    spark.createDataFrame(rows, "src_file string, line_no long, line string").write.parquet(
        os.path.join(tmp_dir, "query_log_raw.parquet"))
    assert [tuple(r) for r in search_log.query_log_delivery_audit(spark, tmp_dir).collect()] == [("f", 5, 4, 1, 2, 1, 1, 1)]


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_reports_shuffle_no_whole_lines(spark, sf0001):
    plan = _final_plan(search_log.query_host_stats(spark, sf0001)).split("Initial Plan")[0]
    dealt = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert dealt and not any(re.search(r"\bline#", keys) for keys in dealt)
