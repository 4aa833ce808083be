"""The ledger of published transactions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.parsing import utf8_text
from loglens.operators import trends
from loglens.plans import sales, topics
from loglens.sources.committed import append_committed, read_committed
from loglens.sources.files import write_parquet
from loglens.workspace import new_run_dir

ENTRY = "part_no int, msg_offset long, ts timestamp, name string, amount decimal(18,2)"
_ID = ["part_no", "msg_offset"]


def post_transactions(messages: DataFrame, ledger: str, quarantine: str) -> None:
    """Add the valid ones of ``messages`` that the ledger doesn't have yet, each once, and
    write the others to ``quarantine``."""
    rows = topics.distinct_messages(messages).select(*_ID, "ts", utf8_text("msg_value").alias("line"))
    typed = sales.typed_sales(rows, *_ID, "ts", "line")
    write_parquet(typed.where(F.col("amount").isNull()).select(*_ID, "ts", "line"), quarantine, mode="append")
    posted = read_committed(messages.sparkSession, ledger, ENTRY).select(*_ID)
    new = typed.where(F.col("amount").isNotNull()).join(posted, _ID, "left_anti")
    append_committed(new.select(*_ID, "ts", "name", "amount"), ledger, uuid.uuid4().hex)


def with_balances(entries: DataFrame) -> DataFrame:
    """Number and running balance of each name's entries in order of time.

    Hours are summed first, so that a name with a large share of all entries is ordered hour
    by hour in many tasks.
    """
    entries = entries.withColumn("_hour", trends.period_start("ts", 3600))
    before = Window.partitionBy("name").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = entries.groupBy("name", "_hour").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")).select(
        "name", "_hour", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_n"),
        F.coalesce(F.sum("total").over(before), F.lit(0)).alias("_total"))
    own = Window.partitionBy("name", "_hour").orderBy("ts", *_ID).rowsBetween(Window.unboundedPreceding, 0)
    return entries.join(hours, ["name", "_hour"]).select(
        *_ID, "ts", "name", (F.col("_n") + F.count(F.lit(1)).over(own)).alias("entry_no"), "amount",
        (F.col("_total") + F.sum("amount").over(own)).cast("decimal(38,2)").alias("balance"))


def transaction_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post every published transaction once and return the ledger with each name's running
    balance.  With an ``out_dir`` of an earlier run, only messages that it lacks are posted.
    Unreadable messages go to ``<out_dir>/quarantine``."""
    out = out_dir or new_run_dir(spark, "ledger")
    published = topics.messages(spark, data_dir).where(F.col("topic") == "transactions")
    post_transactions(published, f"{out}/ledger", f"{out}/quarantine")
    return with_balances(read_committed(spark, f"{out}/ledger", ENTRY))


REFERENCE_SQL = {
    "transaction_ledger": r"""
WITH m AS (SELECT DISTINCT ON (part_no, msg_offset) part_no, msg_offset, ts, string_split(decode(msg_value), ',') AS f
           FROM topic_messages WHERE topic = 'transactions' AND msg_value IS NOT NULL),
v AS (SELECT part_no, msg_offset, ts, f[1] AS name, try_cast(trim(f[2], ' ') AS DECIMAL(18,2)) AS amount
      FROM m WHERE regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+(\.[0-9]{1,2})?'))
SELECT part_no, msg_offset, ts, name, row_number() OVER w AS entry_no, amount, sum(amount) OVER w AS balance
FROM v WHERE amount IS NOT NULL
WINDOW w AS (PARTITION BY name ORDER BY ts, part_no, msg_offset ROWS UNBOUNDED PRECEDING)
"""}

JOBS = ["transaction_ledger"]
