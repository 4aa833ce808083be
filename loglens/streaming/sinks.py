"""Idempotent ``foreachBatch`` sinks and readers of their results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def history_writer(root: str, skip_empty: bool = False,
                   extra: Sequence[Callable[[DataFrame, int], None]] = ()) -> Callable[..., None]:
    """A ``foreachBatch`` function writing each batch into ``root`` by batch id,
    then handing the same batch to every ``extra`` output.  With ``skip_empty``
    a batch without rows writes nothing at all.  A third argument, if given, turns
    the batch into the rows to write."""

    def write(df: DataFrame, batch_id: int, summarize: Callable[[DataFrame], DataFrame] | None = None) -> None:
        df = summarize(df) if summarize else df
        shared = skip_empty or bool(extra)
        if shared:  # else its only reader is the one write
            df.persist()
        try:
            if skip_empty and df.isEmpty():
                return
            write_batch(df, root, batch_id)
            for out in extra:
                out(df, batch_id)
        finally:
            if shared:
                df.unpersist()

    return write


def read_history(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows written under ``root`` with their ``batch_id``; empty if none."""
    full = StructType(schema.fields + [StructField("batch_id", LongType())])
    try:
        return spark.read.schema(full).parquet(root)
    except Exception as err:  # no batch has written yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def latest_per_key(history: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For update-mode histories: each key's values from its latest batch."""
    latest = history.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_ll_v"))
    return latest.select(*keys, *[F.col(f"_ll_v.{v}").alias(v) for v in values])


def compact_history(spark: SparkSession, root: str, schema: StructType, keys: Sequence[str],
                    values: Sequence[str], snapshot: str) -> DataFrame:
    """Write each key's latest values from an update-mode history to
    ``snapshot`` and return them; readers of a long-running stream can then
    start from the snapshot plus the batches written after it."""
    latest = latest_per_key(read_history(spark, root, schema), keys, values)
    last_batch = read_history(spark, root, schema).agg(F.max("batch_id")).scalar()
    latest.withColumn("upto_batch_id", last_batch).write.mode("overwrite").parquet(snapshot)
    return spark.read.parquet(snapshot)


def run_available(writer, checkpoint: str, query_name: str | None = None,
                  output_mode: str = "update") -> StreamingQuery:
    """Process everything available now, then stop; resumes from ``checkpoint``.

    State is kept in RocksDB, so that it may outgrow the executors' memory.
    """
    spark = SparkSession.active()
    before = spark.conf.get(_STATE_STORE)
    w = writer.outputMode(output_mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        w = w.queryName(query_name)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        q = w.start()
    finally:
        spark.conf.set(_STATE_STORE, before)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q
