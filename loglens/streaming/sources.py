"""Streaming sources.

Production inputs are sockets, folders of files and Kafka topics.  The same
pipelines also run over a stored Parquet table replayed as a stream, which is
how finished streams are re-run and tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the Parquet table ``<data_dir>/<name>.parquet`` as a stream.

    A table stored as a folder of part files is streamed as that folder, so
    part files added later arrive as new batches; a single-file table is
    streamed from ``data_dir`` with a file-name filter.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket with their arrival time: ``recv_ts``, ``line``.
    A socket cannot be replayed, so a restarted query misses what was sent
    while it was down."""
    raw = (spark.readStream.format("socket").option("host", host).option("port", port)
           .option("includeTimestamp", "true").load())
    return raw.select(F.col("timestamp").alias("recv_ts"), F.col("value").alias("line"))


def text_files(spark: SparkSession, folder: str, glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder``: ``path``, ``line`` and the file's
    time of change, ``modified``.  Files already present are read too, each exactly once."""
    reader = spark.readStream.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"),
                                      F.col("_metadata.file_modification_time").alias("modified"))


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                   starting_offsets: str = "earliest") -> DataFrame:
    """Messages of several Kafka topics, shaped like the stored message table:
    ``topic, part_no, msg_offset, ts, msg_key, msg_value``.  Needs the Kafka
    connector on the classpath."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets).load())
    return raw.select("topic", F.col("partition").alias("part_no"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("ts"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").alias("msg_value"))
