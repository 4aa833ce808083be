"""Streams over folders of arriving text files: per-file word counts, a relay
that publishes transaction files to a topic, and search-log cleaning and
ranking as log files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from loglens.functions.parsing import tokens
from loglens.plans import search_log
from loglens.streaming import sinks, sources
from loglens.workspace import new_run_dir

# files carry their period start, in epoch seconds, in their path as "period=<seconds>"
PERIOD_IN_PATH = r"period=(\d+)"


def stream_file_word_count(spark: SparkSession, inbox: str, run_dir: str | None = None,
                           period_pattern: str = PERIOD_IN_PATH, max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts per arriving file; the file's period comes from its path, so
    counts are kept per file period however many files a micro-batch takes
    (``max_files_per_trigger=1`` gives one batch per file).  Files already in
    the folder are read too, each once."""
    run = run_dir or new_run_dir(spark, "file_word_count")
    lines = sources.text_files(spark, inbox, max_files_per_trigger=max_files_per_trigger)
    dated = lines.select(
        F.timestamp_seconds(F.regexp_extract("path", period_pattern, 1).cast("long")).alias("period_start"), "line")
    history = f"{run}/history"
    schema = StructType([StructField("period_start", TimestampType()), StructField("word", StringType()),
                         StructField("n", LongType())])

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.select("period_start", F.explode(tokens("line", " ")).alias("word"))
                  .groupBy("period_start", "word").agg(F.count(F.lit(1)).alias("n")))
        sinks.write_batch(counts, history, batch_id)

    sinks.run_available(dated.writeStream.foreachBatch(count_batch), f"{run}/checkpoint", output_mode="append")
    h = sinks.read_history(spark, history, schema)
    return h.groupBy("period_start", "word").agg(F.sum("n").cast("long").alias("n"))


def archive_files(spark: SparkSession, inbox: str, glob: str, published: str, archive_dir: str) -> None:
    """Move the inbox files that ``published`` lists to ``archive_dir``, below their full
    path.  A file changed since it was published stays; a name archived before gets the
    file's time of change as a suffix.  Only what lies in the inbox reaches the driver."""
    present = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(inbox).select(
        "path", F.unix_millis("modificationTime").alias("changed"), F.col("_metadata.file_path").alias("listed"))
    done = sinks.read_history(spark, published, PUBLISHED_SCHEMA).select(
        F.col("path").alias("listed"), F.unix_millis("modified").alias("changed")).distinct()
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    for row in present.join(done, ["listed", "changed"], "left_semi").collect():
        source = path_of(row.path)
        files = source.getFileSystem(conf)
        target = path_of(archive_dir + source.toUri().getPath())
        if files.exists(target):
            target = path_of(f"{target}.{row.changed}")
        files.mkdirs(target.getParent())
        if not files.rename(source, target):
            raise OSError(f"could not move {source} to {target}")


PUBLISHED_SCHEMA = StructType([StructField("path", StringType()), StructField("modified", TimestampType())])


def stream_file_relay(spark: SparkSession, inbox: str, archive_dir: str, topic_dir: str | None = None,
                      bootstrap_servers: str | None = None, topic: str = "transactions",
                      name_glob: str = "*transaction*", run_dir: str | None = None) -> DataFrame:
    """Publish every line of arriving files whose name matches ``name_glob`` as one
    message (null key) and move each published file to ``archive_dir``.

    With ``bootstrap_servers`` the messages go to a Kafka topic; otherwise they
    are appended to the message folder ``topic_dir``.  The checkpoint records
    which files were published, so a restart publishes no file twice.  Files move
    once all their batches are committed; those that a stopped run left are moved by
    the next one.  Files without lines publish nothing and stay.
    Returns the published messages read back.
    """
    run = run_dir or new_run_dir(spark, "file_relay")
    out, published = topic_dir or f"{run}/topic", f"{run}/published"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            messages = batch.select(F.lit(None).cast("string").alias("key"), F.col("line").alias("value"))
            if bootstrap_servers is not None:
                (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                 .option("topic", topic).save())
            else:
                sinks.write_batch(messages, out, batch_id)
            sinks.write_batch(batch.select("path", "modified").distinct(), published, batch_id)
        finally:
            batch.unpersist()

    lines = sources.text_files(spark, inbox, glob=name_glob)
    sinks.run_available(lines.writeStream.foreachBatch(publish), f"{run}/checkpoint", output_mode="append")
    archive_files(spark, inbox, name_glob, published, archive_dir)
    messages = StructType([StructField("key", StringType()), StructField("value", StringType())])
    if bootstrap_servers is not None:
        return spark.createDataFrame([], messages).select("value")
    return sinks.read_history(spark, out, messages).select("value")


CLEAN_SCHEMA = StructType([
    StructField("src_file", StringType()), StructField("line_no", LongType()),
    StructField("createtime", StringType()), StructField("userid", StringType()),
    StructField("word", StringType()), StructField("ranking", IntegerType()),
    StructField("searchindex", IntegerType()), StructField("url", StringType())])


def stream_top_words_per_search_index(spark: SparkSession, inbox: str, run_dir: str | None = None,
                                      n: int = 3) -> DataFrame:
    """Clean search-log files as they arrive, appending clean rows and rejects to
    their tables, then rank the three most frequent words per search index
    over everything cleaned so far.  A restart with the same ``run_dir``
    resumes from the checkpoint and counts no file twice."""
    run = run_dir or new_run_dir(spark, "search_log_stream")
    lines = sources.text_files(spark, inbox)
    clean_dir, rejects_dir = f"{run}/clean", f"{run}/rejects"

    def clean_batch(batch: DataFrame, batch_id: int) -> None:
        staged = search_log.with_fields(batch.select(F.col("path").alias("src_file"),
                                                     F.lit(None).cast("long").alias("line_no"), "line"))
        c = search_log.classify_split(staged).persist()
        try:
            sinks.write_batch(c.where(F.col("reason").isNull()).select(*search_log.CLEAN_COLUMNS), clean_dir, batch_id)
            sinks.write_batch(c.where(F.col("reason").isNotNull()).select("src_file", "line", "reason"),
                              rejects_dir, batch_id)
        finally:
            c.unpersist()

    sinks.run_available(lines.writeStream.foreachBatch(clean_batch), f"{run}/checkpoint", output_mode="append")
    return search_log.top_words(sinks.read_history(spark, clean_dir, CLEAN_SCHEMA), n)
