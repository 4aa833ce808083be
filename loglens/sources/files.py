"""File sources and sinks.

Thin, explicit wrappers over ``spark.read`` / ``df.write`` that fix the options
the jobs depend on (schemas given up front, no quote handling for raw
delimited text, write modes), so the jobs read the same way everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Read self-describing Parquet; with ``merge_schema`` files with different
    columns are read as one table and ``key=value`` folders become columns."""
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    """Write Parquet in ``overwrite``, ``append`` or ``errorifexists`` mode."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder of text as one ``value`` row per line."""
    return spark.read.text(path)


def write_lines(df: DataFrame, path: str, column: str = "value", mode: str = "errorifexists",
                compression: str | None = None) -> None:
    """Write one line per row from a string column, optionally compressed
    (``gzip``, ``bzip2``, ``zstd`` ...)."""
    writer = df.select(F.col(column).alias("value")).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """Read delimited text with an explicit schema.

    Quoting and escaping are switched off, so every separator splits and every
    other character (including quotes and padding) stays in the field.  A field
    that does not parse as its column's type reads as null.
    """
    return (spark.read.schema(schema)
            .option("sep", sep)
            .option("quote", "\u0000")
            .option("escape", "\u0000")
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_json_lines(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read JSON lines, inferring the schema; absent fields read as null.

    On very large inputs pass a ``sampling_ratio`` below 1 so that inference
    reads only part of the data.
    """
    return spark.read.option("samplingRatio", sampling_ratio).json(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON lines; null fields are omitted from each object."""
    df.write.mode(mode).json(path)


def write_bounded_files(df: DataFrame, path: str, partition_col: str, files_per_partition: int,
                        mode: str = "errorifexists", bucket_cols: list[str] | None = None) -> None:
    """Write ``df`` partitioned by ``partition_col`` with at most
    ``files_per_partition`` files in each partition folder.

    Rows are hash-distributed on (partition value, a bucket number in
    ``[0, files_per_partition)``), so each task writes one bucket of one
    partition value.  A hot partition value is still spread over
    ``files_per_partition`` tasks instead of landing in one.
    """
    if files_per_partition < 1:
        raise ValueError("files_per_partition must be at least 1")
    cols = bucket_cols or [c for c in df.columns if c != partition_col]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(files_per_partition))
    staged = df.withColumn("_file_bucket", bucket)
    (staged.repartition(F.col(partition_col), F.col("_file_bucket"))
     .drop("_file_bucket")
     .write.mode(mode).option("maxRecordsPerFile", 0)
     .partitionBy(partition_col).parquet(path))
