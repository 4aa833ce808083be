"""Intermediate tables: written once to the cluster's shared folder and read back."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loglens.workspace import new_run_dir

_discarded: list[list[str]] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and return it as read from there, so that later
    steps neither compute it again nor depend on an executor that may be lost."""
    path = new_run_dir(df.sparkSession, name)
    if _discarded:
        _discarded[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


@contextmanager
def discarding(spark: SparkSession) -> Iterator[None]:
    """Delete at the end what :func:`stored` wrote inside.  Results that read it have to be
    written by then."""
    _discarded.append([])
    try:
        yield
    finally:
        for path in _discarded.pop():
            delete(spark, path)
