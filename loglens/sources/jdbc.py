"""Database tables over JDBC.

Large tables are read in parallel: given a numeric ``partition_column`` and
its bounds, Spark issues ``num_partitions`` range queries.  Filters applied to
the returned DataFrame are pushed into the database's WHERE clause.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSource:
    """Where and how to reach one database."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession):
        r = spark.read.format("jdbc").option("url", self.url)
        if self.user is not None:
            r = r.option("user", self.user)
        if self.password is not None:
            r = r.option("password", self.password)
        if self.driver is not None:
            r = r.option("driver", self.driver)
        for k, v in self.options.items():
            r = r.option(k, v)
        return r


def read_table(spark: SparkSession, source: JdbcSource, table: str, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Read ``table``; with a partition column and bounds, in parallel ranges."""
    r = source.reader(spark).option("dbtable", table)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
             .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return r.load()


def read_query(spark: SparkSession, source: JdbcSource, query: str) -> DataFrame:
    """Run ``query`` in the database and read its result."""
    return source.reader(spark).option("query", query).load()
