"""Catalog tables: databases, external tables over delimited files, managed
tables, and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create database ``name`` keeping its managed tables under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{_quote(location)}'")


def declare_delimited_table(spark: SparkSession, table: str, ddl: str, path: str, sep: str = ",") -> None:
    """(Re)declare an external table over delimited text files at ``path``.

    Dropping the table later removes only the catalog entry; the files stay.
    Quotes are not special, so every separator splits a field.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"""CREATE TABLE {table} ({ddl}) USING csv
                  OPTIONS (path '{_quote(path)}', sep '{_quote(sep)}', quote '\\u0000', escape '\\u0000')""")


def save_as_table(df: DataFrame, table: str) -> DataFrame:
    """Store ``df`` as a managed table, replacing an older one, and read it back."""
    df.write.mode("overwrite").saveAsTable(table)
    return df.sparkSession.table(table)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """The tables of ``database``: lower-case name and whether it is external."""
    rows = [(t.name.lower(), (t.tableType or "").upper() == "EXTERNAL")
            for t in spark.catalog.listTables(database) if not t.isTemporary]
    schema = StructType([StructField("table_name", StringType()), StructField("is_external", BooleanType())])
    return spark.createDataFrame(rows, schema)
