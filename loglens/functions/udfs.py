"""User functions registered for SQL.

Scalar functions are SQL-bodied temporary functions: Spark inlines their body
into the calling query, so they run in whole-stage generated code with no
Python round trip.  Unlike the classic Java helpers they return null for null
input instead of failing.

The row-count aggregate is an Arrow grouped-aggregate UDF.  Such UDFs have no
partial step and each call has a fixed cost, so one call counts the rows of many
values.  Queries call it on groups of bounded size that hold whole sets of values,
and add the partial counts up.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

SCALAR_FUNCTIONS = {
    # name: (signature, body)
    "str_len": ("s STRING", "INT", "char_length(s)"),
    "is_number": ("s STRING", "BOOLEAN", r"s RLIKE '\\A[0-9]+\\z'"),
    "str_to_int": ("s STRING", "INT", "try_cast(s AS INT)"),
    "split_field": ("s STRING, sep STRING, idx INT", "STRING", "get(split(s, sep, -1), idx)"),
}


def register_scalar_functions(spark: SparkSession) -> list[str]:
    """Register the scalar helpers as temporary SQL functions; returns their names."""
    for name, (params, returns, body) in SCALAR_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(SCALAR_FUNCTIONS)


@F.arrow_udf(ArrayType(StructType([StructField("value", StringType()), StructField("n", LongType())])))
def _row_count(values: pa.Array) -> pa.Scalar:
    # every row counts, nulls included
    counts = pa.StructArray.from_arrays(values.value_counts().flatten(), ["value", "n"])
    return pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), counts)[0]


def register_row_count(spark: SparkSession, name: str = "row_count") -> str:
    """Register for SQL the aggregate that gives the number of rows of each value (null is
    one too) as an array of ``value, n``."""
    spark.udf.register(name, _row_count)
    return name
