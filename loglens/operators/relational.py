"""Joins, set operations and grouped collections.

Conventions that keep plans scalable:

* no join forces a broadcast: Catalyst and adaptive execution choose by the size
  of the sides in bytes;
* grouped lists are collected per side *before* a join, so a join never
  multiplies rows of a repeated key;
* set difference and co-grouping compare keys null-safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def key_by(df: DataFrame, key: Column, key_col: str = "key", record_col: str = "record") -> DataFrame:
    """Derive a key and keep the whole record beside it as a struct."""
    return df.select(key.alias(key_col), F.struct(*df.columns).alias(record_col))


def filter_map(df: DataFrame, accept: Column, *exprs: Column) -> DataFrame:
    """Map the rows that ``accept`` keeps and drop the rest (one projection)."""
    return df.where(accept).select(*exprs)


def lookup_with_default(df: DataFrame, key: Column, dim: DataFrame, dim_key: str, dim_value: str,
                        out_col: str, default: object) -> DataFrame:
    """Map ``key`` through a dimension table; keys not found map to ``default``."""
    d = dim.select(F.col(dim_key).alias("_ll_dk"), F.col(dim_value).alias("_ll_dv"))
    joined = df.join(d, key == F.col("_ll_dk"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_ll_dv"), F.lit(default))).drop("_ll_dk", "_ll_dv")


def blacklist_filter(df: DataFrame, key: Column, blacklist: DataFrame, list_key: str, flag: str) -> DataFrame:
    """Drop rows whose key is listed with ``flag`` true; keys listed only with a
    false or null flag, and rows with a null key, stay."""
    flagged = blacklist.where(F.col(flag)).select(F.col(list_key).alias("_ll_bk")).distinct()
    return df.join(flagged, key == F.col("_ll_bk"), "left_anti")


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
                  left_out: str, right_out: str) -> DataFrame:
    """For every key on either side, the sorted non-null values of each side
    (duplicates kept); a side without values gives an empty array, never null."""
    lv = left.groupBy(key).agg(F.sort_array(F.collect_list(left_value)).alias(left_out))
    rv = right.groupBy(key).agg(F.sort_array(F.collect_list(right_value)).alias(right_out))
    joined = lv.alias("l").join(rv.alias("r"), F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}")), "full_outer")
    ltype = left.schema[left_value].dataType
    rtype = right.schema[right_value].dataType
    return joined.select(
        F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")).alias(key),
        F.coalesce(F.col(f"l.{left_out}"), F.array().cast(ArrayType(ltype))).alias(left_out),
        F.coalesce(F.col(f"r.{right_out}"), F.array().cast(ArrayType(rtype))).alias(right_out))


def subtract_rows(left: DataFrame, right: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove every left row that equals some right row on ``cols`` (null equals
    null); other left rows stay with their repeats."""
    cols = list(cols or left.columns)
    r = right.select(*[F.col(c).alias(f"_ll_r{i}") for i, c in enumerate(cols)]).distinct()
    cond = None
    for i, c in enumerate(cols):
        term = F.col(c).eqNullSafe(F.col(f"_ll_r{i}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left_anti")


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.intersect(right)


def union_all(frames: Sequence[DataFrame], tags: Sequence[str] | None = None, tag_col: str = "side") -> DataFrame:
    """Concatenate by column name, duplicates kept, optionally tagging each origin."""
    out = None
    for i, df in enumerate(frames):
        part = df.withColumn(tag_col, F.lit(tags[i])) if tags else df
        out = part if out is None else out.unionByName(part)
    return out


def group_collect(df: DataFrame, keys: Sequence[str], value: str, out_col: str) -> DataFrame:
    """Each key's non-null values as a sorted list, duplicates kept."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias(out_col))


def group_concat(df: DataFrame, keys: Sequence[str], value: str, out_col: str, sep: str = " : ") -> DataFrame:
    """Each key's values sorted and joined into one string with ``sep``."""
    return df.groupBy(*keys).agg(F.array_join(F.sort_array(F.collect_list(value)), sep).alias(out_col))


def apply_schema(df: DataFrame, text_col: str, sep_regex: str, schema: StructType,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Split a text column and give the pieces the names and types of ``schema``
    (given at run time); a piece that is missing or does not convert is null.
    Columns in ``keep`` are carried along in front."""
    pieces = F.split(F.col(text_col), sep_regex, -1)
    return df.select(*keep, *[F.get(pieces, i).try_cast(f.dataType).alias(f.name)
                              for i, f in enumerate(schema.fields)])
