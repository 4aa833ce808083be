"""Jobs over text files of one integer per line (``number_lines``) and of
integer pairs (``pair_lines``).

A number line is valid when, trimmed of spaces, it is an optional sign and
ASCII digits that fit a signed 32-bit integer; everything else is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.parsing import MINUS_DIGITS, parse_int32, parse_int32_trimmed, parse_once
from loglens.operators import indexing, order_stats, ranking, sampling
from loglens.sources.files import read_table, write_lines
from loglens.workspace import new_run_dir


def parse_numbers(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Each line with its ``value`` (bigint), null for invalid lines."""
    return parse_once(lines.select(F.col(line_col).alias("line"),
                                   parse_int32_trimmed(line_col).cast("long").alias("value")))


def valid_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid values of the number file, repeats kept."""
    return parse_numbers(read_table(spark, data_dir, "number_lines")).where(F.col("value").isNotNull()).select("value")


def exact_median_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and count of the valid integers; independent of partitioning."""
    return order_stats.median(valid_numbers(spark, data_dir), "value")


def lineitem_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of all line prices in whole cents, and their number.  A price is read
    as its decimal text; null, NaN and infinite ones are left out."""
    text = read_table(spark, data_dir, "lineitem").select(F.col("l_extendedprice").cast("string").alias("price"))
    cents = F.col("price").try_cast("decimal(38,2)") * 100
    # finite prices beyond 64 bits keep their side of the median
    far = F.when(F.col("price").startswith("-"), F.lit(-2**63)).otherwise(F.lit(2**63 - 1))
    finite = F.col("price").rlike("[0-9]")
    return order_stats.median_of_longs(text.where(finite).select(F.coalesce(cents.try_cast("long"), far).alias("cents")), "cents")


def revenue_estimate_to_precision(spark: SparkSession, data_dir: str, precision: float = 0.02, confidence: float = 0.95,
                                  seed: int = 11) -> DataFrame:
    """Early answer for the revenue per return flag: each total within ``precision``, from as
    few random lines as that takes."""
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    finite = F.abs(revenue) < float("inf")  # NaN counts as larger
    return sampling.estimate_totals(read_table(spark, data_dir, "lineitem"), "l_returnflag",
                                    F.when(finite, revenue).otherwise(0.0), precision, confidence, seed)


def kth_smallest_number(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """The k-th smallest valid integer (default: the first decile rank)."""
    return order_stats.kth_smallest(valid_numbers(spark, data_dir), "value", k)


def number_bucket_histogram(spark: SparkSession, data_dir: str, width: int = 2) -> DataFrame:
    """Valid integers counted per bucket ``value div width`` (truncated toward zero)."""
    return order_stats.histogram(valid_numbers(spark, data_dir), "value", width)


def cumulative_bucket_counts(spark: SparkSession, data_dir: str, width: int = 2) -> DataFrame:
    """Histogram buckets with the running total of counts in bucket order."""
    h = number_bucket_histogram(spark, data_dir, width)
    return order_stats.running_total_int_key(h, "bucket", "n", "cum_n").select("bucket", "n", "cum_n")


def top_five_numbers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` largest valid values, duplicates kept, with positions 1..n."""
    return ranking.top_n(valid_numbers(spark, data_dir), [F.col("value").desc()], n).select("pos", "value")


def bottom_n_numbers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` smallest valid values in ascending order with positions."""
    return ranking.top_n(valid_numbers(spark, data_dir), [F.col("value").asc()], n).select("pos", "value")


def number_global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count, valid count, invalid count, extremes and emptiness in one scan."""
    p = parse_numbers(read_table(spark, data_dir, "number_lines"))
    agg = p.agg(F.count(F.lit(1)).alias("lines"), F.count("value").alias("n"),
                F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    return agg.select("lines", "n", (F.col("lines") - F.col("n")).alias("invalid"), "min_value", "max_value",
                      (F.col("n") == 0).alias("is_empty"))


def number_global_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sum (decimal), bitwise xor and largest absolute value of all valid values."""
    v = valid_numbers(spark, data_dir)
    return v.agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"),
                 F.coalesce(F.bit_xor("value"), F.lit(0).cast("long")).alias("xor_all"),
                 F.max(F.abs("value")).alias("abs_max"))


def approx_distinct_numbers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct valid values."""
    return valid_numbers(spark, data_dir).agg(
        F.approx_count_distinct("value", rsd).cast("long").alias("distinct_approx"))


def distinct_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct valid values ('007', '+7' and ' 7' are one value)."""
    return valid_numbers(spark, data_dir).distinct()


def number_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive 0-based index over the valid values in ascending order."""
    return indexing.row_index(valid_numbers(spark, data_dir), [F.col("value")], "idx")


def number_unique_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """A distinct 64-bit id for every valid value occurrence, without a shuffle."""
    return indexing.unique_id(valid_numbers(spark, data_dir), "id").select("id", "value")


def number_count_approx(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42,
                        z: float = 1.96) -> DataFrame:
    """Sample-based estimates with 95% bounds of the valid count and of each sign's count."""
    v = valid_numbers(spark, data_dir)
    groups = {"all": F.lit(True), "negative": F.col("value") < 0, "zero": F.col("value") == 0,
              "positive": F.col("value") > 0}
    return sampling.estimate_counts(v, fraction, seed, groups, z)


def number_sample_exact(spark: SparkSession, data_dir: str, num: int = 100, seed: int = 42) -> DataFrame:
    """Exactly ``min(num, n)`` valid values drawn uniformly without replacement."""
    return sampling.sample_exact(valid_numbers(spark, data_dir), num, seed)


def zip_sorted_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the i-th smallest with the i-th largest value.

    The descending index of a value is ``n - 1 - ascending index``, so one
    distributed index serves both sides and the pairing is a single equi-join.
    """
    values = valid_numbers(spark, data_dir)
    asc = indexing.row_index(values, [F.col("value")], "idx")
    n = values.agg(F.count(F.lit(1))).scalar()
    lo = asc.select(F.col("idx").alias("i"), F.col("value").alias("lo"))
    hi = asc.select((n - 1 - F.col("idx")).alias("i"), F.col("value").alias("hi"))
    return lo.join(hi, "i", "full_outer").select(
        "i", "lo", F.coalesce(F.when(F.col("lo").isNull() | F.col("hi").isNull(),
                                     F.raise_error(F.lit("zip: sides of different length"))).cast("long"),
                              F.col("hi")).alias("hi"))


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Lines of two 32-bit integers separated by exactly one space, with both values."""
    pieces = F.split(F.col("line"), " ", -1)
    first = parse_int32(F.get(pieces, 0), MINUS_DIGITS)
    second = parse_int32(F.get(pieces, 1), MINUS_DIGITS)
    parsed = parse_once(lines.select("line", F.when(F.size(pieces) == 2, first).alias("first"),
                                     F.when(F.size(pieces) == 2, second).alias("second")))
    return parsed.where(F.col("first").isNotNull() & F.col("second").isNotNull())


def secondary_sort_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sort valid pair lines by first then second, both descending; write the
    sorted lines as text and return them with their 1-based position."""
    pairs = parse_pairs(read_table(spark, data_dir, "pair_lines"))
    order = [F.col("first").desc(), F.col("second").desc()]
    out = out_dir or new_run_dir(spark, "secondary_sort")
    write_lines(pairs.orderBy(*order), out, "line", mode="overwrite")
    return indexing.row_index(pairs, order, "pos", start=1).select("pos", "line", "first", "second")


VALID_NUMBERS_CTE = r"""
valid AS (
  SELECT CAST(try_cast(trim(line) AS INTEGER) AS BIGINT) AS value
  FROM number_lines
  WHERE regexp_full_match(trim(line), '[+-]?[0-9]+') AND try_cast(trim(line) AS INTEGER) IS NOT NULL)
"""

REFERENCE_SQL = {
    "lineitem_price_median": """
        WITH p AS (SELECT CAST(CAST(CAST(l_extendedprice AS VARCHAR) AS DECIMAL(38,2)) * 100 AS BIGINT) AS cents FROM lineitem
                   WHERE isfinite(CAST(l_extendedprice AS DOUBLE)))
        SELECT median(cents) AS median, count(*) AS n FROM p""",
    "exact_median_numbers": "WITH " + VALID_NUMBERS_CTE +
        "SELECT CAST(median(value) AS DOUBLE) AS median, count(value) AS n FROM valid",
    "kth_smallest_number": "WITH " + VALID_NUMBERS_CTE + """,
        n AS (SELECT count(*) AS n FROM valid),
        ranked AS (SELECT value, row_number() OVER (ORDER BY value) AS rn FROM valid)
        SELECT CAST((n + 9) // 10 AS BIGINT) AS k, (SELECT value FROM ranked WHERE rn = (n + 9) // 10) AS value
        FROM n""",
    "number_bucket_histogram": "WITH " + VALID_NUMBERS_CTE + """
        SELECT CAST(trunc(value / 2) AS BIGINT) AS bucket, count(*) AS n FROM valid GROUP BY 1""",
    "cumulative_bucket_counts": "WITH " + VALID_NUMBERS_CTE + """,
        h AS (SELECT CAST(trunc(value / 2) AS BIGINT) AS bucket, count(*) AS n FROM valid GROUP BY 1)
        SELECT bucket, n, CAST(sum(n) OVER (ORDER BY bucket) AS BIGINT) AS cum_n FROM h""",
    "top_five_numbers": "WITH " + VALID_NUMBERS_CTE + """
        SELECT CAST(row_number() OVER (ORDER BY value DESC) AS INTEGER) AS pos, value
        FROM valid ORDER BY value DESC LIMIT 5""",
    "bottom_n_numbers": "WITH " + VALID_NUMBERS_CTE + """
        SELECT CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS pos, value
        FROM valid ORDER BY value LIMIT 10""",
    "number_global_stats": """
        WITH p AS (SELECT CASE WHEN regexp_full_match(trim(line), '[+-]?[0-9]+')
                               THEN CAST(try_cast(trim(line) AS INTEGER) AS BIGINT) END AS value
                   FROM number_lines)
        SELECT count(*) AS lines, count(value) AS n, count(*) - count(value) AS invalid,
               min(value) AS min_value, max(value) AS max_value, count(value) = 0 AS is_empty FROM p""",
    "number_global_fold": "WITH " + VALID_NUMBERS_CTE + """
        SELECT CAST(sum(value) AS DECIMAL(38,0)) AS total, coalesce(bit_xor(value), 0) AS xor_all,
               max(abs(value)) AS abs_max FROM valid""",
    "distinct_numbers": "WITH " + VALID_NUMBERS_CTE + "SELECT DISTINCT value FROM valid",
    "number_row_index": "WITH " + VALID_NUMBERS_CTE + """
        SELECT row_number() OVER (ORDER BY value) - 1 AS idx, value FROM valid""",
    "zip_sorted_numbers": "WITH " + VALID_NUMBERS_CTE + """,
        a AS (SELECT row_number() OVER (ORDER BY value) - 1 AS i, value FROM valid),
        d AS (SELECT row_number() OVER (ORDER BY value DESC) - 1 AS i, value FROM valid)
        SELECT a.i, a.value AS lo, d.value AS hi FROM a JOIN d USING (i)""",
    "secondary_sort_pairs": r"""
        WITH p AS (
          SELECT line, string_split(line, ' ') AS s FROM pair_lines),
        v AS (
          SELECT line, try_cast(s[1] AS INTEGER) AS first, try_cast(s[2] AS INTEGER) AS second
          FROM p
          WHERE len(s) = 2 AND regexp_full_match(s[1], '-?[0-9]+') AND regexp_full_match(s[2], '-?[0-9]+'))
        SELECT row_number() OVER (ORDER BY first DESC, second DESC, line) AS pos, line, first, second
        FROM v WHERE first IS NOT NULL AND second IS NOT NULL""",
}

# the jobs of this module, in the order a reader meets them
JOBS = [
    "exact_median_numbers",
    "lineitem_price_median",
    "revenue_estimate_to_precision",
    "kth_smallest_number",
    "number_bucket_histogram",
    "cumulative_bucket_counts",
    "top_five_numbers",
    "bottom_n_numbers",
    "number_global_stats",
    "number_global_fold",
    "approx_distinct_numbers",
    "distinct_numbers",
    "number_row_index",
    "number_unique_id",
    "number_count_approx",
    "number_sample_exact",
    "zip_sorted_numbers",
    "secondary_sort_pairs",
]
