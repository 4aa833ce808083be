"""What people search for and click: relevance of results, sessions and related searches.

A user's rows are dealt into time slots as long as the allowed gap.  Rows of one slot
always belong to one session, so only one short row per slot is needed to find where
sessions begin, and a user who makes most of the searches is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.parsing import parse_once, strip_brackets
from loglens.operators import ranking, skew
from loglens.plans import search_log
from loglens.workspace import work_root

CLOCK_TIME = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
GAP_SECONDS = 1800


def query_text(word: Column | str = "word") -> Column:
    """The query without its brackets, with single spaces only between its parts."""
    return F.regexp_replace(F.btrim(strip_brackets(word), F.lit(" ")), " +", " ")


def with_slots(rows: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Add ``at``, the row's time in seconds since 1970, and its ``slot``.  Rows without a
    valid day in ``src_file`` or time in ``createtime`` are left out."""
    part = lambda i: F.split("createtime", ":")[i].cast("long")
    clock = F.when(F.col("createtime").rlike(CLOCK_TIME), part(0) * 3600 + part(1) * 60 + part(2))
    at = F.unix_date(search_log.log_day()).cast("long") * 86400 + clock
    timed = parse_once(rows.withColumn("at", at)).where(F.col("at").isNotNull())
    return timed.withColumn("slot", F.floor(F.col("at") / gap))


def slot_sessions(slots: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Add ``session``, the first time of the session, to one row per ``userid`` and
    ``slot`` with its ``first`` and ``last`` time."""
    order = Window.partitionBy("userid").orderBy("slot")
    joins = F.col("first") - F.lag("last").over(order) <= gap
    marked = slots.withColumn("_start", F.when(~F.coalesce(joins, F.lit(False)), F.col("first")))
    return marked.withColumn("session", F.max("_start").over(order)).drop("_start")


def search_relevance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query: clicks, distinct users, share of clicks on the first result, mean
    reciprocal rank, and the url clicked most (ties to the smaller one) with its clicks."""
    clicks = search_log.clean_log(spark, data_dir, "src_file", "line_no", "userid", "word", "ranking", "url").select(
        query_text().alias("query"), "userid", "ranking", "url")
    # one row per query, url and user; both sides below start from it
    sums = clicks.groupBy("query", "url", "userid").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("ranking") == 1).alias("first"),
        F.sum(F.when(F.col("ranking") > 0, 1 / F.col("ranking")).otherwise(0.0)).alias("reciprocal"))
    per_query = sums.groupBy("query").agg(
        F.sum("n").alias("clicks"), F.count_distinct("userid").alias("users"), F.sum("first").alias("_first"),
        F.sum("reciprocal").alias("_reciprocal"))
    per_url = sums.groupBy("query", "url").agg(F.sum("n").alias("n"))
    top = per_url.groupBy("query").agg(F.min(F.struct((-F.col("n")).alias("n"), "url")).alias("_top"))
    return per_query.join(top, "query").select(
        "query", "clicks", "users", (F.col("_first") / F.col("clicks")).alias("first_share"),
        (F.col("_reciprocal") / F.col("clicks")).alias("mean_reciprocal_rank"), F.col("_top.url").alias("top_url"),
        (-F.col("_top.n")).alias("top_url_clicks"))


def search_next_queries(spark: SparkSession, data_dir: str, n: int = 3, gap: int = GAP_SECONDS) -> DataFrame:
    """For each query, the ``n`` queries that most often come next in the same session,
    with their share of all steps that leave the query.  Repeating a query is no step.

    Steps inside a slot come from its own rows; steps from one slot to the next need
    only each slot's first and last query.
    """
    rows = with_slots(search_log.clean_log(spark, data_dir, "src_file", "line_no", "createtime", "userid", "word"), gap)
    rows = rows.select("userid", "slot", "at", "src_file", "line_no", query_text().alias("next_query"))
    order = ["at", "src_file", "line_no"]
    inside = rows.select(F.lag("next_query").over(Window.partitionBy("userid", "slot").orderBy(*order)).alias("query"), "next_query")
    slots = rows.groupBy("userid", "slot").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min_by("next_query", F.struct(*order)).alias("next_query"),
        F.max_by("next_query", F.struct(*order)).alias("_last_query"))
    by_session = Window.partitionBy("userid", "session").orderBy("slot")
    between = slot_sessions(slots, gap).select(F.lag("_last_query").over(by_session).alias("query"), "next_query")
    steps = inside.unionByName(between).where("query <> next_query").groupBy("query", "next_query").agg(
        F.count(F.lit(1)).alias("n"))
    leaving = steps.groupBy("query").agg(F.sum("n").alias("_all"))
    top = ranking.top_n_per_group(steps, ["query"], [F.col("n").desc(), F.col("next_query")], n)
    return top.join(leaving, "query").select("query", "rank", "next_query", "n", (F.col("n") / F.col("_all")).alias("share"))


def search_result_dwell_time(spark: SparkSession, data_dir: str, gap: int = GAP_SECONDS) -> DataFrame:
    """How long searchers stay with a clicked result: per url host its clicks, those that end
    a session, and the median seconds until the next click of the session for the others.

    Times inside a slot come from its own rows; from one slot to the next, its first and last
    row are enough.  Times are whole seconds up to ``gap``, so the exact median needs
    no more than that many counts per host.
    """
    columns = ("src_file", "line_no", "createtime", "userid", "url")
    rows = with_slots(search_log.clean_log(spark, data_dir, *columns), gap).withColumn("host", F.substring_index("url", "/", 1))
    order = ["at", "src_file", "line_no"]
    following = F.lead("at").over(Window.partitionBy("userid", "slot").orderBy(*order))
    inside = rows.select("host", (following - F.col("at")).alias("dwell")).where("dwell IS NOT NULL")
    slots = rows.groupBy("userid", "slot").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max_by("host", F.struct(*order)).alias("host"))
    following = F.lead("first").over(Window.partitionBy("userid", "session").orderBy("slot"))
    between = slot_sessions(slots, gap).select("host", (following - F.col("last")).alias("dwell"))
    return inside.unionByName(between).groupBy("host").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("dwell").isNull()).alias("ended"),
        F.percentile("dwell", 0.5).alias("median_dwell"))


def query_word_associations(spark: SparkSession, data_dir: str, n: int = 5, min_both: int = 5) -> DataFrame:
    """For each query word, the ``n`` words most strongly tied to it: those it shares a query
    with much more often than chance would have it (``lift``), at least ``min_both`` times.

    Common words are in a large part of all pairs, so the lookups of word counts split them.
    """
    work_root(spark)  # names the folder for checkpoints
    rows = search_log.clean_log(spark, data_dir, "src_file", "line_no", "word").select(
        F.array_distinct(search_log.query_tokens()).alias("words")).where(F.size("words") > 0)
    counts = rows.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = rows.count()
    met = rows.select(F.explode("words").alias("word"), "words").select("word", F.explode("words").alias("other")).where("word < other")
    once = met.groupBy("word", "other").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= min_both).checkpoint()
    pairs = once.unionByName(once.select(F.col("other").alias("word"), F.col("word").alias("other"), "both"))
    known = skew.split_join(skew.split_join(pairs, counts.withColumnRenamed("n", "_n_word"), "word"),
                            counts.select(F.col("word").alias("other"), F.col("n").alias("_n_other")), "other")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("both", "_n_word", "_n_other")}
    tied = known.where(exact["both"] * F.lit(total).cast("decimal(19,0)") > exact["_n_word"] * exact["_n_other"])
    # a word's own count and the total are the same for all its partners
    strongest = [(exact["both"] / exact["_n_other"]).desc(), F.col("both").desc(), F.col("other")]
    lift = F.col("both") / F.col("_n_word") * total / F.col("_n_other")
    return ranking.top_n_per_group(tied, ["word"], strongest, n).select("word", "rank", "other", "both", lift.alias("lift"))


QUERY_SQL = r"regexp_replace(trim(regexp_replace(regexp_replace(word, '^\[', ''), '\]$', ''), ' '), ' +', ' ', 'g')"

TIMED_CTE = search_log.CLASSIFIED_LOG_CTE + rf""",
timed AS (
  SELECT *, {QUERY_SQL} AS query,
         epoch(try_cast(regexp_extract(src_file, '(\d{{4}}-\d{{2}}-\d{{2}})', 1) AS DATE)) + epoch(try_cast(createtime AS TIME)) AS sec
  FROM clean WHERE regexp_full_match(createtime, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')),
marked AS (
  SELECT *, sec - lag(sec) OVER (PARTITION BY userid ORDER BY sec, src_file, line_no) > 1800 AS apart
  FROM timed WHERE sec IS NOT NULL),
sessions AS (
  SELECT *, count(*) FILTER (apart) OVER (PARTITION BY userid ORDER BY sec, src_file, line_no) AS session FROM marked)
"""

SESSIONS_SQL = "WITH " + TIMED_CTE + """
SELECT userid, to_timestamp(min(sec)) AS session_start, to_timestamp(max(sec)) AS session_end, count(*) AS searches,
       count(DISTINCT word) AS queries, min(ranking) AS best_ranking
FROM sessions GROUP BY userid, session
"""

REFERENCE_SQL = {
    "search_result_dwell_time": "WITH " + TIMED_CTE + """,
stays AS (SELECT string_split(url, '/')[1] AS host, sec, lead(sec) OVER (PARTITION BY userid, session ORDER BY sec, src_file, line_no) AS following
          FROM sessions)
SELECT host, count(*) AS clicks, count(*) FILTER (following IS NULL) AS ended, median(following - sec) AS median_dwell
FROM stays GROUP BY host
""",
    "query_word_associations": "WITH " + search_log.CLASSIFIED_LOG_CTE + """,
w AS (SELECT src_file, line_no, unnest(list_distinct(TOKENS)) AS word FROM clean),
c AS (SELECT word, count(*) AS n FROM w GROUP BY 1),
t AS (SELECT count(*) AS n FROM (SELECT DISTINCT src_file, line_no FROM w)),
p AS (SELECT a.word, b.word AS other, count(*) AS n FROM w a JOIN w b USING (src_file, line_no) WHERE a.word <> b.word GROUP BY 1, 2),
l AS (SELECT p.word, other, p.n AS both_n, p.n * t.n / (x.n * y.n) AS lift
      FROM p JOIN c x ON x.word = p.word JOIN c y ON y.word = other, t WHERE p.n >= 5 AND p.n * t.n > x.n * y.n),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY round(lift, 9) DESC, both_n DESC, other) AS rank FROM l)
SELECT word, CAST(rank AS INTEGER) AS rank, other, both_n AS "both", lift FROM r WHERE rank <= 5
""".replace("TOKENS", search_log.TOKENS_SQL),
    "search_relevance_report": "WITH " + search_log.CLASSIFIED_LOG_CTE + f""",
q AS (SELECT *, {QUERY_SQL} AS query FROM clean),
u AS (SELECT query, url, count(*) AS n FROM q GROUP BY 1, 2),
top AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY query ORDER BY n DESC, url) = 1)
SELECT q.query, count(*) AS clicks, count(DISTINCT userid) AS users, avg(CAST(ranking = 1 AS INTEGER)) AS first_share,
       avg(CASE WHEN ranking > 0 THEN 1.0::DOUBLE / ranking ELSE 0 END) AS mean_reciprocal_rank,
       any_value(top.url) AS top_url, any_value(top.n) AS top_url_clicks
FROM q JOIN top ON q.query = top.query GROUP BY q.query
""",
    "search_next_queries": "WITH " + TIMED_CTE + """,
before AS (SELECT query AS next_query, lag(query) OVER (PARTITION BY userid, session ORDER BY sec, src_file, line_no) AS query
           FROM sessions),
steps AS (SELECT query, next_query, count(*) AS n FROM before WHERE query <> next_query GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY n DESC, next_query) AS rank,
                  sum(n) OVER (PARTITION BY query) AS leaving FROM steps)
SELECT query, CAST(rank AS INTEGER) AS rank, next_query, n, CAST(n / leaving AS DOUBLE) AS share FROM ranked WHERE rank <= 3
""",
}

# the jobs of this module, in the order a reader meets them
JOBS = [
    "search_relevance_report",
    "search_next_queries",
    "search_result_dwell_time",
    "query_word_associations",
]
