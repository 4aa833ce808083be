"""Jobs over the ``accounts`` and ``players`` database tables.

Both tables can be read from Parquet snapshots or straight from their
databases over JDBC (:mod:`loglens.sources.jdbc`); filters on the JDBC frames
are pushed into the databases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import indexing, ranking
from loglens.sources import jdbc
from loglens.sources.files import read_table

PLAYER_COLUMNS = ["player_id", "nickname", "level", "guild", "last_login"]
ACCOUNT_COLUMNS = ["id", "login", "email", "status", "balance", "created_at"]


def players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "players").select(*PLAYER_COLUMNS)


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts").select(*ACCOUNT_COLUMNS)


def player_order() -> list:
    """Level descending, then player id ascending: a total order."""
    return [F.col("level").desc(), F.col("player_id").asc()]


def sort_players_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """All players by level descending, then id, with a global 1-based position."""
    p = players(spark, data_dir).select("player_id", "level")
    # player_id is unique, so the rows are distinct
    return indexing.row_index(p, player_order(), "pos", start=1, distinct_rows=True).select("pos", "player_id", "level")


def players_page(spark: SparkSession, data_dir: str, start: int = 11, size: int = 10) -> DataFrame:
    """One page of players in level order: positions ``start .. start+size-1``."""
    p = players(spark, data_dir).select("player_id", "level")
    return indexing.page(p, player_order(), start, size, "pos", distinct_rows=True).select("pos", "player_id", "level")


def top_n_records_players(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` greatest whole player records by level, then last login (both
    descending), then id."""
    order = [F.col("level").desc(), F.col("last_login").desc(), F.col("player_id").asc()]
    return ranking.top_n(players(spark, data_dir), order, n, "rank").select("rank", *PLAYER_COLUMNS)


def account_top_balances_by_status(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Per status, the ``n`` accounts with the largest positive balance."""
    a = accounts(spark, data_dir).where(F.col("balance") > 0)
    top = ranking.top_n_per_group(a, ["status"], [F.col("balance").desc(), F.col("login").asc(),
                                                  F.col("id").asc()], n)
    return top.select("status", "rank", "id", "login", "balance")


def player_account_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player with its account's login and status, nulls when it has none."""
    a = accounts(spark, data_dir).select(F.col("id"), "login", "status")
    j = players(spark, data_dir).join(a, F.col("player_id") == F.col("id"), "left")
    return j.select("player_id", "level", "login", "status", F.col("id").isNotNull().alias("has_account"))


def federated_player_account_join(spark: SparkSession, data_dir: str | None = None,
                                  player_ids: Sequence[int] | None = None,
                                  players_db: jdbc.JdbcSource | None = None, accounts_db: jdbc.JdbcSource | None = None,
                                  players_table: str = "players", accounts_table: str = "accounts") -> DataFrame:
    """Players joined to their accounts by id, optionally only ``player_ids``.

    With database sources both tables are read over JDBC and the id filter is
    pushed into each database's WHERE clause; otherwise the Parquet snapshots
    in ``data_dir`` are read and the filter is pushed into the scans.
    """
    p = (jdbc.read_table(spark, players_db, players_table) if players_db else players(spark, data_dir))
    a = (jdbc.read_table(spark, accounts_db, accounts_table) if accounts_db else accounts(spark, data_dir))
    if player_ids is not None:
        ids = list(player_ids)
        p = p.where(F.col("player_id").isin(ids))
        a = a.where(F.col("id").isin(ids))
    j = p.join(a, F.col("player_id") == F.col("id"), "inner")
    return j.select(*PLAYER_COLUMNS, "login", "email", "status", "balance", "created_at")


def account_row_count_enrich(spark: SparkSession, data_dir: str,
                             accounts_db: jdbc.JdbcSource | None = None,
                             accounts_table: str = "accounts") -> DataFrame:
    """Every raw search-log line followed by the numbers 1..c as text, where c is
    the account row count, read once for the whole job (over JDBC when a
    database source is given)."""
    if accounts_db is not None:
        c = jdbc.read_query(spark, accounts_db, f"SELECT COUNT(*) AS c FROM {accounts_table}").first()[0]
    else:
        c = accounts(spark, data_dir).count()
    lines = read_table(spark, data_dir, "query_log_raw").select(F.col("line").alias("value"))
    extra = spark.range(1, int(c) + 1).select(F.col("id").cast("string").alias("value"))
    return lines.unionByName(extra)


def account_balance_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account with a balance: |balance|, its square root, and the balance
    rounded half away from zero to whole units."""
    a = accounts(spark, data_dir).where(F.col("balance").isNotNull())
    return a.select("id", F.abs("balance").alias("abs_balance"),
                    F.sqrt(F.abs("balance").cast("double")).alias("sqrt_abs"),
                    F.round("balance", 0).alias("rounded"))


def account_login_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: SHA-1 hex of the login's UTF-8 bytes and whether email is null."""
    a = accounts(spark, data_dir)
    return a.select("id", F.sha1(F.encode("login", "UTF-8")).alias("login_sha1"),
                    F.col("email").isNull().alias("no_email"))


def account_balance_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status: row count, max, min, mean (double) and distinct-value sum of balances."""
    a = accounts(spark, data_dir)
    return a.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"), F.max("balance").alias("max_balance"), F.min("balance").alias("min_balance"),
        (F.sum("balance").cast("double") / F.count("balance")).alias("avg_balance"), F.sum_distinct("balance").alias("sum_distinct"))


REFERENCE_SQL = {
    "sort_players_by_level": """
        SELECT row_number() OVER (ORDER BY level DESC, player_id) AS pos, player_id, level FROM players""",
    "players_page": """
        WITH r AS (SELECT row_number() OVER (ORDER BY level DESC, player_id) AS pos, player_id, level FROM players)
        SELECT * FROM r WHERE pos BETWEEN 11 AND 20""",
    "top_n_records_players": """
        SELECT CAST(row_number() OVER (ORDER BY level DESC, last_login DESC, player_id) AS INTEGER) AS rank,
               player_id, nickname, level, guild, last_login
        FROM players ORDER BY level DESC, last_login DESC, player_id LIMIT 5""",
    "account_top_balances_by_status": """
        WITH r AS (SELECT status, id, login, balance,
                          row_number() OVER (PARTITION BY status ORDER BY balance DESC, login, id) AS rank
                   FROM accounts WHERE balance > 0)
        SELECT status, CAST(rank AS INTEGER) AS rank, id, login, balance FROM r WHERE rank <= 2""",
    "player_account_left_join": """
        SELECT p.player_id, p.level, a.login, a.status, a.id IS NOT NULL AS has_account
        FROM players p LEFT JOIN accounts a ON p.player_id = a.id""",
    "federated_player_account_join": """
        SELECT p.player_id, p.nickname, p.level, p.guild, p.last_login, a.login, a.email, a.status, a.balance,
               a.created_at
        FROM players p JOIN accounts a ON p.player_id = a.id""",
    "account_row_count_enrich": """
        SELECT line AS value FROM query_log_raw
        UNION ALL SELECT CAST(i AS VARCHAR) FROM range(1, (SELECT count(*) FROM accounts) + 1) t(i)""",
    "account_balance_math": """
        SELECT id, abs(balance) AS abs_balance, sqrt(CAST(abs(balance) AS DOUBLE)) AS sqrt_abs,
               round(balance, 0) AS rounded
        FROM accounts WHERE balance IS NOT NULL""",
    "account_login_hash": "SELECT id, sha1(login) AS login_sha1, email IS NULL AS no_email FROM accounts",
    "account_balance_aggregates": """
        SELECT status, count(*) AS n, max(balance) AS max_balance, min(balance) AS min_balance,
               CAST(avg(balance) AS DOUBLE) AS avg_balance, sum(DISTINCT balance) AS sum_distinct
        FROM accounts GROUP BY status""",
}

# the jobs of this module, in the order a reader meets them
JOBS = [
    "sort_players_by_level",
    "players_page",
    "top_n_records_players",
    "account_top_balances_by_status",
    "player_account_left_join",
    "federated_player_account_join",
    "account_row_count_enrich",
    "account_balance_math",
    "account_login_hash",
    "account_balance_aggregates",
]
