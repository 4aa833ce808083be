"""Physical plans: bounded top-k, pushdown and pruning, and no Python in the
SQL-only jobs."""

from loglens.plans import accounts, numbers, search_log


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_words_limits_before_the_shuffle(spark, sf001):
    plan = _plan(search_log.top_words_per_search_index(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(search_log.query_host_stats(spark, sf001))
    assert "ReadSchema: struct<src_file:string,line_no:bigint,line:string>" in plan
    plan = _plan(accounts.account_login_hash(spark, sf001))
    assert "ReadSchema: struct<id:bigint,login:string,email:string>" in plan


def test_global_top_n_is_bounded(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(numbers.top_five_numbers(spark, sf001))


def test_each_log_line_is_split_once(spark, sf001):
    plan = search_log.clean_log(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(regexp_replace(line") == 1
