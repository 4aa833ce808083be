"""Search sessions, related searches, source reconciliation, offset lag, retention and
the external command on known rows.  All log lines, sales and messages are made up."""

import datetime as dt
import os
import random
from decimal import Decimal

from loglens.operators import trends
from loglens.plans import numbers, searches
from loglens.streaming import lag
from loglens.streaming import searches as stream_searches


def _log(spark, folder, rows, mode="error"):
    """Rows of file, line number, time, user and query, with ranking 1."""
    lines = [(f, n, f"{t}\t{user}\t[{q}]\t1 2\th/{q}") for f, n, t, user, q in rows]
    spark.createDataFrame(lines, "src_file string, line_no long, line string").coalesce(1).write.mode(mode).parquet(
        os.path.join(folder, "query_log_raw.parquet"))


def test_late_lines_merge_sessions_after_a_restart(spark, tmp_dir):
    day1, day2 = "qlog/2026-03-02/a", "qlog/2026-03-03/b"
    _log(spark, tmp_dir, [(day1, 1, "23:50:00", "u", "x"), (day2, 1, "00:20:01", "u", "y"), (day2, 1, "00:20:01", "u", "y"),
                          (day1, 2, "25:00:00", "u", "x"), (day1, 3, "10:00:00", "v", "x"), (day1, 4, "10:30:00", "v", "x")])
    run = os.path.join(tmp_dir, "run")

    def sessions():
        return sorted((r.userid, r.session_start.strftime("%d %H:%M:%S"), r.session_end.strftime("%d %H:%M:%S"), r.searches, r.queries)
                      for r in stream_searches.stream_search_sessions(spark, tmp_dir, run_dir=run).collect())

    known = ("v", "02 10:00:00", "02 10:30:00", 2, 1)  # exactly the gap apart: one session
    assert sessions() == [("u", "02 23:50:00", "02 23:50:00", 1, 1), ("u", "03 00:20:01", "03 00:20:01", 1, 1), known]
    _log(spark, tmp_dir, [(day1, 9, "23:59:00", "u", "x"), (day2, 1, "00:20:01", "u", "y")], "append")  # one late, one again
    assert sessions() == [("u", "02 23:50:00", "03 00:20:01", 3, 2), known]


def test_sessions_over_several_slots_count_each_query_once(spark, tmp_dir):
    f = "qlog/2026-03-02/a"
    rows = [(f, 1, "10:00:00", "u", "x"), (f, 2, "10:05:00", "u", "x"), (f, 3, "10:29:00", "u", "y"), (f, 4, "10:31:00", "u", "x"),
            (f, 5, "11:00:00", "u", "z"), (f, 6, "11:30:01", "u", "x"), (f, 7, "11:31:00", "u", "x"), (f, 8, "11:32:00", "u", ""),
            (f, 9, "10:00:00", "", "x"), (f, 9, "10:00:00", "", "x"), (f, 10, "", "u", "w"), ("qlog/none", 1, "10:00:00", "u", "w")]
    _log(spark, tmp_dir, rows)
    spark.createDataFrame([(f, 11, ""), (f, 12, "10:00:00\tu\t[v]\tone 2\th/v")], "src_file string, line_no long, line string").write.mode(
        "append").parquet(os.path.join(tmp_dir, "query_log_raw.parquet"))
    found = stream_searches.stream_search_sessions(spark, tmp_dir)
    got = {(r.userid, f"{r.session_start:%H:%M:%S}"): (f"{r.session_end:%H:%M:%S}", r.searches, r.queries, r.best_ranking) for r in found.collect()}
    assert got == {("u", "10:00:00"): ("11:00:00", 5, 3, 1), ("u", "11:30:01"): ("11:32:00", 3, 2, 1), ("", "10:00:00"): ("10:00:00", 1, 1, 1)}
    # stored rows are shuffled for the join and for the sums of a session, not to merge them by query before
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning") == 4


def test_next_queries_cross_slots_and_skip_repeats(spark, tmp_dir):
    f = "qlog/2026-03-02/a"
    _log(spark, tmp_dir, [(f, 1, "10:29:00", "u", "a"), (f, 2, "10:29:30", "u", " a "), (f, 3, "10:31:00", "u", "b"),
                          (f, 4, "10:31:00", "u", "a"), (f, 5, "12:00:00", "u", "c"), (f, 6, "10:00:00", "v", "a"),
                          (f, 7, "10:00:01", "v", "c")])
    got = {(r["query"], r["rank"]): (r.next_query, r.n, r.share) for r in searches.search_next_queries(spark, tmp_dir).collect()}
    assert got == {("a", 1): ("b", 1, 0.5), ("a", 2): ("c", 1, 0.5), ("b", 1): ("a", 1, 1.0)}


def test_dwell_times_cross_slots_and_end_with_the_session(spark, tmp_dir):
    f = "qlog/2026-03-02/a"
    _log(spark, tmp_dir, [(f, 1, "10:29:00", "u", "a"), (f, 2, "10:29:00", "u", "a"), (f, 3, "10:31:00", "u", "b"), (f, 3, "10:31:00", "u", "b"),
                          (f, 4, "12:00:00", "u", "b"), (f, 5, "99:00:00", "u", "b")])
    got = [tuple(r) for r in searches.search_result_dwell_time(spark, tmp_dir).collect()]
    assert got == [("h", 4, 2, 60.0)]


def test_word_associations_count_long_queries_and_common_words(spark, tmp_dir):
    f = "qlog/2026-03-02/a"
    many = " ".join(f"w{i}" for i in range(300))
    queries = ["the cat sat"] * 5 + ["the dog"] * 5 + ["the the"] * 20 + [many] * 5 + [""]
    _log(spark, tmp_dir, [(f, i, "10:00:00", "u", q) for i, q in enumerate(queries)])
    got = {(r.word, r["rank"]): (r.other, r.both, round(r.lift, 6)) for r in searches.query_word_associations(spark, tmp_dir).collect()}
    assert got[("cat", 1)] == ("sat", 5, 7.0) and got[("cat", 2)] == ("the", 5, round(35 / 30, 6)) and ("cat", 3) not in got
    assert [got[("the", n)][0] for n in (1, 2, 3)] == ["cat", "dog", "sat"]  # equal lifts, by spelling
    assert [got[("w7", n)][0] for n in range(1, 6)] == ["w0", "w1", "w10", "w100", "w101"] and len(got) == 1500 + 3 + 2 + 2 + 1


def test_trending_queries_take_late_files_after_a_restart(spark, tmp_dir):
    day = lambda n: f"qlog/2026-03-0{n}/a"
    run = os.path.join(tmp_dir, "run")

    def trends():
        return sorted((r.window_end.strftime("%d %H"), r["rank"], r["query"], r.clicks, r.clicks_before)
                      for r in stream_searches.search_trending_queries(spark, tmp_dir, run_dir=run).collect())

    _log(spark, tmp_dir, [(day(1), 1, "10:30:00", "u", "a"), (day(3), 1, "09:00:00", "u", "a"), (day(3), 2, "09:59:59", "u", "b")])
    assert trends() == [("03 10", 1, "b", 1, 0)]  # "a" was as frequent the day before
    _log(spark, tmp_dir, [(day(2), 2, "10:00:00", "u", "a"), (day(2), 1, "12:00:00", "u", "b"), (day(3), 2, "09:59:59", "u", "b")], "append")
    assert trends() == [("03 10", 1, "b", 2, 0), ("03 10", 2, "a", 2, 1)]


def test_top_rises_match_a_count_of_every_window(spark):
    r = random.Random(5)
    made = [(r.choice("abcdefghij"), r.choice([r.randint(0, 60), 7]), r.randint(1, 3)) for _ in range(150)]
    want = []
    for end in range(5, 62):
        clicks = lambda key, old: sum(c for k, p, c in made if k == key and 5 * old < end - p <= 5 * old + 5)
        rises = sorted((clicks(k, 1) - clicks(k, 0), k) for k in "abcdefghij")
        want += [(end, i, k, -rise) for i, (rise, k) in enumerate(rises[:3], 1) if rise < 0]
    found = trends.top_rises(spark.createDataFrame(made, "key string, hour long, n long"), "key", "hour", "n", 5, 3, 5, 61)
    assert sorted((x.end, x["rank"], x.key, x.rise) for x in found.collect()) == want


def test_offset_lag_takes_the_latest_report(spark, tmp_dir):
    t = dt.datetime(2026, 3, 2)
    spark.createDataFrame([("a", 0, 5), ("a", 0, 9), ("a", 1, 3)], "topic string, part_no int, msg_offset long").write.parquet(
        os.path.join(tmp_dir, "topic_messages.parquet"))
    late = dt.timedelta(hours=1)
    spark.createDataFrame([("s", "a", 0, 6, t + late), ("s", "a", 0, 8, t), ("s", "a", 0, None, t + 2 * late), ("s", "none", 0, 1, t)],
                          "stream_id string, topic string, part_no long, last_offset long, commit_ts timestamp").write.parquet(
        os.path.join(tmp_dir, "topic_commits.parquet"))
    assert sorted(tuple(r) for r in lag.stream_topic_offset_lag(spark, tmp_dir).collect()) == [
        ("s", "a", 0, 10, 6, 3), ("s", "a", 1, 4, None, 1)]


def test_price_median_of_odd_prices(spark, tmp_dir):
    def median(name, prices):
        folder = os.path.join(tmp_dir, name)
        spark.createDataFrame([(p,) for p in prices], "l_extendedprice double").write.parquet(f"{folder}/lineitem.parquet")
        return tuple(numbers.lineitem_price_median(spark, folder).first())

    assert median("even", [1.005, 2.0, None, float("nan"), float("inf"), 1e300, -1e300]) == (150.5, 4)
    assert median("none", [None, float("nan")]) == (None, 0)
