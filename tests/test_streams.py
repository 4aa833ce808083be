"""Streams on small made-up inputs: restarts, replays, de-duplication, skipped
batches, sliding windows and the ad blacklist."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loglens.streaming import ads, words

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
SOCKET_SCHEMA = "recv_ts timestamp, channel string, line string"


def _write_socket(spark, data_dir, rows, mode="append"):
    spark.createDataFrame(rows, SOCKET_SCHEMA).coalesce(1).write.mode(mode).parquet(
        os.path.join(data_dir, "socket_lines.parquet"))


def _at(sec):
    return T0 + dt.timedelta(seconds=sec)


def test_running_count_survives_restart(spark, tmp_dir):
    data = os.path.join(tmp_dir, "data")
    run = os.path.join(tmp_dir, "run")
    # made-up word lines for the test
    _write_socket(spark, data, [(_at(1), "words", "a b  a"), (_at(2), "words", ""), (_at(3), "ads", "1 x y")])
    first = {r.word: r.n for r in words.stream_running_word_count(spark, data, run_dir=run).collect()}
    assert first == {"a": 2, "b": 1}
    _write_socket(spark, data, [(_at(40), "words", "b c"), (_at(41), "words", "a\tb")])
    second = {r.word: r.n for r in words.stream_running_word_count(spark, data, run_dir=run).collect()}
    assert second == {"a": 2, "b": 2, "c": 1, "a\tb": 1}
    once = {r.word: r.n for r in words.stream_running_word_count(spark, data, run_dir=os.path.join(tmp_dir, "r2")).collect()}
    assert once == second


def test_period_counts_include_late_rows(spark, tmp_dir):
    data = os.path.join(tmp_dir, "data")
    _write_socket(spark, data, [(_at(100), "words", "x"), (_at(16), "words", "x x"), (_at(3), "words", "y")])
    got = {(r.period_start, r.word): r.n for r in words.stream_socket_word_count(spark, data).collect()}
    assert got == {(_at(90), "x"): 1, (_at(15), "x"): 2, (_at(0), "y"): 1}


def test_skip_empty_batches_writes_nothing(spark, tmp_dir):
    data = os.path.join(tmp_dir, "data")
    run = os.path.join(tmp_dir, "run")
    _write_socket(spark, data, [(_at(1), "words", "a b"), (_at(2), "words", "c"), (_at(20), "words", "")])
    got = {r.period_start: (r.lines, r.words) for r in words.stream_skip_empty_batches(spark, data, run_dir=run).collect()}
    assert got == {_at(0): (2, 3), _at(15): (1, 0)}
    _write_socket(spark, data, [(_at(30), "ads", "1 z z")])
    words.stream_skip_empty_batches(spark, data, run_dir=run)
    batches = [d for d in os.listdir(os.path.join(run, "history")) if d.startswith("batch_id=")]
    assert len(batches) == 1


def test_sliding_window_counts(spark, tmp_dir):
    data = os.path.join(tmp_dir, "data")
    # six lines, line i holding token i five times, one line per 30-second period
    _write_socket(spark, data, [(_at(30 * i + 1), "words", " ".join([str(i)] * 5)) for i in range(1, 7)])
    got = words.stream_sliding_word_count(spark, data).collect()
    at_end_of_period_4 = {r.word: r.n for r in got if r.window_end == _at(150)}
    assert at_end_of_period_4 == {"2": 5, "3": 5, "4": 5}
    assert max(r.window_end for r in got) == _at(210)
    top = words.stream_hottest_words_window(spark, data).where(F.col("window_end") == _at(150)).collect()
    assert sorted((r.rank, r.word) for r in top) == [(1, "2"), (2, "3"), (3, "4")]


def test_topic_copies_count_once_and_bad_bytes_replaced(spark, tmp_dir):
    data = os.path.join(tmp_dir, "data")
    schema = "topic string, part_no int, msg_offset bigint, ts timestamp, msg_key string, msg_value binary"
    rows = [("word_lines", 0, 5, _at(1), None, bytearray(b"a b")),
            ("word_lines", 0, 5, _at(1), None, bytearray(b"a b")),
            ("word_lines", 1, 5, _at(2), "k", bytearray(b"a")),
            ("word_lines", 1, 6, _at(3), None, None),
            ("event_bodies", 0, 1, _at(4), None, bytearray(b"\xff\xfeok x"))]
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(data, "topic_messages.parquet"))
    got = {(r.word, r.n) for r in words.stream_topic_word_count(spark, data).collect()}
    assert got == {("a", 2), ("b", 1)}
    bodies = {r.word for r in words.stream_event_body_word_count(spark, data).collect()}
    assert bodies == {"��ok", "x"}


def test_ad_blacklist(spark, tmp_dir):
    data = os.path.join(tmp_dir, "data")
    _write_socket(spark, data, [(_at(1), "ads", "1 hadoop"), (_at(2), "ads", "2 spark"), (_at(3), "ads", "3 hive"),
                                (_at(4), "ads", "4"), (_at(5), "ads", "5  hadoop"), (_at(6), "words", "1 hadoop")])
    spark.createDataFrame([("hadoop", True), ("hive", False), ("hive", None)], "name string, flag boolean") \
        .write.parquet(os.path.join(data, "ad_blacklist.parquet"))
    got = sorted(r.line for r in ads.stream_ad_blacklist_filter(spark, data).collect())
    assert got == ["2 spark", "3 hive", "4", "5  hadoop"]


def test_silent_sector_is_advanced_by_a_timer_and_after_a_restart(spark, tmp_dir):
    from loglens.streaming import sales as sales_streams
    from loglens.streaming import sinks

    data, run = os.path.join(tmp_dir, "data"), os.path.join(tmp_dir, "run")
    spark.createDataFrame([("a", 1), ("b", 2)], "name string, sector_id int").write.parquet(os.path.join(data, "sector_map.parquet"))
    # made-up sales lines for the test; sector 2 sells once, sector 1 sells on
    _write_socket(spark, data, [(_at(5), "sales", "b,7.00"), (_at(10), "sales", "a,1.00"), (_at(120), "sales", "a,2.00")])
    first = sales_streams.stream_sales_change(spark, data, run_dir=run)
    got = {r.period_start: (r.cur, r.prev, r.direction) for r in first.where("sector_id = 2").collect()}
    assert [got[_at(30 * i)] for i in range(5)] == [(7, 0, 1), (0, 7, -1), (0, 0, -1), (0, 0, -1), (0, 0, -1)] and len(got) == 5
    batches = {r.batch_id for r in sinks.read_history(spark, f"{run}/history", first.select("sector_id", "period_start", "cur", "prev").schema)
               .where("sector_id = 2 AND cur = 0").select("batch_id").collect()}
    assert batches == {1}  # the batch without new rows that the clock started
    _write_socket(spark, data, [(_at(200), "sales", "a,2.00"), (_at(65), "sales", "b,0.50"), (_at(-40), "sales", "b,3.00")])
    resumed = sorted(map(tuple, sales_streams.stream_sales_change(spark, data, run_dir=run).collect()))
    assert resumed == sorted(map(tuple, sales_streams.stream_sales_change(spark, data).collect()))
    assert len([r for r in resumed if r[0] == 2]) == 9


MESSAGES = "topic string, part_no int, msg_offset bigint, ts timestamp, msg_key string, msg_value binary"


def test_device_outages_follow_late_messages(spark, tmp_dir):
    from loglens.streaming import devices

    data, run = os.path.join(tmp_dir, "data"), os.path.join(tmp_dir, "run")
    path = os.path.join(data, "topic_messages.parquet")

    def send(*rows):  # made-up messages for the test: offset, hour, device
        spark.createDataFrame([("word_lines", 0, o, _at(round(h * 3600)), d, None) for o, h, d in rows], MESSAGES) \
            .coalesce(1).write.mode("append").parquet(path)

    def outages(run_dir=None):
        found = devices.stream_device_outages(spark, data, run_dir=run_dir).collect()
        hour = lambda t: t and (t - T0).total_seconds() / 3600
        return sorted(((r.device, hour(r.silent_from), hour(r.silent_until), r.messages) for r in found), key=str)

    send((1, 0, "a"), (2, 1, "a"), (2, 1, "a"), (3, 5, "a"), (4, 0, "b"), (5, 2, "b"), (6, 5, None))
    assert outages(run) == [("a", 1, 5, 2), ("b", 2, None, 2)]
    told = spark.read.parquet(f"{run}/history").where("status = 'silent'").collect()
    assert [(r.device, r.messages) for r in told] == [("b", 2)]
    send((7, 3, "a"), (8, 9, "b"), (9, 3.5, "b"), (2, 1, "a"))
    expected = [("a", 5, None, 4), ("b", 3.5, 9, 3)]
    assert outages(run) == expected and outages() == expected


def test_device_outages_keep_exact_times_and_odd_devices(spark, tmp_dir):
    from loglens.streaming import devices

    late = dt.datetime(2300, 1, 1, 0, 0, 0, 1)  # made-up messages, some beyond what a float holds to the microsecond
    hours = lambda h: late + dt.timedelta(hours=h)
    rows = [(1, late, "a"), (2, hours(2), "a"), (3, hours(5), "a"), (3, hours(5), "a"), (4, hours(5), "a"), (5, late, ""), (6, late, None),
            (7, hours(9), "b")]
    spark.createDataFrame([("event_bodies", 0, o, t, d, None) for o, t, d in rows], MESSAGES).write.parquet(
        os.path.join(tmp_dir, "topic_messages.parquet"))
    found = {tuple(r) for r in devices.stream_device_outages(spark, tmp_dir).collect()}
    assert found == {("a", hours(2), hours(5), 2), ("a", hours(5), None, 2), ("", late, None, 1)}


def test_redeliveries_within_a_horizon(spark, tmp_dir):
    data, run = os.path.join(tmp_dir, "data"), os.path.join(tmp_dir, "run")
    for offsets in [(1, 2, 2), (2, 3), (1, 4)]:  # made-up messages for the test
        rows = [("word_lines", 0, o, _at(-o * 9000), None, bytearray(b"a")) for o in offsets]
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(os.path.join(data, "topic_messages.parquet"))
        got = words.stream_topic_word_count(spark, data, run_dir=run, horizon="1 hour").collect()
    assert [r.n for r in got] == [1] * 4


def test_history_compaction_keeps_latest(spark, tmp_dir):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from loglens.streaming import sinks

    schema = StructType([StructField("word", StringType()), StructField("n", LongType())])
    root = os.path.join(tmp_dir, "history")
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 3)], [("c", 2)]]):
        sinks.write_batch(spark.createDataFrame(rows, schema), root, batch_id)
    snap = sinks.compact_history(spark, root, schema, ["word"], ["n"], os.path.join(tmp_dir, "snap"))
    assert {(r.word, r.n, r.upto_batch_id) for r in snap.collect()} == {("a", 3, 2), ("b", 1, 2), ("c", 2, 2)}


def test_file_relay_publishes_once_and_archives(spark, tmp_dir):
    from loglens.streaming import files

    inbox = os.path.join(tmp_dir, "inbox")
    os.makedirs(inbox)
    # made-up sales and note files for the test
    with open(os.path.join(inbox, "transaction-00.txt"), "w") as f:
        f.write("a,1\nb,2\na,1\n")
    with open(os.path.join(inbox, "notes-00.txt"), "w") as f:
        f.write("hello world\n")
    run = os.path.join(tmp_dir, "run")
    archive = os.path.join(tmp_dir, "archive")
    got = sorted(r.value for r in files.stream_file_relay(spark, inbox, archive, run_dir=run).collect())
    assert got == ["a,1", "a,1", "b,2"]
    assert os.listdir(inbox) == ["notes-00.txt"]
    with open(os.path.join(inbox, "transaction-01.txt"), "w") as f:
        f.write("c,3\n")
    again = sorted(r.value for r in files.stream_file_relay(spark, inbox, archive, run_dir=run).collect())
    assert again == ["a,1", "a,1", "b,2", "c,3"]
    assert os.listdir(inbox) == ["notes-00.txt"]
    archived = [f for _, _, fs in os.walk(archive) for f in fs if f.startswith("transaction")]
    assert sorted(archived) == ["transaction-00.txt", "transaction-01.txt"]


def test_log_file_stream_counts_each_file_once(spark, tmp_dir):
    from loglens.streaming import files

    inbox = os.path.join(tmp_dir, "inbox")
    os.makedirs(inbox)
    # made-up search log files for the test
    with open(os.path.join(inbox, "a.log"), "w") as f:
        f.write("00:00:01\tu1\t[x]\t1 1\th/a\n00:00:02\tu2\t[x]\t1 1\th/b\n00:00:03\tu3\n")
    run = os.path.join(tmp_dir, "run")
    first = {(r.searchindex, r.word): r.n for r in files.stream_top_words_per_search_index(spark, inbox, run).collect()}
    assert first == {(1, "[x]"): 2}
    with open(os.path.join(inbox, "b.log"), "w") as f:
        f.write("00:00:04\tu4\t[y]\t2 1\th/c\n00:00:05\tu5\t[y\tz]\t2 1\th/d\t\n")
    second = {(r.searchindex, r.word, r.rank): r.n
              for r in files.stream_top_words_per_search_index(spark, inbox, run).collect()}
    assert second == {(1, "[x]", 1): 2, (1, "[y]", 2): 1, (1, "[yz]", 3): 1}
    rejects = spark.read.parquet(os.path.join(run, "rejects")).collect()
    assert [r.reason for r in rejects] == ["too_few_fields"]


def test_redelivery_in_a_later_batch_counts_once(spark, tmp_dir):
    data = os.path.join(tmp_dir, "data")
    run = os.path.join(tmp_dir, "run")
    schema = "topic string, part_no int, msg_offset bigint, ts timestamp, msg_key string, msg_value binary"
    path = os.path.join(data, "topic_messages.parquet")
    # made-up broker messages for the test; offset 7 is delivered again later
    first = [("word_lines", 0, 7, _at(1), None, bytearray(b"a b"))]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(path)
    got = {(r.word, r.n) for r in words.stream_topic_word_count(spark, data, run_dir=run).collect()}
    assert got == {("a", 1), ("b", 1)}
    later = [("word_lines", 0, 7, _at(1), None, bytearray(b"a b")), ("word_lines", 0, 8, _at(2), None, bytearray(b"a"))]
    spark.createDataFrame(later, schema).coalesce(1).write.mode("append").parquet(path)
    got = {(r.word, r.n) for r in words.stream_topic_word_count(spark, data, run_dir=run).collect()}
    assert got == {("a", 2), ("b", 1)}


def test_late_sales_row_in_a_later_batch_counts_in_its_period(spark, tmp_dir):
    from decimal import Decimal

    from loglens.streaming import sales as sales_streams

    data = os.path.join(tmp_dir, "data")
    run = os.path.join(tmp_dir, "run")
    spark.createDataFrame([("a", 1)], "name string, sector_id int").write.parquet(os.path.join(data, "sector_map.parquet"))
    # made-up sales lines for the test; the second batch holds a row stamped ten minutes back
    _write_socket(spark, data, [(_at(5), "sales", "a,1.00"), (_at(700), "sales", "a,2.00")])
    sales_streams.stream_sales_change(spark, data, run_dir=run).collect()
    _write_socket(spark, data, [(_at(100), "sales", "a,4.50"), (_at(710), "sales", "a,1.00")])
    got = {r.period_start: r.cur for r in sales_streams.stream_sales_change(spark, data, run_dir=run).collect()}
    assert got[_at(0)] == Decimal("1.00") and got[_at(90)] == Decimal("4.50") and got[_at(690)] == Decimal("3.00")
    assert len(got) == 24 and sum(got.values()) == Decimal("8.50")


@pytest.mark.parametrize("job", ["stream_socket_word_count", "stream_sliding_word_count", "stream_skip_empty_batches"])
def test_rows_hours_late_give_the_result_of_a_fresh_run(spark, tmp_dir, job):
    data, run = os.path.join(tmp_dir, "data"), os.path.join(tmp_dir, "run")
    # made-up word lines for the test; the second batch holds one stamped two hours back
    _write_socket(spark, data, [(_at(5), "words", "a b"), (_at(7400), "words", "a")])
    getattr(words, job)(spark, data, run_dir=run).collect()
    _write_socket(spark, data, [(_at(100), "words", "a c"), (_at(7405), "words", "b")])
    resumed = sorted(map(tuple, getattr(words, job)(spark, data, run_dir=run).collect()))
    assert resumed == sorted(map(tuple, getattr(words, job)(spark, data).collect()))
    assert any(_at(90) <= r[0] < _at(300) for r in resumed)
