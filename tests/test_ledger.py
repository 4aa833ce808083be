"""The ledger and its sink: failed tasks, failed writes and repeated posts."""

import os

import pytest

from loglens.plans import ledger
from loglens.sources import committed
from tests.oracle import assert_same, duck


def test_posting_again_changes_nothing(spark, sf0001, tmp_dir):
    con, sql = duck(sf0001), ledger.REFERENCE_SQL["transaction_ledger"]
    for _ in range(2):
        assert_same(ledger.transaction_ledger(spark, sf0001, tmp_dir), con, sql)


def test_a_task_that_fails_after_writing_leaves_no_row_twice(tmp_dir):
    """Tasks and the driver act on copies of the writer, as on a cluster."""
    import pyarrow as pa

    for part in ("data", "commits", "drafts"):
        os.makedirs(f"{tmp_dir}/{part}")
    rows = [pa.RecordBatch.from_pydict({"v": [1, 2, 3]})]
    writer = lambda name: committed.CommittedWriter(tmp_dir, name)
    writer("a").write(iter(rows))  # its message is lost with the executor
    again = writer("a").write(iter(rows))

    def broken():
        yield rows[0]
        raise OSError("made up for the test")

    with pytest.raises(OSError):
        writer("a").write(broken())
    writer("a").commit([again, writer("a").write(iter([])), None])
    writer("a").commit([writer("a").write(iter(rows))])  # the same write, sent again
    writer("b").abort([writer("b").write(iter(rows)), None])
    assert len(os.listdir(f"{tmp_dir}/commits")) == 1 and len(os.listdir(f"{tmp_dir}/data")) == 3
    import json
    assert json.load(open(f"{tmp_dir}/commits/a.json")) == {"files": [again.file]}


def test_only_committed_rows_are_read(spark, tmp_dir):
    path = f"file:{tmp_dir}/sink"
    assert committed.read_committed(spark, path, "v long").count() == 0
    committed.append_committed(spark.range(10).toDF("v").repartition(3), path, "one")
    committed.append_committed(spark.range(10).toDF("v"), path, "one")
    committed.append_committed(spark.range(10, 15).toDF("v"), path, "two")
    failing = spark.range(20).selectExpr("if(id = 19, raise_error('made up for the test'), id) AS v")
    with pytest.raises(Exception, match="made up"):
        committed.append_committed(failing.selectExpr("cast(v AS long) AS v"), path, "three")
    assert sorted(r.v for r in committed.read_committed(spark, path, "v long").collect()) == list(range(15))
