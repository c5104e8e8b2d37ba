"""Tables that a stream appends to: merged or overwritten while the stream goes on later."""

from __future__ import annotations

import os

import pytest

from compare import rows_of
from ridelake.sources import sink_log, tables
from ridelake.sources.sink_log import compact_table
from ridelake.sources.tables import overwrite_table, read_table
from ridelake.streaming.ingest import append_stream, run_until_caught_up


class Feed:
    """Numbers that are landed and streamed into a table, two files to a micro-batch."""

    def __init__(self, spark, scratch):
        self.spark, self.path, self.scratch, self.next = spark, os.path.join(scratch, "table"), scratch, 0

    def add(self, files):
        landing = os.path.join(self.scratch, "landing")
        for _ in range(files):
            self.spark.range(self.next, self.next + 10, 1, 1).write.mode("append").parquet(landing)
            self.next += 10
        stream = self.spark.readStream.schema("id long").option("maxFilesPerTrigger", 2).parquet(landing)
        run_until_caught_up(append_stream(stream, self.path, os.path.join(self.scratch, "ckpt"), trigger={"availableNow": True}))

    def ids(self):
        return sorted(r.id for r in read_table(self.spark, self.path).collect())

    def files(self):
        return len(read_table(self.spark, self.path).inputFiles())


@pytest.fixture(params=["", "file:"])
def feed(spark, scratch, request):
    return Feed(spark, request.param + scratch)


def test_compacted_tables_keep_their_rows_and_their_stream(feed, spark):
    feed.add(24)  # twelve micro-batches, so that the log has rolled up ten of them
    before = feed.files()
    done = compact_table(spark, feed.path)
    assert (done.files_before, done.files_after) == (before, feed.files()) and done.files_after <= 3
    assert len(done.superseded) == before
    assert feed.ids() == list(range(240))
    again = compact_table(spark, feed.path)
    assert again.superseded == [] and again.files_after == done.files_after
    feed.add(20)  # the log rolls up once more
    assert feed.ids() == list(range(440))


def test_large_files_are_left_alone(feed, spark):
    feed.add(4)
    assert compact_table(spark, feed.path, target_bytes=100).superseded == []


@pytest.mark.parametrize("step", ["_merged", "_replace_list"])
def test_a_failed_compaction_leaves_every_row_once(feed, spark, monkeypatch, step):
    feed.add(4)

    def fail(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(sink_log, step, fail)
    with pytest.raises(OSError):
        compact_table(spark, feed.path)
    monkeypatch.undo()
    assert feed.ids() == list(range(40))
    compact_table(spark, feed.path)
    feed.add(1)
    assert feed.ids() == list(range(50))


def test_a_stream_goes_on_after_its_table_was_overwritten(feed, spark):
    feed.add(4)
    overwrite_table(read_table(spark, feed.path).where("id % 2 = 0"), feed.path)
    assert feed.ids() == list(range(0, 40, 2))
    feed.add(2)
    assert feed.ids() == [*range(0, 40, 2), *range(40, 60)]


def test_readers_of_a_running_swap_disturb_nothing(feed, spark, monkeypatch):
    feed.add(4)
    rename, seen = tables._rename, []

    def read_between(*arguments):
        if seen or not arguments[1].endswith("/table"):
            rename(*arguments)
            return
        seen.append(feed.ids())
        rename(*arguments)

    monkeypatch.setattr(tables, "_rename", read_between)
    overwrite_table(spark.range(7), feed.path)
    assert seen == [list(range(40))]
    assert feed.ids() == list(range(7))
    assert rows_of(spark.read.parquet(feed.path).collect()) == rows_of(spark.range(7).collect())
