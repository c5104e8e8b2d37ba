"""Streaming ingest, streamed gold tables and incremental upserts against batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridelake.operators.cleaning import bronze_from_events, clean_rides
from ridelake.operators.current import CURRENT_RIDES, current_rides
from ridelake.operators.gold import (
    DRIVER_STATS,
    GOLD_TABLES,
    HOURLY_REVENUE_BY_STATUS,
    PASSENGER_STATS,
    gold,
)
from ridelake.plans.upsert import build_incremental, gold_path, merge_increment, merge_rows, read_gold
from ridelake.sources.topic import read_messages
from ridelake.streaming.gold_stream import keep_gold_current, stream_gold
from ridelake.streaming.ingest import (
    append_stream,
    bronze_from_records,
    clean_rides_stream,
    ingest_bronze,
    ingest_bronze_files,
    run_until_caught_up,
)

import edge_cases
from compare import rows_of
from ridelake.schemas import BRONZE_SCHEMA, EVENT_SCHEMA

CAUGHT_UP = {"availableNow": True}
INCREMENTAL = GOLD_TABLES + (PASSENGER_STATS, HOURLY_REVENUE_BY_STATUS)


@pytest.fixture(scope="module")
def odd_records(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/ride_messages.parquet").cache()


def _land(records, folder, files=4, per_file=None):
    writer = records.repartition(files).write.mode("append")
    if per_file:
        writer = writer.option("maxRecordsPerFile", per_file)
    writer.parquet(folder)


def _halves(records):
    """All records in two landings, split on the sign of a hash of the payload."""
    first = F.xxhash64("partition", "offset") < 0
    return records.where(first), records.where(~first)


def test_landed_lines_stream_into_bronze_across_restarts(spark, scratch):
    landing, bronze, checkpoint = (os.path.join(scratch, d) for d in ("landing", "bronze", "ckpt"))
    os.makedirs(landing)

    def write(name, lines):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))

    def run():
        run_until_caught_up(ingest_bronze_files(spark, landing, bronze, checkpoint, trigger=CAUGHT_UP))
        return spark.read.parquet(bronze)

    write("a.jsonl", edge_cases.MESSAGES[:6])
    assert run().count() == 6
    assert run().count() == 6
    # Made up for the test: a byte-order mark leads the first line of this file.
    write("b.jsonl", ["﻿" + edge_cases.MESSAGES[6]] + edge_cases.MESSAGES[7:] + [""])
    rows = run().collect()
    assert len(rows) == 14
    assert sum(all(v is None for v in r) for r in rows) == 3
    assert sorted(r.ride_id for r in rows if r.ride_id) == sorted(
        ["e01", "e01", "e02", "e03", "e04", "e05", "e07", "e08", "e09", "e10", "e11"]
    )


def test_topic_ingest_equals_a_batch_parse_across_restarts(spark, scratch, odd_records):
    landing, bronze, checkpoint = (os.path.join(scratch, d) for d in ("landing", "bronze", "ckpt"))
    first, rest = _halves(odd_records)
    for part in (first, rest):
        _land(part, landing)
        messages = read_messages(spark, format="parquet", path=landing, max_files_per_batch=2)
        query = run_until_caught_up(ingest_bronze(messages, bronze, checkpoint, trigger=CAUGHT_UP))
    assert len(query.recentProgress) >= 2
    streamed = spark.read.parquet(bronze).collect()
    assert rows_of(streamed) == rows_of(bronze_from_records(odd_records).collect())


def test_a_fresh_checkpoint_over_an_existing_sink_is_refused(spark, scratch, odd_records):
    landing, bronze = os.path.join(scratch, "landing"), os.path.join(scratch, "bronze")
    _land(odd_records, landing)
    messages = read_messages(spark, format="parquet", path=landing)
    run_until_caught_up(ingest_bronze(messages, bronze, os.path.join(scratch, "one"), trigger=CAUGHT_UP))
    with pytest.raises(RuntimeError, match="another checkpoint"):
        append_stream(bronze_from_records(messages), bronze, os.path.join(scratch, "two"))


def test_micro_batches_respect_the_cap(spark, scratch, odd_records):
    landing, bronze = os.path.join(scratch, "landing"), os.path.join(scratch, "bronze")
    _land(odd_records, landing, files=4, per_file=100)
    messages = read_messages(spark, format="parquet", path=landing, max_files_per_batch=3)
    query = run_until_caught_up(
        ingest_bronze(messages, bronze, os.path.join(scratch, "ckpt"), trigger=CAUGHT_UP)
    )
    sizes = [p["numInputRows"] for p in query.recentProgress]
    assert max(sizes) <= 300 and sum(sizes) == odd_records.count()


@pytest.mark.parametrize("table", INCREMENTAL, ids=[t.name for t in INCREMENTAL])
def test_streamed_gold_equals_batch_gold(spark, scratch, odd_records, table):
    landing = os.path.join(scratch, "landing")
    path, checkpoint = os.path.join(scratch, "gold"), os.path.join(scratch, "ckpt")
    for part in _halves(odd_records):
        _land(part, landing)
        messages = read_messages(spark, format="parquet", path=landing, max_files_per_batch=3)
        run_until_caught_up(stream_gold(messages, table, path, checkpoint, trigger=CAUGHT_UP))
    expected = gold(clean_rides(bronze_from_records(odd_records)), table)
    assert rows_of(read_gold(spark, path, table).collect()) == rows_of(expected.collect())


@pytest.mark.parametrize("table", INCREMENTAL, ids=[t.name for t in INCREMENTAL])
def test_upserted_gold_equals_batch_gold(spark, scratch, odd_records, table):
    silver = clean_rides(bronze_from_records(odd_records))
    day = F.dayofmonth("timestamp")
    build_incremental(clean_rides(bronze_from_records(odd_records.where(day < 12))), scratch, table, 0, shards=8)
    middle = clean_rides(bronze_from_records(odd_records.where((day >= 12) & (day < 20))))
    merge_increment(middle, scratch, table, 1, shards=8)
    # Merging the same increment again changes nothing.
    merge_increment(middle, scratch, table, 1, shards=8)
    merge_increment(clean_rides(bronze_from_records(odd_records.where(day >= 20))), scratch, table, 2, shards=8)
    with pytest.raises(ValueError, match="comes too late"):
        merge_increment(middle, scratch, table, 1, shards=8)
    got = read_gold(spark, gold_path(scratch, table), table).collect()
    assert rows_of(got) == rows_of(gold(silver, table).collect())


def test_a_merge_interrupted_after_the_state_write_can_be_rerun(spark, scratch, odd_records):
    from ridelake.operators.gold import HOURLY_REVENUE
    from ridelake.plans import upsert

    table = HOURLY_REVENUE
    day = F.dayofmonth("timestamp")
    build_incremental(clean_rides(bronze_from_records(odd_records.where(day < 15))), scratch, table, 0, shards=8)
    late = clean_rides(bronze_from_records(odd_records.where(day >= 15)))
    real_upsert = upsert.upsert_groups
    calls = []

    def fail_on_gold(rows, path, *args, **kwargs):
        if "/gold/" in path:
            raise RuntimeError("made up for the test: the job dies before the gold write")
        calls.append(path)
        return real_upsert(rows, path, *args, **kwargs)

    upsert.upsert_groups = fail_on_gold
    try:
        with pytest.raises(RuntimeError, match="dies before the gold write"):
            merge_increment(late, scratch, table, 1, shards=8)
    finally:
        upsert.upsert_groups = real_upsert
    assert calls, "the state table was written before the failure"
    merge_increment(late, scratch, table, 1, shards=8)
    got = read_gold(spark, gold_path(scratch, table), table).collect()
    assert rows_of(got) == rows_of(gold(clean_rides(bronze_from_records(odd_records)), table).collect())


def test_a_merge_that_fails_while_shards_change_loses_no_group(spark, scratch, odd_records, monkeypatch):
    from ridelake.plans import upsert

    day = F.dayofmonth("timestamp")
    early = clean_rides(bronze_from_records(odd_records.where(day < 15)))
    build_incremental(early, scratch, DRIVER_STATS, 0, shards=8)

    def fail(*_):
        raise OSError("made up for the test: the job dies with all shards written")

    late = clean_rides(bronze_from_records(odd_records.where(day >= 15)))
    monkeypatch.setattr(upsert, "replace_text", fail)
    with pytest.raises(OSError):
        merge_increment(late, scratch, DRIVER_STATS, 1)
    monkeypatch.undo()
    stored = lambda: rows_of(read_gold(spark, gold_path(scratch, DRIVER_STATS), DRIVER_STATS).collect())
    assert stored() == rows_of(gold(early, DRIVER_STATS).collect())
    merge_increment(late, scratch, DRIVER_STATS, 1)
    assert stored() == rows_of(gold(clean_rides(bronze_from_records(odd_records)), DRIVER_STATS).collect())


def test_refresh_after_part_of_the_stream_and_after_all_of_it(spark, scratch):
    from ridelake.plans.refresh import refresh_tables, table_path

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    bronze, checkpoint = table_path(scratch, "bronze"), os.path.join(scratch, "ckpt")
    for name, lines in (("a.jsonl", edge_cases.MESSAGES[:6]), ("b.jsonl", edge_cases.MESSAGES[6:])):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))
        run_until_caught_up(ingest_bronze_files(spark, landing, bronze, checkpoint, trigger=CAUGHT_UP))
        tables = refresh_tables(spark, scratch)
    hourly = tables["hourly_revenue"].orderBy(F.col("event_hour").asc_nulls_first()).collect()
    assert [(r.event_hour, r.total_rides) for r in hourly] == [
        (row[0], row[1]) for row in edge_cases.HOURLY_REVENUE
    ]
    assert tables["silver"].count() == 8


def test_silver_kept_current_from_the_bronze_stream(spark, scratch, odd_records):
    landing = os.path.join(scratch, "landing")
    bronze, silver = os.path.join(scratch, "bronze"), os.path.join(scratch, "silver")
    for part in _halves(odd_records):
        _land(part, landing)
        messages = read_messages(spark, format="parquet", path=landing)
        run_until_caught_up(ingest_bronze(messages, bronze, os.path.join(scratch, "ck-b"), trigger=CAUGHT_UP))
        run_until_caught_up(
            clean_rides_stream(spark, bronze, silver, os.path.join(scratch, "ck-s"), trigger=CAUGHT_UP)
        )
    expected = clean_rides(bronze_from_records(odd_records))
    assert rows_of(spark.read.parquet(silver).collect()) == rows_of(expected.collect())

    from ridelake.operators.gold import DRIVER_STATS
    from ridelake.schemas import SILVER_SCHEMA

    gold_path_ = os.path.join(scratch, "gold")
    silver_stream = spark.readStream.schema(SILVER_SCHEMA).parquet(silver)
    run_until_caught_up(
        keep_gold_current(silver_stream, DRIVER_STATS, gold_path_, os.path.join(scratch, "ck-g"), trigger=CAUGHT_UP)
    )
    assert rows_of(read_gold(spark, gold_path_, DRIVER_STATS).collect()) == rows_of(
        gold(expected, DRIVER_STATS).collect()
    )


def test_a_strict_ingest_stops_at_an_unreadable_time(spark, scratch):
    from pyspark.errors import PySparkException

    # Made up for the test: one record with an unreadable creation time.
    bad = edge_cases.MESSAGES[0].replace('"created_at":"2025-01-01T10:30:00"', '"created_at":"n/a"')
    records = edge_cases.message_records(spark, [edge_cases.MESSAGES[2], bad])
    landing, bronze = os.path.join(scratch, "landing"), os.path.join(scratch, "bronze")
    _land(records, landing, files=1)
    messages = read_messages(spark, format="parquet", path=landing)
    with pytest.raises(PySparkException):
        run_until_caught_up(
            ingest_bronze(messages, bronze, os.path.join(scratch, "ckpt"), trigger=CAUGHT_UP, strict=True)
        )


def test_a_partitioned_silver_stream_prunes_by_day(spark, scratch, odd_records):
    from ridelake.functions.times import ride_date

    landing = os.path.join(scratch, "landing")
    bronze, silver = os.path.join(scratch, "bronze"), os.path.join(scratch, "silver")
    _land(odd_records, landing)
    messages = read_messages(spark, format="parquet", path=landing)
    run_until_caught_up(ingest_bronze(messages, bronze, os.path.join(scratch, "ck-b"), trigger=CAUGHT_UP))
    bronze_stream = spark.readStream.schema(BRONZE_SCHEMA).parquet(bronze).withColumn(
        "day", ride_date("created_at_ts")
    )
    run_until_caught_up(
        append_stream(clean_rides(bronze_stream), silver, os.path.join(scratch, "ck-s"),
                      trigger=CAUGHT_UP, partition_by=("day",))
    )
    stored = spark.read.parquet(silver)
    one_day = stored.where(F.col("day") == F.lit("2025-03-10").cast("date"))
    assert "PartitionFilters: [isnotnull(day" in one_day._jdf.queryExecution().executedPlan().toString()
    expected = clean_rides(bronze_from_records(odd_records)).withColumn("day", ride_date("created_at_ts"))
    assert stored.count() == expected.count()
    assert one_day.count() == expected.where(F.col("day") == F.lit("2025-03-10").cast("date")).count()


def test_restarts_count_six_six_then_thirteen(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    bronze, checkpoint = os.path.join(scratch, "bronze"), os.path.join(scratch, "ckpt")
    counts = []
    for name, lines in (("a.jsonl", edge_cases.MESSAGES[:6]), (None, None), ("b.jsonl", edge_cases.MESSAGES[6:])):
        if name:
            with open(os.path.join(landing, name), "w", encoding="utf-8") as f:
                f.write("".join(line + "\n" for line in lines))
        run_until_caught_up(ingest_bronze_files(spark, landing, bronze, checkpoint, trigger=CAUGHT_UP))
        counts.append(spark.read.parquet(bronze).count())
    assert counts == [6, 6, 13]
    batch = bronze_from_records(edge_cases.message_records(spark))
    assert rows_of(spark.read.parquet(bronze).collect()) == rows_of(batch.collect())


def test_landed_files_are_taken_however_old_they_are(spark, scratch):
    landing, bronze, checkpoint = (os.path.join(scratch, d) for d in ("landing", "bronze", "ckpt"))
    os.makedirs(landing)
    for age_days, name in enumerate(("new", "old", "older")):
        path = os.path.join(landing, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write('{"ride_id": "%s"}\n' % name)
        then = 1_741_000_000 - 20 * 86_400 * age_days
        os.utime(path, (then, then))
        run_until_caught_up(ingest_bronze_files(spark, landing, bronze, checkpoint, trigger=CAUGHT_UP))
    assert sorted(r.ride_id for r in spark.read.parquet(bronze).collect()) == ["new", "old", "older"]


def test_an_incremental_table_can_start_without_rows(spark, scratch, odd_records):
    silver = clean_rides(bronze_from_records(odd_records)).cache()
    build_incremental(silver.limit(0), scratch, DRIVER_STATS)
    path = gold_path(scratch, DRIVER_STATS)
    assert read_gold(spark, path, DRIVER_STATS).count() == 0
    merge_increment(silver, scratch, DRIVER_STATS, increment=1)
    assert rows_of(read_gold(spark, path, DRIVER_STATS).collect()) == rows_of(gold(silver, DRIVER_STATS).collect())


def test_rides_are_merged_without_keeping_them_as_state(spark, scratch):
    path, checkpoint, landing = (os.path.join(scratch, name) for name in ("rides", "ck-rides", "events"))
    row = lambda ride, price, created: (ride, "p", "d", "completed", 1.0, price, None, None, created)
    # Made up for the test: a correction, then an older version that comes late, and rides without an id.
    parts = [
        [row("a", 1.0, "2025-03-01T10:00:00"), row("b", 5.0, None), row(None, 7.0, None)],
        [row("a", 2.0, "2025-03-02T10:00:00"), row(None, 7.0, None)],
        [row("a", 3.0, "2025-02-01T10:00:00"), row("c", 4.0, None)],
    ]
    run = lambda place: run_until_caught_up(
        keep_gold_current(
            bronze_from_events(spark.readStream.schema(EVENT_SCHEMA).parquet(landing)), CURRENT_RIDES, path, place, trigger=CAUGHT_UP
        )
    )
    for part in parts:
        spark.createDataFrame(part, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        run(checkpoint)
    rides = lambda: sorted((r.ride_id or "", r.price, r.versions) for r in current_rides(read_gold(spark, path, CURRENT_RIDES)).collect())
    expected = [("", 7.0, 1), ("", 7.0, 1), ("a", 2.0, 3), ("b", 5.0, 1), ("c", 4.0, 1)]
    assert rides() == expected
    assert not os.path.exists(os.path.join(checkpoint, "state"))
    # A batch that is repeated after a failure counts once.
    merge_rows(bronze_from_events(spark.createDataFrame(parts[2], EVENT_SCHEMA)), 2, path, CURRENT_RIDES)
    assert rides() == expected
    with pytest.raises(RuntimeError, match="another checkpoint"):
        run(os.path.join(scratch, "ck-other"))
