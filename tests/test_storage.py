"""Table sinks and the scheduled refresh: idempotence, stale rows, failures, one writer."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ridelake.operators.cleaning import bronze_from_events
from ridelake.plans.refresh import land_events, refresh_tables, table_path
from ridelake.schemas import EVENT_SCHEMA, SILVER_SCHEMA
from ridelake.sources import tables
from ridelake.sources.tables import exclusive_writer, overwrite_table, read_table


@pytest.fixture(scope="module")
def events(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/ride_events.parquet")


def _counts(tables):
    return {name: df.count() for name, df in tables.items()}


def test_rerun_changes_nothing_and_smaller_input_leaves_no_stale_rows(spark, events, scratch):
    land_events(events, scratch)
    first = _counts(refresh_tables(spark, scratch))
    assert _counts(refresh_tables(spark, scratch)) == first
    land_events(events.limit(100), scratch)
    smaller = _counts(refresh_tables(spark, scratch))
    assert smaller["silver"] < first["silver"]
    silver = read_table(spark, table_path(scratch, "silver"))
    assert silver.count() == smaller["silver"]


def test_empty_input_gives_empty_tables_with_their_schemas(spark, scratch):
    land_events(spark.createDataFrame([], EVENT_SCHEMA), scratch)
    tables = refresh_tables(spark, scratch)
    assert all(df.count() == 0 for df in tables.values())
    assert tables["silver"].schema.fieldNames() == SILVER_SCHEMA.fieldNames()
    assert tables["hourly_revenue"].columns[0] == "event_hour"


def test_a_failed_overwrite_leaves_the_previous_table(spark, events, scratch):
    path = f"{scratch}/bronze"
    overwrite_table(bronze_from_events(events), path)
    before = spark.read.parquet(path).count()
    with pytest.raises(PySparkException):
        overwrite_table(bronze_from_events(events, strict=True), path)
    assert spark.read.parquet(path).count() == before


@pytest.mark.parametrize("step", [0, 1])
def test_an_interrupted_swap_keeps_a_complete_table(spark, scratch, monkeypatch, step):
    path = f"{scratch}/numbers"
    overwrite_table(spark.range(10), path)
    rename, calls = tables._rename, []

    def failing(*arguments):
        calls.append(arguments)
        if len(calls) > step:
            raise OSError("made up for the test")
        rename(*arguments)

    # Every later rename fails as well, as if the process had died.
    monkeypatch.setattr(tables, "_rename", failing)
    with pytest.raises(OSError):
        overwrite_table(spark.range(20), path)
    monkeypatch.undo()
    assert read_table(spark, path).count() == 10
    overwrite_table(spark.range(20), path)
    assert read_table(spark, path).count() == 20


def test_refreshes_do_not_overlap(spark, events, scratch):
    land_events(events, scratch)
    with exclusive_writer(spark, scratch):
        with pytest.raises(RuntimeError, match=f"another writer holds .*{spark.sparkContext.applicationId}"):
            refresh_tables(spark, scratch)
    refresh_tables(spark, scratch)


def test_silver_keeps_repeats_and_gold_reads_one_snapshot(spark, events, scratch):
    doubled = events.unionByName(events)
    land_events(doubled, scratch)
    tables = refresh_tables(spark, scratch)
    silver_rows = tables["silver"].count()
    for name in ("hourly_revenue", "driver_stats", "ride_status_daily"):
        assert tables[name].agg(F.sum("total_rides")).first()[0] == silver_rows


def test_a_late_event_changes_its_old_hour_after_the_next_refresh(spark, events, scratch):
    land_events(events, scratch)
    before = {r.event_hour: r.total_rides for r in refresh_tables(spark, scratch)["hourly_revenue"].collect()}
    old_hour = sorted(h for h in before if h is not None)[0]
    # Made up for the test: one ride created in the oldest hour, landed late.
    late = spark.createDataFrame(
        [("late-1", "p", "d", "completed", 1.0, 9.0, old_hour.strftime("%Y-%m-%dT%H:05:00"),
          old_hour.strftime("%Y-%m-%dT%H:15:00"), old_hour.strftime("%Y-%m-%dT%H:20:00"))],
        EVENT_SCHEMA,
    )
    land_events(events.unionByName(late), scratch)
    after = {r.event_hour: r.total_rides for r in refresh_tables(spark, scratch)["hourly_revenue"].collect()}
    assert after[old_hour] == before[old_hour] + 1
    assert {h: n for h, n in after.items() if h != old_hour} == {h: n for h, n in before.items() if h != old_hour}


def test_a_partitioned_overwrite_leaves_no_stale_partitions(spark, events, scratch):
    from ridelake.functions.times import ride_date

    path = f"{scratch}/by_day"
    bronze = bronze_from_events(events).withColumn("day", ride_date("created_at_ts"))
    overwrite_table(bronze, path, partition_by=("day",))
    assert spark.read.parquet(path).count() == bronze.count()
    one_day = bronze.where(F.col("day") == F.lit("2025-03-10").cast("date"))
    overwrite_table(one_day, path, partition_by=("day",))
    stored = spark.read.parquet(path)
    assert stored.count() == one_day.count()
    assert [r.day.isoformat() for r in stored.select("day").distinct().collect()] == ["2025-03-10"]
