"""Erasing a passenger leaves the tables as if they had been built without them."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows, rows_of
from ridelake.plans import erasure
from ridelake.plans.erasure import ERASE_PASSENGER_SQL, busiest_passenger, erase_passenger
from ridelake.plans.refresh import land_events, refresh_tables, stored_tables


@pytest.fixture(scope="module")
def events(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/ride_events.parquet")


def _contents(spark, root):
    return {name: rows_of(df.collect()) for name, df in stored_tables(spark, root, with_bronze=True).items()}


def _files(root):
    return {f: open(f, "rb").read() for f in glob.glob(f"{root}/**/*.parquet", recursive=True)}


def test_tables_equal_those_built_without_the_passenger(spark, events, small_dir, tmp_path, monkeypatch):
    root, other = str(tmp_path / "erased"), str(tmp_path / "built")
    passenger = busiest_passenger(events)
    land_events(events, root)
    refresh_tables(spark, root)

    # The job dies once, after the gold tables and before silver.
    overwrite = erasure.overwrite_table

    def dies_at_silver(rows, path, format):
        if "silver" in path:
            raise OSError("made up for the test")
        overwrite(rows, path, format)

    monkeypatch.setattr(erasure, "overwrite_table", dies_at_silver)
    with pytest.raises(OSError):
        erase_passenger(spark, root, passenger)
    monkeypatch.undo()
    erase_passenger(spark, root, f"  {passenger.upper()} ")

    plain = F.lower(F.trim("passenger_id"))
    land_events(events.where(plain.isNull() | (plain != passenger)), other)
    refresh_tables(spark, other)
    assert _contents(spark, root) == _contents(spark, other)

    before = _files(root)
    again = erase_passenger(spark, root, passenger)
    assert _files(root) == before
    assert all(r.rows_touched == 0 and r.rows_before == r.rows_after for r in again.collect())
    # Ids are stored as plain bytes, in either case.
    assert not any(spelling.encode() in data for data in before.values() for spelling in (passenger, passenger.upper()))


def test_the_report_matches_its_statement(spark, events, small_dir, scratch):
    land_events(events, scratch)
    refresh_tables(spark, scratch)
    report = erase_passenger(spark, scratch, busiest_passenger(events))
    assert rows_of(report.collect()) == rows_of(duckdb_rows(small_dir, ERASE_PASSENGER_SQL)[1])
