"""Repeated rides, driver shifts and passenger retention: by hand, and against SQL."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from ridelake.operators import usage
from ridelake.operators.cleaning import bronze_from_events, clean_rides
from ridelake.plans import jobs
from ridelake.schemas import EVENT_SCHEMA

from compare import duckdb_rows, rows_of


def _silver(spark, rides):
    """Silver of rides given as (ride, passenger, driver, price, start, end, created)."""
    rows = [(r, p, d, "completed", 1.0, price, s, e, c) for r, p, d, price, s, e, c in rides]
    return clean_rides(bronze_from_events(spark.createDataFrame(rows, EVENT_SCHEMA)))


def _ride(driver="d", start="10:00:00", end="10:10:00", price=1.0, ride="r", passenger="p", created="2025-03-10T09:30:00"):
    return (ride, passenger, driver, price, f"2025-03-10T{start}", f"2025-03-10T{end}", created)


def test_a_repeated_ride_counts_once_where_it_was_created_last(spark):
    silver = _silver(
        spark,
        [
            _ride(price=5.0),
            _ride(price=7.0, created="2025-03-10T10:00:00"),
            _ride(price=9.0, created="2025-03-10T10:00:00"),
            _ride(price=100.0, created=None),
            _ride(ride=None, price=None),
            _ride(ride=None, price=2.0),
        ],
    )
    found = {r["event_hour"]: tuple(r)[1:] for r in usage.repeated_ride_effect(silver).collect()}
    assert found == {
        datetime(2025, 3, 10, 9): (3, 7.0, 2, 2.0),
        datetime(2025, 3, 10, 10): (2, 16.0, 1, 9.0),
        None: (1, 100.0, 0, None),
    }


def test_a_pause_of_exactly_an_hour_does_not_end_a_shift(spark):
    silver = _silver(
        spark,
        [
            _ride(start="09:50:00", end="10:20:00", price=None),
            _ride(start="10:00:00", end="10:10:00", price=None),  # inside the first
            _ride(start="10:00:00", end="10:10:00", price=None),  # repeated
            _ride(start="11:20:00", end="11:30:00", price=3.0),
            _ride(start="12:30:01", end="12:31:01", price=None),
            _ride(driver=None),
        ],
    )
    found = sorted(tuple(r) for r in usage.driver_shifts(silver).collect())
    day = lambda *time: datetime(2025, 3, 10, *time)
    assert found == [
        ("d", day(9, 50), day(11, 30), 4, 40.0, 3.0),
        ("d", day(12, 30, 1), day(12, 31, 1), 1, 1.0, None),
    ]


def test_retention_counts_each_passenger_once_a_week(spark):
    silver = _silver(
        spark,
        [
            _ride(passenger="a", created="2025-03-10T00:00:00"),
            _ride(passenger="a", created="2025-03-16T23:59:59"),
            _ride(passenger="a", created="2025-03-24T00:00:00"),
            _ride(passenger="b", created="2025-03-12T00:00:00"),
            _ride(passenger="c", created="2025-03-17T00:00:00"),
            _ride(passenger=None),
            _ride(passenger="d", created=None),
        ],
    )
    found = sorted(tuple(r) for r in usage.passenger_retention(silver).collect())
    first, second = date(2025, 3, 10), date(2025, 3, 17)
    assert found == [(first, 0, 2, 2, 1.0), (first, 2, 1, 2, 0.5), (second, 0, 1, 1, 1.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.repeated_ride_effect_job, usage.REPEATED_RIDE_EFFECT_SQL),
        (jobs.driver_shifts_job, usage.DRIVER_SHIFTS_SQL),
        (jobs.passenger_retention_job, usage.PASSENGER_RETENTION_SQL),
    ],
)
def test_results_equal_their_statements(spark, data_root, folder, job, sql):
    found = job(spark, f"{data_root}/{folder}")
    columns, expected = duckdb_rows(f"{data_root}/{folder}", sql)
    assert found.columns == columns
    assert rows_of(found.collect()) == rows_of(expected)
