"""Validation, fleet load, fares, forecasts and current rides against independent statements."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from ridelake.operators.cleaning import bronze_from_events, clean_rides
from ridelake.operators.current import CURRENT_RIDES_SQL
from ridelake.operators.gold import gold
from ridelake.operators.validation import VALIDATE_RIDES_SQL, accepted, rejected, ride_problems
from ridelake.plans.refresh import land_events, refresh_tables, stored_tables
from ridelake.plans.retention import expire_rides

START = datetime(2025, 3, 3, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def odd_events(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/ride_events.parquet")


def test_rides_without_time_problems_are_silver(odd_events):
    validated = ride_problems(odd_events)
    assert accepted(validated).count() + rejected(validated).count() == odd_events.count()
    timed = validated.where("NOT problems RLIKE 'start_time|end_time|duration'")
    assert timed.count() == clean_rides(bronze_from_events(odd_events)).count()


def _ride(driver, start, minutes, created=None):
    """Made up for the test: a ride of ``driver`` that starts so many minutes after START."""
    at = lambda m: (START + timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%S")
    return ("r", "p", driver, "completed", 1.0, 9.0, at(start), at(start + minutes), at(start if created is None else created))


def test_expired_rides_leave_the_detailed_tables(spark, odd_events, scratch):
    land_events(odd_events, scratch)
    refresh_tables(spark, scratch)
    contents = lambda: {name: rows_of(df.collect()) for name, df in stored_tables(spark, scratch, with_bronze=True).items()}
    before, cut = contents(), START + timedelta(weeks=2)
    removed = expire_rides(spark, scratch, cut)
    after = contents()
    left = bronze_from_events(odd_events).where(F.col("created_at_ts").isNull() | (F.col("created_at_ts") >= F.lit(cut)))
    assert after["bronze"] == rows_of(left.collect()) and after["silver"] == rows_of(clean_rides(left).collect())
    assert removed["bronze"] == len(before["bronze"]) - len(after["bronze"]) > 0
    assert all(after[name] == before[name] for name in before if name not in removed)
    assert expire_rides(spark, scratch, cut) == {"silver": 0, "bronze": 0} and contents() == after
