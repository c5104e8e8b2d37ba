"""Reading time strings, durations, hours and days."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ridelake.functions.times import (
    delay_seconds,
    duration_minutes,
    event_hour,
    parse_time,
    ride_date,
)

READABLE = [
    ("2025-03-10T08:15:02-05:00", datetime(2025, 3, 10, 13, 15, 2)),
    ("2025-03-10T08:15:02+01:00", datetime(2025, 3, 10, 7, 15, 2)),
    ("2025-03-10T08:15:02Z", datetime(2025, 3, 10, 8, 15, 2)),
    ("2025-03-10T08:15:02.123456", datetime(2025, 3, 10, 8, 15, 2, 123456)),
    ("2025-03-10 08:15:02.123", datetime(2025, 3, 10, 8, 15, 2, 123000)),
    ("2025-03-10T08:15:02", datetime(2025, 3, 10, 8, 15, 2)),
    ("2025-03-10", datetime(2025, 3, 10)),
    (" 2025-03-10T08:15:02 ", datetime(2025, 3, 10, 8, 15, 2)),
]

UNREADABLE = [
    "n/a",
    "31/03/2025 10:15",
    "",
    "  ",
    "0",
    "yesterday",
    "null",
    "2025-13-01T00:00:00",
    "2025-02-30",
    "2025",
    "2025-03",
    "2025-3-9",
    "10:15:00",
    "T10:15:00",
    "2025-03-10T08:15:02 UTC",
]


def _read(spark, values, **kwargs):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r.t for r in df.select(parse_time("s", **kwargs).alias("t")).collect()]


def test_iso_times_are_read_in_utc(spark):
    values, expected = zip(*READABLE)
    assert _read(spark, list(values)) == list(expected)


def test_unreadable_times_are_null(spark):
    assert _read(spark, UNREADABLE + [None]) == [None] * (len(UNREADABLE) + 1)


def test_reading_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-10T08:15:02",)], "s string")
        micros = df.select(F.unix_micros(parse_time("s")).alias("m")).first().m
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(datetime(2025, 3, 10, 8, 15, 2, tzinfo=timezone.utc).timestamp()) * 1_000_000


@pytest.mark.parametrize("bad", ["garbage", "", "2025-13-01T00:00:00"])
def test_strict_reading_fails_on_unreadable_text(spark, bad):
    df = spark.createDataFrame([("2025-03-10T08:15:02",), (bad,)], "s string")
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        df.select(parse_time("s", strict=True)).collect()


def test_strict_reading_keeps_null_and_valid_text(spark):
    assert _read(spark, ["2025-03-10", None], strict=True) == [datetime(2025, 3, 10), None]


def test_duration_drops_fractions_before_subtracting(spark):
    pairs = [
        ("2025-01-01T10:00:00.100000", "2025-01-01T10:00:00.900000", 0.0),
        ("2025-01-01T10:00:00.900000", "2025-01-01T10:00:01.100000", 1 / 60),
        ("2025-01-01T10:00:00", "2025-01-01T10:20:00", 20.0),
        ("2025-01-01T10:10:00", "2025-01-01T10:00:00", -10.0),
        ("2025-01-01T10:00:00", None, None),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
    got = [
        r.d
        for r in df.select(duration_minutes(parse_time("a"), parse_time("b")).alias("d")).collect()
    ]
    assert got == [d for _, _, d in pairs]


def test_duration_is_elapsed_time_across_daylight_saving(spark):
    df = spark.createDataFrame([("2025-03-09T01:50:00", "2025-03-09T03:10:00")], "a string, b string")
    zone = "America/New_York"
    minutes = df.select(
        duration_minutes(parse_time("a", time_zone=zone), parse_time("b", time_zone=zone)).alias("d")
    ).first().d
    assert minutes == 20.0


def test_hour_date_and_delay(spark):
    df = spark.createDataFrame(
        [(datetime(2025, 1, 1, 10, 59, 59, 999999), datetime(2025, 1, 1, 11, 0, 1, 500000)),
         (datetime(2025, 1, 2, 0, 0), datetime(2025, 1, 1, 23, 59, 58, 500000)),
         (None, None)],
        "t timestamp, b timestamp",
    )
    got = df.select(
        event_hour("t").alias("h"), ride_date("t").alias("d"), delay_seconds("b", "t").alias("s")
    ).collect()
    assert [tuple(r) for r in got] == [
        (datetime(2025, 1, 1, 10), date(2025, 1, 1), 1),
        (datetime(2025, 1, 2, 0), date(2025, 1, 2), -1),
        (None, None, None),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_without_seconds_are_the_same_in_every_session_zone(spark, zone):
    texts = ["2025-03-10T08:15", "2025-03-10 08:15Z", "2025-03-10T08:15+01:00", "2025-03-10T08:15:00Z"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        found = df.select(F.unix_timestamp(parse_time("t", strict=True))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r[0] for r in found] == [1741594500, 1741594500, 1741590900, 1741594500]
