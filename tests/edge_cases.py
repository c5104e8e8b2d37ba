"""Thirteen made-up ride messages that pin the edge cases of parsing and cleaning.

The duplicate first line and the malformed last line are deliberate.  The
expected tables below follow from the rules, worked out by hand.
"""

from __future__ import annotations

from datetime import date, datetime

# Made up for the tests: ids, prices and times are invented.
MESSAGES = [
    '{"ride_id":"e01","passenger_id":"p1","driver_id":"d1","status":"completed","distance_km":10.0,"price":30.0,"start_time":"2025-01-01T10:00:00","end_time":"2025-01-01T10:20:00","created_at":"2025-01-01T10:30:00"}',
    '{"ride_id":"e01","passenger_id":"p1","driver_id":"d1","status":"completed","distance_km":10.0,"price":30.0,"start_time":"2025-01-01T10:00:00","end_time":"2025-01-01T10:20:00","created_at":"2025-01-01T10:30:00"}',
    '{"ride_id":"e02","passenger_id":"p2","driver_id":"d1","status":"cancelled","distance_km":4.0,"price":31.5,"start_time":"2025-01-01T10:05:00","end_time":"2025-01-01T10:10:00","created_at":"2025-01-01T10:59:59.999999"}',
    '{"ride_id":"e03","passenger_id":"p3","driver_id":"d2","status":"requested","distance_km":4.0,"price":"12.5","start_time":"2025-01-01T10:40:00","end_time":"2025-01-01T10:41:30","created_at":"2025-01-01T11:00:00"}',
    '{"ride_id":"e04","passenger_id":"p3","driver_id":"d2","status":"completed","distance_km":5.0,"price":12.0,"start_time":"2025-01-01T10:00:00","end_time":"2025-01-01T10:00:00","created_at":"2025-01-01T11:10:00"}',
    '{"ride_id":"e05","passenger_id":"p3","driver_id":"d2","status":"completed","distance_km":5.0,"price":12.0,"start_time":"2025-01-01T10:10:00","end_time":"2025-01-01T10:00:00","created_at":"2025-01-01T11:10:00"}',
    '{"ride_id":"e06","passenger_id":"p4","driver_id":"d2","status":"accepted","distance_km":1.0,"price":8.0,"start_time":"2025-01-01T10:00:00.100000","end_time":"2025-01-01T10:00:00.900000","created_at":"2025-01-01T11:20:00"}',
    '{"ride_id":"e07","passenger_id":"p4","driver_id":"d2","status":"accepted","distance_km":1.0,"price":8,"start_time":"2025-01-01T10:00:00.900000","end_time":"2025-01-01T10:00:01.100000","created_at":"2025-01-01T11:20:00","tip":2}',
    '{"ride_id":"e08","passenger_id":"p5","driver_id":"d3","status":null,"distance_km":3.0,"price":null,"start_time":"2025-01-01T11:50:00","end_time":"2025-01-01T12:05:00","created_at":"2025-01-01T12:10:00"}',
    '{"ride_id":"e09","passenger_id":"p6","status":"Completed","distance_km":6.0,"price":40.0,"start_time":"2025-01-01T23:50:00","end_time":"2025-01-02T00:20:00","created_at":"2025-01-02T00:00:00"}',
    '{"ride_id":"e10","passenger_id":"p1","driver_id":"d1","status":"completed","distance_km":2.0,"price":9.0,"start_time":"2025-01-01T10:00:00","created_at":"2025-01-01T10:30:00"}',
    '{"ride_id":"e11","passenger_id":"p7","driver_id":"d4","status":"completed","distance_km":-1.0,"price":-5.0,"start_time":"2025-01-01T09:00:00","end_time":"2025-01-01T09:06:00"}',
    "not json",
]

SILVER_RIDES = {
    "e01": (20.0, "normal"),
    "e02": (5.0, "high"),
    "e03": (1.5, "normal"),
    "e07": (1 / 60, "normal"),
    "e08": (15.0, "normal"),
    "e09": (30.0, "high"),
    "e11": (6.0, "normal"),
}

HOURLY_REVENUE = [
    (None, 1, -5.0, -5.0, 1, 0),
    (datetime(2025, 1, 1, 10), 3, 91.5, 30.5, 2, 0),
    (datetime(2025, 1, 1, 11), 2, 8.0, 8.0, 0, 1),
    (datetime(2025, 1, 1, 12), 1, None, None, None, None),
    (datetime(2025, 1, 2, 0), 1, 40.0, 40.0, 0, 0),
]

DRIVER_STATS = [
    (None, 1, 40.0, 40.0, 6.0, 30.0, 0, 0.0),
    ("d1", 3, 91.5, 30.5, 8.0, 15.0, 2, 2 / 3),
    ("d2", 2, 8.0, 8.0, 2.5, (1.5 + 1 / 60) / 2, 0, 0.0),
    ("d3", 1, None, None, 3.0, 15.0, 0, 0.0),
    ("d4", 1, -5.0, -5.0, -1.0, 6.0, 1, 1.0),
]

RIDE_STATUS_DAILY = [
    (None, "completed", 1, -5.0, -1.0, 6.0),
    (date(2025, 1, 1), None, 1, None, 3.0, 15.0),
    (date(2025, 1, 1), "accepted", 1, 8.0, 1.0, 1 / 60),
    (date(2025, 1, 1), "cancelled", 1, 31.5, 4.0, 5.0),
    (date(2025, 1, 1), "completed", 2, 30.0, 10.0, 20.0),
    (date(2025, 1, 1), "requested", 1, None, 4.0, 1.5),
    (date(2025, 1, 2), "Completed", 1, 40.0, 6.0, 30.0),
]


def message_records(spark, messages=MESSAGES):
    """The messages as topic records (binary value, partition 0, rising offsets)."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(i, m) for i, m in enumerate(messages)], "offset long, value string")
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit("ride_events").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("offset"),
        F.timestamp_micros(F.lit(1735725600000000) + F.col("offset") * 1000000).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
