"""Schemas of the ride tables, from the raw event to the gold summaries.

Every field of an event is nullable: the source validates nothing, and each
later layer keeps what it receives.  The schemas are fixed by hand and applied
on read; nothing is inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of a ride event message, in wire order.
EVENT_FIELDS = (
    "ride_id",
    "passenger_id",
    "driver_id",
    "status",
    "distance_km",
    "price",
    "start_time",
    "end_time",
    "created_at",
)

# Raw time strings and the typed columns bronze adds for them.
TIME_FIELDS = ("start_time", "end_time", "created_at")
TIMESTAMP_FIELDS = tuple(f"{name}_ts" for name in TIME_FIELDS)

# The four statuses a producer emits; anything else is kept but unknown.
KNOWN_STATUSES = ("requested", "accepted", "completed", "cancelled")

# Rides priced above this are in the "high" bucket.
PRICE_THRESHOLD = 30.0

_DOUBLE_FIELDS = {"distance_km", "price"}


def _field(name: str, data_type: T.DataType) -> T.StructField:
    return T.StructField(name, data_type, True)


EVENT_SCHEMA = T.StructType(
    [_field(n, T.DoubleType() if n in _DOUBLE_FIELDS else T.StringType()) for n in EVENT_FIELDS]
)

BRONZE_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [_field(n, T.TimestampType()) for n in TIMESTAMP_FIELDS]
)

SILVER_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields
    + [_field("ride_duration_minutes", T.DoubleType()), _field("price_bucket", T.StringType())]
)

HOURLY_REVENUE_SCHEMA = T.StructType(
    [
        _field("event_hour", T.TimestampType()),
        _field("total_rides", T.LongType()),
        _field("total_revenue", T.DoubleType()),
        _field("avg_price", T.DoubleType()),
        _field("completed_rides", T.LongType()),
        _field("requested_rides", T.LongType()),
    ]
)

DRIVER_STATS_SCHEMA = T.StructType(
    [
        _field("driver_id", T.StringType()),
        _field("total_rides", T.LongType()),
        _field("total_revenue", T.DoubleType()),
        _field("avg_price", T.DoubleType()),
        _field("avg_distance_km", T.DoubleType()),
        _field("avg_ride_duration_minutes", T.DoubleType()),
        _field("completed_rides", T.LongType()),
        _field("completion_rate", T.DoubleType()),
    ]
)

RIDE_STATUS_DAILY_SCHEMA = T.StructType(
    [
        _field("ride_date", T.DateType()),
        _field("status", T.StringType()),
        _field("total_rides", T.LongType()),
        _field("avg_price", T.DoubleType()),
        _field("avg_distance_km", T.DoubleType()),
        _field("avg_ride_duration_minutes", T.DoubleType()),
    ]
)

PASSENGER_STATS_SCHEMA = T.StructType(
    [
        _field("passenger_id", T.StringType()),
        _field("total_rides", T.LongType()),
        _field("completed_rides", T.LongType()),
        _field("cancelled_rides", T.LongType()),
        _field("completed_spend", T.DoubleType()),
        _field("avg_price", T.DoubleType()),
        _field("avg_distance_km", T.DoubleType()),
    ]
)

HOURLY_REVENUE_BY_STATUS_SCHEMA = T.StructType(
    [
        _field("event_hour", T.TimestampType()),
        _field("status", T.StringType()),
        _field("total_rides", T.LongType()),
        _field("total_revenue", T.DoubleType()),
        _field("avg_price", T.DoubleType()),
    ]
)

# Columns of a record read from the message topic (the Kafka source's shape).
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        _field("key", T.BinaryType()),
        _field("value", T.BinaryType()),
        _field("topic", T.StringType()),
        _field("partition", T.IntegerType()),
        _field("offset", T.LongType()),
        _field("timestamp", T.TimestampType()),
        _field("timestampType", T.IntegerType()),
    ]
)

# Columns of a message written to the topic: no key, a JSON value.
MESSAGE_SCHEMA = T.StructType([_field("key", T.BinaryType()), _field("value", T.BinaryType())])
