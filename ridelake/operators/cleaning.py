"""Bronze to silver: ride durations, the positive-duration filter and price buckets.

Silver is a filtered, enriched snapshot of all of bronze.  The duration is the
only validity check: NULL ids, unknown statuses, negative prices and repeated
rows all reach silver unchanged.  Every step is a narrow projection or filter,
so building silver needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.measures import price_bucket
from ridelake.functions.times import (
    ISO_TIMESTAMP_PATTERN,
    duration_minutes,
    duration_seconds,
    parse_times,
)
from ridelake.schemas import EVENT_FIELDS, PRICE_THRESHOLD, TIME_FIELDS

DURATION = "ride_duration_minutes"

# Reasons the silver filter drops a bronze row.
NULL_DURATION = "null_duration"
ZERO_DURATION = "zero_duration"
NEGATIVE_DURATION = "negative_duration"


def bronze_from_events(events: DataFrame, strict: bool = False) -> DataFrame:
    """Landed event rows to bronze: the nine fields plus their three timestamps."""
    return parse_times(events.select(*EVENT_FIELDS), strict=strict)


def keep_positive_duration(df: DataFrame, column: str = DURATION) -> DataFrame:
    """Drop rows whose duration is zero, negative or NULL."""
    return df.where(F.col(column) > 0)


def clean_rides(bronze: DataFrame, threshold: float = PRICE_THRESHOLD) -> DataFrame:
    """Bronze to silver: add the duration, keep positive ones, add the price bucket."""
    with_duration = bronze.withColumn(DURATION, duration_minutes("start_time_ts", "end_time_ts"))
    return keep_positive_duration(with_duration).withColumn(
        "price_bucket", price_bucket("price", threshold)
    )


def ride_durations(bronze: DataFrame) -> DataFrame:
    """Every ride's id, read start and end, and duration in minutes, before filtering."""
    return bronze.select(
        "ride_id",
        "start_time_ts",
        "end_time_ts",
        duration_minutes("start_time_ts", "end_time_ts").alias(DURATION),
    )


def dropped_ride_counts(bronze: DataFrame) -> DataFrame:
    """How many bronze rows the duration filter drops, per reason; all three reasons appear.

    One global aggregation (partial per task, one final row), then the three
    counters are turned into rows.
    """
    seconds = duration_seconds("start_time_ts", "end_time_ts")
    counts = bronze.agg(
        F.count_if(seconds.isNull()).alias(NULL_DURATION),
        F.count_if(seconds == 0).alias(ZERO_DURATION),
        F.count_if(seconds < 0).alias(NEGATIVE_DURATION),
    )
    return counts.unpivot(
        [], [NULL_DURATION, ZERO_DURATION, NEGATIVE_DURATION], "reason", "rows"
    )


def price_bucket_counts(silver: DataFrame) -> DataFrame:
    """Number of silver rides in each price bucket that occurs."""
    return silver.groupBy("price_bucket").agg(F.count(F.lit(1)).alias("rides"))


# --- DuckDB statements of the same results, used as independent checks. ----
# They read the landed table ``ride_events`` and restate the time rule: ISO-8601
# text only, explicit offsets honoured, everything else read as UTC.

_DUCKDB_ISO = ISO_TIMESTAMP_PATTERN.strip("^$")


def _duckdb_time(column: str) -> str:
    s = f"trim({column})"
    return (
        f"CASE WHEN regexp_full_match({column}, '{_DUCKDB_ISO}') THEN timezone('UTC', try_cast("
        f"CASE WHEN length({s}) = 10 THEN {s} || 'T00:00:00+00:00' "
        f"WHEN regexp_matches({s}, '(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$') THEN {s} "
        f"ELSE {s} || '+00:00' END AS TIMESTAMPTZ)) END"
    )


BRONZE_FROM_EVENTS_SQL = (
    "SELECT "
    + ", ".join(EVENT_FIELDS)
    + ", "
    + ", ".join(f"{_duckdb_time(c)} AS {c}_ts" for c in TIME_FIELDS)
    + " FROM ride_events"
)

# Common prefix: the bronze and silver tables as CTEs.
SILVER_CTE_SQL = f"""
WITH bronze AS ({BRONZE_FROM_EVENTS_SQL}),
silver AS (
  SELECT *,
         date_diff('second', start_time_ts, end_time_ts) / 60 AS ride_duration_minutes,
         CASE WHEN price > 30 THEN 'high' ELSE 'normal' END AS price_bucket
  FROM bronze
  WHERE date_diff('second', start_time_ts, end_time_ts) > 0
)
"""

PARSE_TIMES_SQL = SILVER_CTE_SQL + "SELECT * FROM bronze"

CLEAN_RIDES_SQL = SILVER_CTE_SQL + "SELECT * FROM silver"

RIDE_DURATIONS_SQL = (
    SILVER_CTE_SQL
    + """SELECT ride_id, start_time_ts, end_time_ts,
       date_diff('second', start_time_ts, end_time_ts) / 60 AS ride_duration_minutes
FROM bronze"""
)

DROPPED_RIDE_COUNTS_SQL = (
    SILVER_CTE_SQL
    + """, d AS (SELECT date_diff('second', start_time_ts, end_time_ts) AS s FROM bronze)
SELECT 'null_duration' AS reason, CAST(count(*) FILTER (WHERE s IS NULL) AS BIGINT) AS rows FROM d
UNION ALL SELECT 'zero_duration', CAST(count(*) FILTER (WHERE s = 0) AS BIGINT) FROM d
UNION ALL SELECT 'negative_duration', CAST(count(*) FILTER (WHERE s < 0) AS BIGINT) FROM d"""
)

PRICE_BUCKET_COUNTS_SQL = (
    SILVER_CTE_SQL
    + "SELECT price_bucket, CAST(count(*) AS BIGINT) AS rides FROM silver GROUP BY price_bucket"
)
