"""How drivers, passengers and repeated events use the platform, from silver.

Every result is keyed by someone who may own a large share of all rides, so
rides are aggregated before anything is ordered: what reaches a window is
bounded by the length of the history, not by the number of rides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.times import event_hour, ride_date
from ridelake.operators.cleaning import SILVER_CTE_SQL

#: Minutes without a ride after which a driver's shift is over.
SHIFT_PAUSE_MINUTES = 60

_SECONDS_PER_HOUR = 3_600


def repeated_ride_effect(silver: DataFrame) -> DataFrame:
    """Rides and revenue per creation hour, over all rows and with every ride counted once.

    Rows with the same ``ride_id`` are one ride.  The row created last counts,
    and of several such rows the one with the highest price (NULL is lowest in
    both, NaN the highest price).  Rows without a ``ride_id`` all count.
    """

    def hourly(rides: DataFrame, prefix: str) -> DataFrame:
        return rides.groupBy(event_hour("created_at_ts").alias(f"{prefix}_hour")).agg(
            F.count(F.lit(1)).alias(f"{prefix}_rides"), F.sum("price").alias(f"{prefix}_revenue")
        )

    version = F.struct("created_at_ts", "price")
    last = silver.where(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(F.max(version).alias("last"))
    unnamed = silver.where(F.col("ride_id").isNull()).select("created_at_ts", "price")
    unique = hourly(last.select("last.*").union(unnamed), "unique")
    every = hourly(silver, "total")
    return every.join(unique, F.col("total_hour").eqNullSafe(F.col("unique_hour")), "left").select(
        F.col("total_hour").alias("event_hour"),
        "total_rides",
        "total_revenue",
        F.coalesce("unique_rides", F.lit(0)).cast("long").alias("unique_rides"),
        "unique_revenue",
    )


def _merge_spans(spans: DataFrame, keys: list[str], pause: int, busy: Column) -> DataFrame:
    """Merge time spans of the same keys that lie at most ``pause`` seconds apart."""
    ordered = Window.partitionBy(*keys).orderBy("start", "end")
    until = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > until + pause, F.lit(True)).cast("int")
    numbered = spans.withColumn("begins", begins).withColumn(
        "span", F.sum("begins").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    merged = numbered.groupBy(*keys, "span").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("rides").alias("rides"),
        F.sum("revenue").alias("revenue"),
        F.sum("busy").alias("busy"),
    )
    return merged.withColumn("busy", busy).drop("span")


def driver_shifts(silver: DataFrame, pause_minutes: int = SHIFT_PAUSE_MINUTES) -> DataFrame:
    """Each driver's shifts: start, end, rides, minutes with a ride under way, revenue.

    A shift ends when no ride is under way for more than ``pause_minutes``.
    Times are cut to whole seconds; overlapping rides count once as busy time.
    Rides without a ``driver_id`` are left out.

    Rides are merged into busy spans within each hour first.  An hour has at most
    one span a second, so a driver with very many rides stays a small group.
    """
    start, end = F.unix_timestamp("start_time_ts"), F.unix_timestamp("end_time_ts")
    rides = (
        silver.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id", start.alias("start"), end.alias("end"))
        .agg(F.count(F.lit(1)).alias("rides"), F.sum("price").alias("revenue"))
        .withColumns({"hour": F.floor(F.col("start") / _SECONDS_PER_HOUR), "busy": F.lit(0).cast("long")})
    )
    length = F.col("end") - F.col("start")
    hourly = _merge_spans(rides, ["driver_id", "hour"], 0, length).drop("hour")
    spans = _merge_spans(hourly, ["driver_id"], 0, length)
    shifts = _merge_spans(spans, ["driver_id"], 60 * pause_minutes, F.col("busy"))
    return shifts.select(
        "driver_id",
        F.timestamp_seconds("start").alias("shift_start"),
        F.timestamp_seconds("end").alias("shift_end"),
        "rides",
        (F.col("busy") / 60).alias("busy_minutes"),
        F.col("revenue").alias("total_revenue"),
    )


def passenger_retention(silver: DataFrame) -> DataFrame:
    """Of the passengers who first rode in a week, how many ride in each later week.

    Weeks start on Monday, in UTC, and follow the creation time.  Rides without
    a passenger or creation time are left out.  A passenger is held as the set
    of weeks with a ride.
    """
    day = ride_date("created_at_ts")
    weeks = (
        silver.where(F.col("passenger_id").isNotNull() & F.col("created_at_ts").isNotNull())
        .groupBy("passenger_id")
        .agg(F.collect_set(F.date_sub(day, F.weekday(day))).alias("weeks"))
    )
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("passengers"))
    # Everyone in a cohort rode in its first week.
    size = F.max("passengers").over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn(
        "retention", F.col("passengers") / F.col("cohort_size")
    )


# --- DuckDB statements of the same results, used as independent checks. ----

REPEATED_RIDE_EFFECT_SQL = (
    SILVER_CTE_SQL
    + """, ranked AS (
  SELECT date_trunc('hour', created_at_ts) AS event_hour, price,
         ride_id IS NULL OR row_number() OVER (
           PARTITION BY ride_id ORDER BY created_at_ts DESC NULLS LAST, price DESC NULLS LAST) = 1 AS counts
  FROM silver
)
SELECT event_hour, count(*) AS total_rides, sum(price) AS total_revenue,
       count(*) FILTER (WHERE counts) AS unique_rides, sum(price) FILTER (WHERE counts) AS unique_revenue
FROM ranked GROUP BY event_hour"""
)

DRIVER_SHIFTS_SQL = (
    SILVER_CTE_SQL
    + """, rides AS (
  SELECT driver_id, date_trunc('second', start_time_ts) AS s, date_trunc('second', end_time_ts) AS e, price
  FROM silver WHERE driver_id IS NOT NULL
), reached AS (
  SELECT *, max(e) OVER (PARTITION BY driver_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r
  FROM rides
), numbered AS (
  SELECT *, greatest(date_diff('second', coalesce(greatest(s, r), s), e), 0) AS busy,
         count(*) FILTER (WHERE r IS NULL OR s > r + INTERVAL 60 MINUTE)
           OVER (PARTITION BY driver_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS shift
  FROM reached
)
SELECT driver_id, min(s) AS shift_start, max(e) AS shift_end, count(*) AS rides,
       CAST(sum(busy) AS DOUBLE) / 60 AS busy_minutes, sum(price) AS total_revenue
FROM numbered GROUP BY driver_id, shift"""
)

PASSENGER_RETENTION_SQL = (
    SILVER_CTE_SQL
    + """, active AS (
  SELECT DISTINCT passenger_id, CAST(date_trunc('week', created_at_ts) AS DATE) AS week
  FROM silver WHERE passenger_id IS NOT NULL AND created_at_ts IS NOT NULL
), joined AS (
  SELECT passenger_id, min(week) AS cohort_week FROM active GROUP BY passenger_id
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_size FROM joined GROUP BY cohort_week
)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_later,
       count(*) AS passengers, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN joined USING (passenger_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size"""
)
