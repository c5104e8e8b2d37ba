"""Gold summaries of silver: per hour, per driver, per day and status, and more.

Each table is declared once as a :class:`GoldTable`: how to compute its group
keys from silver, the partial aggregates that describe a group, how partials
merge, and how they finish into the published columns.  The batch tables are
``finish(groupBy(keys).agg(partials))`` -- one hash aggregation with map-side
partial aggregation and one exchange, so a hot key costs one partial row per
task rather than a skewed reducer.  The same partials back the incremental
upsert and the streaming tables, so every route gives the same rows, with sums
equal within floating-point tolerance.

Semantics: revenue sums every status, cancelled included; ``total_rides``
counts rows, repeats included; hours and days come from ``created_at_ts`` in
UTC; a NULL key is its own group; status matching is exact.  The refresh
builds ``GOLD_TABLES``; the passenger and hour-by-status tables are extra
views over the same silver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.measures import (
    completion_rate,
    mean_of,
    merge_sum_parts,
    status_flag,
    status_flag_or_zero,
    sum_parts,
    total_of,
)
from ridelake.functions.times import event_hour, ride_date
from ridelake.operators.cleaning import SILVER_CTE_SQL
from ridelake.schemas import (
    DRIVER_STATS_SCHEMA,
    HOURLY_REVENUE_BY_STATUS_SCHEMA,
    HOURLY_REVENUE_SCHEMA,
    PASSENGER_STATS_SCHEMA,
    RIDE_STATUS_DAILY_SCHEMA,
)

SHARD = "shard"


@dataclass(frozen=True)
class GoldTable:
    """A summary table over silver, as mergeable partial aggregates."""

    name: str
    keys: tuple[str, ...]
    key_columns: Callable[[], dict[str, Column]]
    partials: Callable[[], list[Column]]
    merges: Callable[[], list[Column]]
    finish: Callable[[], list[Column]]
    shard: Callable[[int], Column]
    order: tuple[str, ...] = ()
    schema: object = None
    #: Partials of a row by itself.  Tables with about as many groups as rows have them; they are
    #: stored as partials and merged row by row while they stream in.
    single: Callable[[], list[Column]] | None = None


def _count(name: str = "rows") -> Column:
    return F.count(F.lit(1)).alias(name)


def _merge_counts(*names: str) -> list[Column]:
    return [F.sum(n).alias(n) for n in names]


def _day_shard(key: str, is_date: bool = False) -> Callable[[int], Column]:
    """Shard by the UTC day of a time key (days since the epoch; -1 for NULL)."""

    def shard(_: int) -> Column:
        day = F.col(key) if is_date else ride_date(F.col(key))
        return F.coalesce(F.unix_date(day), F.lit(-1))

    return shard


def _hash_shard(*keys: str) -> Callable[[int], Column]:
    def shard(shards: int) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(shards)).cast("int")

    return shard


HOURLY_REVENUE = GoldTable(
    name="hourly_revenue",
    keys=("event_hour",),
    key_columns=lambda: {"event_hour": event_hour("created_at_ts")},
    partials=lambda: [
        _count(),
        *sum_parts("price", "price"),
        # A sum of 0/1 flags is NULL when every status is NULL, in any partial
        # and after merging, so it merges as a plain sum.
        F.sum(status_flag("status", "completed")).alias("completed_n"),
        F.sum(status_flag("status", "requested")).alias("requested_n"),
    ],
    merges=lambda: [
        *_merge_counts("rows"),
        *merge_sum_parts("price"),
        *_merge_counts("completed_n", "requested_n"),
    ],
    finish=lambda: [
        F.col("event_hour"),
        F.col("rows").alias("total_rides"),
        total_of("price").alias("total_revenue"),
        mean_of("price").alias("avg_price"),
        F.col("completed_n").cast("long").alias("completed_rides"),
        F.col("requested_n").cast("long").alias("requested_rides"),
    ],
    shard=_day_shard("event_hour"),
    order=("event_hour",),
    schema=HOURLY_REVENUE_SCHEMA,
)

DRIVER_STATS = GoldTable(
    name="driver_stats",
    keys=("driver_id",),
    key_columns=lambda: {"driver_id": F.col("driver_id")},
    partials=lambda: [
        _count(),
        *sum_parts("price", "price"),
        *sum_parts("distance_km", "distance"),
        *sum_parts("ride_duration_minutes", "duration"),
        F.sum(status_flag_or_zero("status", "completed")).alias("completed_n"),
    ],
    merges=lambda: [
        *_merge_counts("rows"),
        *merge_sum_parts("price"),
        *merge_sum_parts("distance"),
        *merge_sum_parts("duration"),
        *_merge_counts("completed_n"),
    ],
    finish=lambda: [
        F.col("driver_id"),
        F.col("rows").alias("total_rides"),
        total_of("price").alias("total_revenue"),
        mean_of("price").alias("avg_price"),
        mean_of("distance").alias("avg_distance_km"),
        mean_of("duration").alias("avg_ride_duration_minutes"),
        # A NULL status counts as not completed.
        F.col("completed_n").cast("long").alias("completed_rides"),
        completion_rate("completed_n", "rows").alias("completion_rate"),
    ],
    shard=_hash_shard("driver_id"),
    schema=DRIVER_STATS_SCHEMA,
)

RIDE_STATUS_DAILY = GoldTable(
    name="ride_status_daily",
    keys=("ride_date", "status"),
    key_columns=lambda: {"ride_date": ride_date("created_at_ts"), "status": F.col("status")},
    partials=lambda: [
        _count(),
        *sum_parts("price", "price"),
        *sum_parts("distance_km", "distance"),
        *sum_parts("ride_duration_minutes", "duration"),
    ],
    merges=lambda: [
        *_merge_counts("rows"),
        *merge_sum_parts("price"),
        *merge_sum_parts("distance"),
        *merge_sum_parts("duration"),
    ],
    finish=lambda: [
        F.col("ride_date"),
        F.col("status"),
        F.col("rows").alias("total_rides"),
        mean_of("price").alias("avg_price"),
        mean_of("distance").alias("avg_distance_km"),
        mean_of("duration").alias("avg_ride_duration_minutes"),
    ],
    shard=_day_shard("ride_date", is_date=True),
    order=("ride_date", "status"),
    schema=RIDE_STATUS_DAILY_SCHEMA,
)

GOLD_TABLES = (HOURLY_REVENUE, DRIVER_STATS, RIDE_STATUS_DAILY)


def _completed_price():
    return F.when(F.col("status") == "completed", F.col("price"))


# The passenger side of driver_stats: what each passenger rode, cancelled and
# paid.  Unlike revenue, spend counts completed rides only.
PASSENGER_STATS = GoldTable(
    name="passenger_stats",
    keys=("passenger_id",),
    key_columns=lambda: {"passenger_id": F.col("passenger_id")},
    partials=lambda: [
        _count(),
        F.count_if(F.col("status") == "completed").alias("completed_n"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_n"),
        *sum_parts(_completed_price(), "spend"),
        *sum_parts("price", "price"),
        *sum_parts("distance_km", "distance"),
    ],
    merges=lambda: [
        *_merge_counts("rows", "completed_n", "cancelled_n"),
        *merge_sum_parts("spend"),
        *merge_sum_parts("price"),
        *merge_sum_parts("distance"),
    ],
    finish=lambda: [
        F.col("passenger_id"),
        F.col("rows").alias("total_rides"),
        F.col("completed_n").alias("completed_rides"),
        F.col("cancelled_n").alias("cancelled_rides"),
        F.coalesce(total_of("spend"), F.lit(0.0)).alias("completed_spend"),
        mean_of("price").alias("avg_price"),
        mean_of("distance").alias("avg_distance_km"),
    ],
    shard=_hash_shard("passenger_id"),
    schema=PASSENGER_STATS_SCHEMA,
)


# Hourly revenue split by exact status: revenue counts every status, so this
# shows how much of an hour's revenue comes from cancelled or requested rides.
HOURLY_REVENUE_BY_STATUS = GoldTable(
    name="hourly_revenue_by_status",
    keys=("event_hour", "status"),
    key_columns=lambda: {"event_hour": event_hour("created_at_ts"), "status": F.col("status")},
    partials=lambda: [_count(), *sum_parts("price", "price")],
    merges=lambda: [*_merge_counts("rows"), *merge_sum_parts("price")],
    finish=lambda: [
        F.col("event_hour"),
        F.col("status"),
        F.col("rows").alias("total_rides"),
        total_of("price").alias("total_revenue"),
        mean_of("price").alias("avg_price"),
    ],
    shard=_day_shard("event_hour"),
    order=("event_hour", "status"),
    schema=HOURLY_REVENUE_BY_STATUS_SCHEMA,
)


def gold_partials(silver: DataFrame, table: GoldTable) -> DataFrame:
    """One row of partial aggregates per group of ``table`` over ``silver``."""
    keyed = silver.withColumns(table.key_columns())
    return keyed.groupBy(*table.keys).agg(*table.partials())


def merge_partials(parts: Iterable[DataFrame], table: GoldTable) -> DataFrame:
    """Combine partial-aggregate frames of the same table into one row per group."""
    frames = list(parts)
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return union.groupBy(*table.keys).agg(*table.merges())


def finish(partials: DataFrame, table: GoldTable) -> DataFrame:
    """Published columns of ``table`` from its partial aggregates."""
    return partials.select(*table.finish())


def sort_rows(df: DataFrame, table: GoldTable) -> DataFrame:
    """The table's row order (ascending, NULLs first), if it has one."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in table.order]) if table.order else df


def gold(silver: DataFrame, table: GoldTable) -> DataFrame:
    """``table`` computed from all of ``silver`` in one batch, in its row order."""
    return sort_rows(finish(gold_partials(silver, table), table), table)


def hourly_revenue(silver: DataFrame) -> DataFrame:
    """Per hour of creation: rides, revenue, average price, completed and requested rides."""
    return gold(silver, HOURLY_REVENUE)


def driver_stats(silver: DataFrame) -> DataFrame:
    """Per driver: rides, revenue, average price, distance and duration, completion."""
    return gold(silver, DRIVER_STATS)


def ride_status_daily(silver: DataFrame) -> DataFrame:
    """Per creation day and status: rides and average price, distance and duration."""
    return gold(silver, RIDE_STATUS_DAILY)


def hourly_revenue_by_status(silver: DataFrame) -> DataFrame:
    """Per hour of creation and status: rides, revenue and average price."""
    return gold(silver, HOURLY_REVENUE_BY_STATUS)


def passenger_stats(silver: DataFrame) -> DataFrame:
    """Per passenger: rides, completed and cancelled rides, spend on completed rides, averages."""
    return gold(silver, PASSENGER_STATS)


def sort_by_hour(df: DataFrame) -> DataFrame:
    """Global ascending sort on ``event_hour``, NULL first."""
    return df.orderBy(F.col("event_hour").asc_nulls_first())


def sort_by_date_status(df: DataFrame) -> DataFrame:
    """Global ascending sort on ``ride_date`` then ``status``, NULLs first."""
    return df.orderBy(F.col("ride_date").asc_nulls_first(), F.col("status").asc_nulls_first())


# --- DuckDB statements of the same results, used as independent checks. ----

HOURLY_REVENUE_SQL = (
    SILVER_CTE_SQL
    + f"""SELECT date_trunc('hour', created_at_ts) AS event_hour,
       CAST(count(*) AS BIGINT) AS total_rides,
       sum(price) AS total_revenue,
       avg(price) AS avg_price,
       CAST(sum(CAST(status = 'completed' AS INTEGER)) AS BIGINT) AS completed_rides,
       CAST(sum(CAST(status = 'requested' AS INTEGER)) AS BIGINT) AS requested_rides
FROM silver GROUP BY 1 ORDER BY 1 NULLS FIRST"""
)

DRIVER_STATS_SQL = (
    SILVER_CTE_SQL
    + f"""SELECT driver_id,
       CAST(count(*) AS BIGINT) AS total_rides,
       sum(price) AS total_revenue,
       avg(price) AS avg_price,
       avg(distance_km) AS avg_distance_km,
       avg(ride_duration_minutes) AS avg_ride_duration_minutes,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_rides,
       count(*) FILTER (WHERE status = 'completed') / count(*) AS completion_rate
FROM silver GROUP BY 1"""
)

RIDE_STATUS_DAILY_SQL = (
    SILVER_CTE_SQL
    + f"""SELECT CAST(created_at_ts AS DATE) AS ride_date, status,
       CAST(count(*) AS BIGINT) AS total_rides,
       avg(price) AS avg_price,
       avg(distance_km) AS avg_distance_km,
       avg(ride_duration_minutes) AS avg_ride_duration_minutes
FROM silver GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
)

PREVIEW_HOURLY_REVENUE_SQL = f"SELECT * FROM ({HOURLY_REVENUE_SQL}) ORDER BY event_hour NULLS FIRST LIMIT 40"

PASSENGER_STATS_SQL = (
    SILVER_CTE_SQL
    + f"""SELECT passenger_id,
       CAST(count(*) AS BIGINT) AS total_rides,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_rides,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled_rides,
       coalesce(sum(CASE WHEN status = 'completed' THEN price END), 0) AS completed_spend,
       avg(price) AS avg_price,
       avg(distance_km) AS avg_distance_km
FROM silver GROUP BY 1"""
)

HOURLY_REVENUE_BY_STATUS_SQL = (
    SILVER_CTE_SQL
    + f"""SELECT date_trunc('hour', created_at_ts) AS event_hour, status,
       CAST(count(*) AS BIGINT) AS total_rides,
       sum(price) AS total_revenue,
       avg(price) AS avg_price
FROM silver GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
)
