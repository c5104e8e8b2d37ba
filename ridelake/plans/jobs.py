"""Runnable jobs over a folder of raw ride tables.

Each job takes a session and a folder holding ``ride_events.parquet``,
``ride_messages.parquet`` and ``ride_lines.parquet`` (the landed events, a
copy of the topic's records, and landed JSON lines), runs one piece of the
pipeline over the whole of its input, writes what the job owns under a fresh
folder of the session's checkpoint storage, and returns the result.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.messages import decode_payload, parse_event
from ridelake.operators import cleaning, drift, fleet, gold, inspection, quality, usage, validation
from ridelake.operators.cleaning import bronze_from_events, clean_rides
from ridelake.plans.erasure import busiest_passenger, erase_passenger
from ridelake.plans.refresh import (
    land_events,
    refresh_report,
    refresh_tables,
    stored_tables,
    table_path,
)
from ridelake.schemas import EVENT_FIELDS
from ridelake.sources.tables import overwrite_table, read_table, work_root
from ridelake.sources.topic import publish_events
from ridelake.streaming.ingest import bronze_from_records


def raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the raw tables of ``source_dir`` by name."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_table(spark, source_dir, "ride_events")


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_table(spark, source_dir, "ride_messages")


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_rides(bronze_from_events(_events(spark, source_dir)))


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    overwrite_table(df, path)
    return read_table(df.sparkSession, path, columns=df.columns)


# --- bronze to silver -------------------------------------------------------


def clean_rides_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the silver table built from the landed events, and return it."""
    root = work_root(spark, "clean_rides")
    return _write_and_read(_silver(spark, source_dir), table_path(root, "silver"))


def parse_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed events with their three times read (unreadable ones NULL)."""
    return bronze_from_events(_events(spark, source_dir))


def parse_times_strict_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze with strict time reading: fails, writing nothing, on the first unreadable time."""
    root = work_root(spark, "parse_times_strict")
    strict = bronze_from_events(_events(spark, source_dir), strict=True)
    return _write_and_read(strict, table_path(root, "bronze"))


def ride_durations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed ride's duration in minutes, before filtering."""
    return cleaning.ride_durations(bronze_from_events(_events(spark, source_dir)))


def dropped_ride_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the silver filter drops, by reason."""
    return cleaning.dropped_ride_counts(bronze_from_events(_events(spark, source_dir)))


def price_bucket_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rides per price bucket."""
    return cleaning.price_bucket_counts(_silver(spark, source_dir))


# --- gold -------------------------------------------------------------------


def _gold_job(spark: SparkSession, source_dir: str, table: gold.GoldTable) -> DataFrame:
    root = work_root(spark, table.name)
    rows = gold.gold(_silver(spark, source_dir), table)
    stored = _write_and_read(rows, table_path(root, table.name))
    return gold.sort_rows(stored, table)


def hourly_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the hourly revenue table (sorted by hour) and return it."""
    return _gold_job(spark, source_dir, gold.HOURLY_REVENUE)


def driver_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the driver statistics table and return it."""
    return _gold_job(spark, source_dir, gold.DRIVER_STATS)


def ride_status_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the daily status table (sorted by day and status) and return it."""
    return _gold_job(spark, source_dir, gold.RIDE_STATUS_DAILY)


def hourly_revenue_by_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the hourly revenue by status table (sorted) and return it."""
    return _gold_job(spark, source_dir, gold.HOURLY_REVENUE_BY_STATUS)


def passenger_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the passenger statistics table and return it."""
    return _gold_job(spark, source_dir, gold.PASSENGER_STATS)


def refresh_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the events as bronze, run the scheduled refresh, report each table's rows."""
    root = work_root(spark, "refresh")
    land_events(_events(spark, source_dir), root)
    return refresh_report(refresh_tables(spark, root))


def erase_passenger_job(spark: SparkSession, source_dir: str, passenger_id: str | None = None) -> DataFrame:
    """Land and refresh the tables, then erase a passenger (the busiest one unless named) from all of them."""
    root = work_root(spark, "erase_passenger")
    events = _events(spark, source_dir)
    land_events(events, root)
    refresh_tables(spark, root)
    return erase_passenger(spark, root, passenger_id or busiest_passenger(events) or "")


# --- inspection -------------------------------------------------------------


def preview_hourly_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 40 hours of the stored hourly revenue table, in hour order."""
    stored = _gold_job(spark, source_dir, gold.HOURLY_REVENUE)
    return inspection.preview(stored, 40, order_by=["event_hour"])


def describe_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the bronze, silver and gold tables as a refresh stores them.

    The tables are written without rows: their columns don't depend on the data.
    """
    root = work_root(spark, "describe")
    land_events(_events(spark, source_dir).where(F.lit(False)), root)
    refresh_tables(spark, root)
    return inspection.describe_schema(spark, stored_tables(spark, root, with_bronze=True))


def preview_bronze_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten bronze rows parsed from the topic's records."""
    return inspection.preview(bronze_from_records(_records(spark, source_dir)), 10)


def table_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the raw tables, of bronze from the topic and of silver from the events."""
    return inspection.row_counts(
        {
            "ride_events": _events(spark, source_dir),
            "ride_messages": _records(spark, source_dir),
            "ride_lines": raw_table(spark, source_dir, "ride_lines"),
            "bronze": bronze_from_records(_records(spark, source_dir)),
            "silver": _silver(spark, source_dir),
        }
    )


# --- messages ---------------------------------------------------------------


def decode_payload_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each topic record's payload as text."""
    return _records(spark, source_dir).select(
        "partition", "offset", decode_payload("value").alias("payload_text")
    )


def parse_event_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each topic record's payload parsed into the nine event fields."""
    parsed = _records(spark, source_dir).select(
        "partition", "offset", parse_event(decode_payload("value")).alias("event")
    )
    fields = [F.col(f"event.{n}").alias(n) for n in EVENT_FIELDS]
    return parsed.select("partition", "offset", *fields)


def publish_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the landed events as JSON messages to a text folder; return the messages."""
    folder = work_root(spark, "published")
    publish_events(_events(spark, source_dir), format="text", path=folder)
    return spark.read.text(folder).select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    )


def quarantine_malformed_messages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every record whose payload yields no JSON object to its own table."""
    root = work_root(spark, "quarantine")
    kept = quality.quarantine_malformed(_records(spark, source_dir))
    return _write_and_read(kept, f"{root}/quarantine/messages")


def message_parse_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic partition: records, empty, malformed and parsed payloads."""
    return quality.message_parse_summary(_records(spark, source_dir))


def republished_messages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payloads published more than once."""
    return quality.republished_messages(_records(spark, source_dir))


def late_arrivals_by_hour_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event hour, records that reached the broker after the hour, and the longest delay."""
    bronze = bronze_from_records(_records(spark, source_dir), keep=("timestamp",))
    return quality.late_arrivals_by_hour(bronze)


def payload_schema_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields and JSON types that the topic's payloads hold."""
    return drift.payload_schema_drift(_records(spark, source_dir))


# --- landed events ----------------------------------------------------------


def status_value_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw status value with its count and whether it is known."""
    return quality.status_value_counts(_events(spark, source_dir))


def duplicate_ride_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ride ids held by more than one event row."""
    return quality.duplicate_ride_ids(_events(spark, source_dir))


def null_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every bronze column."""
    return quality.null_counts(bronze_from_events(_events(spark, source_dir)))


def repeated_ride_effect_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly rides and revenue with and without repeated rides."""
    return usage.repeated_ride_effect(_silver(spark, source_dir))


def driver_shifts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every driver's working shifts."""
    return usage.driver_shifts(_silver(spark, source_dir))


def passenger_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each week's new passengers who ride again in later weeks."""
    return usage.passenger_retention(_silver(spark, source_dir))


def validate_rides_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write accepted and rejected rides to a table each; return both with their problems."""
    root = work_root(spark, "validate_rides")
    validated = validation.ride_problems(_events(spark, source_dir))
    good = _write_and_read(validation.accepted(validated), f"{root}/accepted/rides")
    bad = _write_and_read(validation.rejected(validated), f"{root}/quarantine/rides")
    return good.withColumn(validation.PROBLEMS, F.lit("")).unionByName(bad)


def fleet_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most rides and drivers under way at once, per hour."""
    return fleet.fleet_load(_silver(spark, source_dir))


def unusual_fares_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides priced far from what others of their length cost."""
    return fleet.unusual_fares(_silver(spark, source_dir))


def demand_forecast_job(
    spark: SparkSession,
    source_dir: str,
    start: datetime = datetime(2025, 3, 3, tzinfo=timezone.utc),
    until: datetime = datetime(2025, 3, 24, tzinfo=timezone.utc),
) -> DataFrame:
    """Expected and actual rides per hour of the week that follows the history."""
    return fleet.demand_forecast(_silver(spark, source_dir), start, until)


# --- DuckDB statements of the same results, used as independent checks. ----


_HOUR_KEY = "date_trunc('hour', created_at_ts)"


def _groups(keys: str) -> str:
    return f"(SELECT count(*) FROM (SELECT 1 FROM silver GROUP BY {keys}))"


REFRESH_TABLES_SQL = (
    cleaning.SILVER_CTE_SQL
    + "SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (VALUES "
    + "('silver', (SELECT count(*) FROM silver)), "
    + f"('hourly_revenue', {_groups(_HOUR_KEY)}), "
    + f"('driver_stats', {_groups('driver_id')}), "
    + f"('ride_status_daily', {_groups('CAST(created_at_ts AS DATE), status')})"
    + ") AS t(table_name, row_count)"
)

TABLE_ROW_COUNTS_SQL = (
    cleaning.SILVER_CTE_SQL
    + "SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (VALUES "
    + "('ride_events', (SELECT count(*) FROM ride_events)), "
    + "('ride_messages', (SELECT count(*) FROM ride_messages)), "
    + "('ride_lines', (SELECT count(*) FROM ride_lines)), "
    + "('bronze', (SELECT count(*) FROM ride_messages)), "
    + "('silver', (SELECT count(*) FROM silver))"
    + ") AS t(table_name, row_count)"
)
