"""Looking at tables: row counts, previews and column descriptions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DESCRIBE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
    ]
)


def row_count(df: DataFrame, name: str | None = None) -> DataFrame:
    """One row holding the number of rows of ``df`` (and its name, when given)."""
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    if name is None:
        return counted
    return counted.select(F.lit(name).alias("table_name"), "row_count")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each named table: one global count each."""
    frames = [row_count(df, name) for name, df in tables.items()]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` a top-``n`` in that order (NULLs first)."""
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    return df.limit(n)


def show_table(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> None:
    """Print ``n`` rows untruncated and the schema, as an operator would inspect a table."""
    preview(df, n, order_by).show(n, truncate=False)
    df.printSchema()


def describe_schema(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Position (from 1), name, type name and nullability of each column of each table."""
    rows = [
        (name, position, field.name, field.dataType.simpleString(), field.nullable)
        for name, df in tables.items()
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


# Column descriptions of the stored tables, as DuckDB VALUES, for checks.
def _values(table: str, columns: list[tuple[str, str]]) -> list[str]:
    return [f"('{table}', {i}, '{n}', '{t}', true)" for i, (n, t) in enumerate(columns, start=1)]


_EVENT_COLUMNS = [
    ("ride_id", "string"),
    ("passenger_id", "string"),
    ("driver_id", "string"),
    ("status", "string"),
    ("distance_km", "double"),
    ("price", "double"),
    ("start_time", "string"),
    ("end_time", "string"),
    ("created_at", "string"),
]
_BRONZE_COLUMNS = _EVENT_COLUMNS + [
    ("start_time_ts", "timestamp"),
    ("end_time_ts", "timestamp"),
    ("created_at_ts", "timestamp"),
]
_SILVER_COLUMNS = _BRONZE_COLUMNS + [("ride_duration_minutes", "double"), ("price_bucket", "string")]
_HOURLY_COLUMNS = [
    ("event_hour", "timestamp"),
    ("total_rides", "bigint"),
    ("total_revenue", "double"),
    ("avg_price", "double"),
    ("completed_rides", "bigint"),
    ("requested_rides", "bigint"),
]
_DRIVER_COLUMNS = [
    ("driver_id", "string"),
    ("total_rides", "bigint"),
    ("total_revenue", "double"),
    ("avg_price", "double"),
    ("avg_distance_km", "double"),
    ("avg_ride_duration_minutes", "double"),
    ("completed_rides", "bigint"),
    ("completion_rate", "double"),
]
_DAILY_COLUMNS = [
    ("ride_date", "date"),
    ("status", "string"),
    ("total_rides", "bigint"),
    ("avg_price", "double"),
    ("avg_distance_km", "double"),
    ("avg_ride_duration_minutes", "double"),
]

DESCRIBE_SCHEMA_SQL = (
    "SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type, nullable "
    "FROM (VALUES "
    + ", ".join(
        _values("bronze", _BRONZE_COLUMNS)
        + _values("silver", _SILVER_COLUMNS)
        + _values("hourly_revenue", _HOURLY_COLUMNS)
        + _values("driver_stats", _DRIVER_COLUMNS)
        + _values("ride_status_daily", _DAILY_COLUMNS)
    )
    + ") AS t(table_name, position, column_name, data_type, nullable)"
)
