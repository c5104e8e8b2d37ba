"""Erasing one passenger from bronze, silver and the gold tables.

Each table ends up as it would have been built without the passenger's rides.  The gold
tables come first and bronze last: should the job stop half-way, the rides are still in
the tables that the rest of the work is derived from, and a rerun finishes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.cleaning import SILVER_CTE_SQL
from ridelake.operators.gold import GOLD_TABLES, GoldTable, gold
from ridelake.plans.refresh import table_path
from ridelake.sources.tables import exclusive_writer, overwrite_table, read_table


def same_id(one: Column | str, two: Column | str) -> Column:
    """Whether two ids are equal in lower case and without outer spaces; NULL equals nothing."""
    return F.coalesce(_plain_id(one) == _plain_id(two), F.lit(False))


def _plain_id(value: Column | str) -> Column:
    return F.lower(F.trim(value))


def busiest_passenger(events: DataFrame) -> str | None:
    """The passenger with the most rows; of several, the first in text order."""
    ids = events.select(_plain_id("passenger_id").alias("id")).where("id != ''")
    first = ids.groupBy("id").count().orderBy(F.desc("count"), "id").first()
    return first["id"] if first else None


def _touched_groups(stored: DataFrame, rides: DataFrame, table: GoldTable) -> int:
    """Stored rows of a gold table whose groups hold any of ``rides``."""
    keys = rides.select(*(key.alias(name) for name, key in table.key_columns().items())).distinct()
    same = [stored[key].eqNullSafe(keys[key]) for key in table.keys]
    return stored.join(keys, same, "left_semi").count()


def erase_passenger(spark: SparkSession, root: str, passenger_id: str, format: str = "parquet") -> DataFrame:
    """Remove a passenger's rides from the tables under ``root``, in every spelling of the id.

    Returns a row per table: ``rows_before``, ``rows_touched`` and ``rows_after``.  For
    bronze and silver the touched rows are the removed ones; for gold they are the old
    rows whose group held at least one of the rides.  Tables without such rows are left
    as they are, so a second run changes nothing.  Rides without a passenger stay.
    """
    report = []
    erased = same_id("passenger_id", F.lit(passenger_id))
    with exclusive_writer(spark, root):
        silver = read_table(spark, table_path(root, "silver"), format)
        rides, others = silver.where(erased), silver.where(~erased)

        def replace(name: str, touched: int, rows: DataFrame) -> None:
            path = table_path(root, name)
            before = read_table(spark, path, format).count()
            if touched:
                overwrite_table(rows, path, format)
            report.append((name, before, touched, read_table(spark, path, format).count() if touched else before))

        for table in GOLD_TABLES:
            stored = read_table(spark, table_path(root, table.name), format)
            replace(table.name, _touched_groups(stored, rides, table), gold(others, table))
        replace("silver", rides.count(), others)
        bronze = read_table(spark, table_path(root, "bronze"), format)
        replace("bronze", bronze.where(erased).count(), bronze.where(~erased))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_touched long, rows_after long")


# --- The same report in DuckDB, for the busiest passenger, as an independent check. ----

_GROUPS = {
    "hourly_revenue": "date_trunc('hour', created_at_ts)",
    "driver_stats": "driver_id",
    "ride_status_daily": "(CAST(created_at_ts AS DATE), status)",
}

ERASE_PASSENGER_SQL = (
    SILVER_CTE_SQL
    + """, chosen AS (
  SELECT lower(trim(passenger_id)) AS id FROM ride_events WHERE trim(passenger_id) != ''
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), b AS (SELECT coalesce(lower(trim(passenger_id)) = (SELECT id FROM chosen), false) AS erased FROM bronze),
s AS (SELECT *, coalesce(lower(trim(passenger_id)) = (SELECT id FROM chosen), false) AS erased FROM silver)
"""
    + " UNION ALL ".join(
        [
            f"SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE erased) AS rows_touched, "
            f"count(*) FILTER (WHERE NOT erased) AS rows_after FROM {source}"
            for name, source in (("bronze", "b"), ("silver", "s"))
        ]
        + [
            f"SELECT '{name}', count(*), count(*) FILTER (WHERE touched), count(*) FILTER (WHERE stays) "
            f"FROM (SELECT bool_or(erased) AS touched, bool_or(NOT erased) AS stays FROM s GROUP BY {keys})"
            for name, keys in _GROUPS.items()
        ]
    )
)
