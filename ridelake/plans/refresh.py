"""The scheduled refresh: silver from bronze, then the three gold tables.

All tables live under one data root::

    bronze/rides  silver/rides_clean  gold/hourly_revenue
    gold/driver_stats  gold/ride_status_daily

Silver is written first; the gold tables are then built from that one stored
snapshot, so they agree with each other even while ingest keeps appending to
bronze.  If silver fails no gold table is written, and a failed write leaves
the previous table readable.  A lock file keeps refreshes from overlapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.cleaning import bronze_from_events, clean_rides
from ridelake.operators.gold import GOLD_TABLES, gold
from ridelake.operators.inspection import row_counts
from ridelake.schemas import SILVER_SCHEMA
from ridelake.sources.tables import exclusive_writer, overwrite_table, read_table

BRONZE = "bronze/rides"
SILVER = "silver/rides_clean"


def table_path(root: str, name: str) -> str:
    """Path of a table under the data root: ``bronze``, ``silver`` or a gold table name."""
    relative = {"bronze": BRONZE, "silver": SILVER}.get(name, f"gold/{name}")
    return f"{root.rstrip('/')}/{relative}"


def land_events(events: DataFrame, root: str, format: str = "parquet") -> None:
    """Write landed event rows as the bronze table of ``root``, with their timestamps read."""
    overwrite_table(bronze_from_events(events), table_path(root, "bronze"), format)


def refresh_tables(spark: SparkSession, root: str, format: str = "parquet") -> dict[str, DataFrame]:
    """Rebuild silver from bronze, then every gold table from that silver snapshot.

    Returns the written tables, read back, by name.
    """
    with exclusive_writer(spark, root):
        bronze = read_table(spark, table_path(root, "bronze"), format)
        overwrite_table(clean_rides(bronze), table_path(root, "silver"), format)
        silver = read_table(spark, table_path(root, "silver"), format, SILVER_SCHEMA.fieldNames())
        for table in GOLD_TABLES:
            overwrite_table(gold(silver, table), table_path(root, table.name), format)
    return stored_tables(spark, root, format)


def stored_tables(
    spark: SparkSession, root: str, format: str = "parquet", with_bronze: bool = False
) -> dict[str, DataFrame]:
    """The refreshed tables of ``root``, read back, in column order, by name."""
    tables = {"bronze": None} if with_bronze else {}
    tables["silver"] = None
    for table in GOLD_TABLES:
        tables[table.name] = None
    return {name: read_table(spark, table_path(root, name), format) for name in tables}


def refresh_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each written table."""
    return row_counts(tables)
