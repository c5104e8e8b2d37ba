"""Removing rides past their retention period from the detailed tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ridelake.plans.refresh import table_path
from ridelake.sources.tables import exclusive_writer, overwrite_table, read_table


def expire_rides(spark: SparkSession, root: str, before: datetime, format: str = "parquet") -> dict[str, int]:
    """Remove rides created before a time from bronze and silver; returns how many, by table.

    Rides without a readable creation time stay.  Summary tables are not touched: keep
    them with :func:`ridelake.plans.upsert.merge_increment`, which needs new rides only,
    and not with a refresh, which would rebuild them from what is left.  A stream that
    appends to bronze can go on afterwards.  A table with nothing to remove stays as it is.
    """
    removed = {}
    old = F.coalesce(F.col("created_at_ts") < F.lit(before), F.lit(False))
    with exclusive_writer(spark, root):
        for name in ("silver", "bronze"):
            rows = read_table(spark, table_path(root, name), format)
            removed[name] = rows.where(old).count()
            if removed[name]:
                overwrite_table(rows.where(~old), table_path(root, name), format)
    return removed
