"""Column names for steps in between."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(rows: DataFrame, name: str) -> str:
    """``name``, or the first longer one that is no column of ``rows``; case doesn't tell columns apart."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
