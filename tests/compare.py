"""Comparing results: rows as multisets, and DuckDB statements over the raw tables."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb


class Close:
    """A double that equals others within a relative 1e-9: sums depend on their order."""

    def __init__(self, value: float) -> None:
        self.value = value

    def __eq__(self, other) -> bool:
        return isinstance(other, Close) and math.isclose(self.value, other.value, rel_tol=1e-9, abs_tol=1e-9)

    def __lt__(self, other) -> bool:  # before every other kind of value
        return not isinstance(other, Close) or self.value < other.value

    def __gt__(self, other) -> bool:
        return isinstance(other, Close) and self.value > other.value

    def __repr__(self) -> str:
        return repr(self.value)


def normalise(value):
    """A comparable form of one result value (NaN equal to NaN, times as UTC)."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else Close(value)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    return repr(value)


def rows_of(rows) -> list[tuple]:
    """Sorted, normalised rows, so that two results compare as multisets."""
    return sorted(tuple(normalise(v) for v in row) for row in rows)


def duckdb_rows(sf_dir: str, sql: str, zone: str = "UTC") -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB, with session zone ``zone``, over the raw ride tables of ``sf_dir``."""
    con = duckdb.connect()
    con.execute(f"SET TimeZone='{zone}'")
    for name in ("ride_events", "ride_messages", "ride_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf_dir}/{name}.parquet'")
    result = con.execute(sql)
    return [d[0] for d in result.description], result.fetchall()
