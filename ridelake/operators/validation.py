"""What is wrong with a landed ride, and the split into accepted and rejected rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import duration_seconds, parse_times
from ridelake.operators.cleaning import SILVER_CTE_SQL
from ridelake.schemas import EVENT_FIELDS, KNOWN_STATUSES, TIME_FIELDS

PROBLEMS = "problems"
_IDS = ("ride_id", "passenger_id", "driver_id")
_AMOUNTS = ("distance_km", "price")


def _no_amount(value: Column) -> Column:
    return value.isNull() | F.isnan(value) | (value == float("inf")) | (value <= 0)


def ride_problems(events: DataFrame) -> DataFrame:
    """The nine event fields and ``problems``: the broken rules' names, joined by commas, or the empty string.

    Ids must not be blank, the status must be a known one, distance and price must be
    finite and above 0, times must be readable, and a ride must last at least a second.
    """
    broken = {name: F.coalesce(F.trim(name), F.lit("")) == "" for name in _IDS}
    broken["status"] = ~F.coalesce(F.col("status").isin(*KNOWN_STATUSES), F.lit(False))
    broken |= {name: _no_amount(F.col(name)) for name in _AMOUNTS}
    broken |= {name: F.col(f"{name}_ts").isNull() for name in TIME_FIELDS}
    broken["duration"] = duration_seconds("start_time_ts", "end_time_ts") <= 0
    names = [F.when(condition, F.lit(name)) for name, condition in broken.items()]
    return parse_times(events.select(*EVENT_FIELDS)).select(*EVENT_FIELDS, F.concat_ws(",", *names).alias(PROBLEMS))


def accepted(validated: DataFrame) -> DataFrame:
    """Rides without problems."""
    return validated.where(F.col(PROBLEMS) == "").drop(PROBLEMS)


def rejected(validated: DataFrame) -> DataFrame:
    """Rides with problems, and what they are."""
    return validated.where(F.col(PROBLEMS) != "")


_RULES_SQL = (
    [f"CASE WHEN coalesce(trim({c}), '') = '' THEN '{c}' END" for c in _IDS]
    + ["CASE WHEN NOT coalesce(status IN ('requested', 'accepted', 'completed', 'cancelled'), false) THEN 'status' END"]
    + [f"CASE WHEN {c} IS NULL OR NOT isfinite({c}) OR {c} <= 0 THEN '{c}' END" for c in _AMOUNTS]
    + [f"CASE WHEN {c}_ts IS NULL THEN '{c}' END" for c in TIME_FIELDS]
    + ["CASE WHEN date_diff('second', start_time_ts, end_time_ts) <= 0 THEN 'duration' END"]
)

#: The same rows in DuckDB.
VALIDATE_RIDES_SQL = (
    SILVER_CTE_SQL + f"SELECT {', '.join(EVENT_FIELDS)}, concat_ws(',', {', '.join(_RULES_SQL)}) AS problems FROM bronze"
)
