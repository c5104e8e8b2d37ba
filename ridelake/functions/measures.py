"""Scalar rules and mergeable aggregate parts for the ride measures.

An average cannot be merged, so a measure is kept as its count and sum.  Sums
are plain doubles: merging parts in another order can change the last digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.schemas import PRICE_THRESHOLD


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_bucket(price: Column | str, threshold: float = PRICE_THRESHOLD) -> Column:
    """'high' above the threshold (NaN included), else 'normal' (NULL included)."""
    return F.when(_col(price) > F.lit(threshold), F.lit("high")).otherwise(F.lit("normal"))


def status_flag(status: Column | str, value: str) -> Column:
    """1 when the status equals ``value`` exactly, 0 otherwise, NULL for a NULL status."""
    return (_col(status) == F.lit(value)).cast("int")


def status_flag_or_zero(status: Column | str, value: str) -> Column:
    """1 when the status equals ``value`` exactly, otherwise 0 (a NULL status included)."""
    return F.when(_col(status) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def completion_rate(completed: Column | str, total: Column | str) -> Column:
    """Completed rides as a fraction of all rides of the group."""
    return _col(completed) / _col(total)


def sum_parts(x: Column | str, name: str) -> list[Column]:
    """Partial aggregates of a double column: how many values it has, and their sum."""
    return [F.count(_col(x)).alias(f"{name}_n"), F.sum(_col(x)).alias(f"{name}_sum")]


def merge_sum_parts(name: str) -> list[Column]:
    """Combine partial aggregates made by :func:`sum_parts`."""
    return [F.sum(f"{name}_{part}").alias(f"{name}_{part}") for part in ("n", "sum")]


def total_of(name: str) -> Column:
    """Sum of the non-NULL values: NULL if there are none, NaN if any is NaN."""
    return F.col(f"{name}_sum")


def mean_of(name: str) -> Column:
    """Average of the non-NULL values: NULL if there are none, NaN if any is NaN."""
    return F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_sum") / F.col(f"{name}_n"))
