"""Changes that fixed schemas and stored summaries hide: new payload fields, and late records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.messages import decode_payload, typed_members
from ridelake.operators.gold import HOURLY_REVENUE, RIDE_STATUS_DAILY, GoldTable
from ridelake.schemas import EVENT_SCHEMA

#: Types whose values each event field keeps.  A missing or NULL one has nothing to lose.
_KEPT = {"double": ("number",), "string": ("string", "number")}
MISSING = "missing"


def _value_lost() -> Column:
    """Whether the event schema drops values of a field and type."""
    lost = ~F.col("json_type").isin("null", MISSING)
    for field in EVENT_SCHEMA:
        kept = _KEPT[field.dataType.simpleString()]
        lost = lost & ~((F.col("field_name") == field.name) & F.col("json_type").isin(*kept))
    return lost


def payload_schema_drift(records: DataFrame) -> DataFrame:
    """Every top-level field and JSON type in the records' payloads, with counts and first and last times.

    Covers payloads that are one JSON object.  Names are compared exactly, and of a
    repeated name the last value counts.  An event field that an object lacks counts as
    ``missing``.  ``value_lost`` tells where parsing into the event schema drops values.
    """
    members = F.col("members")
    names = F.transform(members, lambda m: m["field_name"])
    absent = F.array_except(F.array(*[F.lit(f.name) for f in EVENT_SCHEMA]), names)
    missing = F.transform(absent, lambda name: F.struct(name.alias("field_name"), F.lit(MISSING).alias("json_type")))
    # Generators keep the parse from being copied into the steps after them.
    objects = records.select("timestamp", F.explode(F.array(typed_members(decode_payload("value")))).alias("members"))
    fields = objects.where(members.isNotNull()).select("timestamp", F.inline(F.concat(members, missing)))
    counted = fields.groupBy("field_name", "json_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return counted.withColumn("value_lost", _value_lost())


def _measures(rows: DataFrame, table: GoldTable, name: str) -> DataFrame:
    """A row per gold row and measure, with its value as a double."""
    measures = [c for c in rows.columns if c not in table.keys]
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias(name)) for m in measures])
    return rows.select(*table.keys, F.inline(pairs))


def gold_changes(before: DataFrame, after: DataFrame, late: DataFrame, table: GoldTable) -> DataFrame:
    """How ``late`` silver rows changed the stored rows of a gold table, measure by measure.

    ``before`` and ``after`` are the table as stored and as refreshed.  There is a row
    for each measure of each gold row that late rides fall into, changed or not;
    ``value_before`` is NULL for a row that was not stored.
    """
    groups = late.withColumns(table.key_columns()).groupBy(*table.keys).agg(F.count(F.lit(1)).alias("late_rides"))
    same = lambda one, two: [one[k].eqNullSafe(two[k]) for k in table.keys]
    # Only rows with late rides are taken apart.
    of = lambda rows: rows.join(groups, same(rows, groups), "left_semi")
    new, old = _measures(of(after), table, "value_after"), _measures(of(before), table, "value_before")
    found = new.join(groups, same(new, groups)).select(*(new[k] for k in table.keys), "measure", "late_rides", "value_after")
    values = old.select(*(F.col(k).alias(f"stored_{k}") for k in table.keys), F.col("measure").alias("stored_measure"), "value_before")
    keys = [F.col(k).eqNullSafe(F.col(f"stored_{k}")) for k in table.keys]
    joined = found.join(values, [F.col("measure") == F.col("stored_measure"), *keys], "left")
    period, *rest = table.keys
    return joined.select(
        F.lit(table.name).alias("table_name"),
        F.col(period).cast("timestamp").alias("period_start"),
        (F.col(rest[0]) if rest else F.lit(None).cast("string")).alias("status"),
        "measure",
        "late_rides",
        "value_before",
        "value_after",
    )


#: Gold tables per period of time, whose old rows late records change.
PERIOD_TABLES = (HOURLY_REVENUE, RIDE_STATUS_DAILY)
