"""Payload fields and types, and what late records change in stored gold tables."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import functions as F

from compare import rows_of
from edge_cases import message_records
from ridelake.operators.cleaning import clean_rides
from ridelake.operators.drift import PERIOD_TABLES, gold_changes, payload_schema_drift
from ridelake.operators.gold import gold
from ridelake.schemas import EVENT_FIELDS
from ridelake.streaming.ingest import bronze_from_records

# Made up for the test.
PAYLOADS = [
    '{"price": NaN, "distance_km": "4", "status": true, "tip": 1, "note": "a \\"b\\": [1] \\\\"}',
    '{"price": 1, "price": "2", "stat\\u0075s": {"status": "x"}, "tip": null, "": [], "Price": -Infinity}',
    "{}", "[]", "null", '{"price": 1', '{"price": 1} 2', "", '{"note": "' + "\\u00e9\\n" * 50_000 + '"}',
]
TYPES = {str: "string", bool: "boolean", dict: "object", list: "array", int: "number", float: "number", type(None): "null"}


def _expected(payloads):
    counts = defaultdict(int)
    for text in payloads:
        members = json.loads(text)
        for name in EVENT_FIELDS:
            counts[name, "missing"] += name not in members
        for name, value in members.items():
            counts[name, TYPES[type(value)]] += 1
    return {k: n for k, n in counts.items() if n}


def test_types_are_those_the_payloads_hold(spark):
    found = payload_schema_drift(message_records(spark, PAYLOADS)).collect()
    assert {(r.field_name, r.json_type): r.records for r in found} == _expected([*PAYLOADS[:3], PAYLOADS[-1]])
    lost = {(r.field_name, r.json_type) for r in found if r.value_lost}
    assert lost == {
        ("distance_km", "string"), ("status", "boolean"), ("tip", "number"), ("note", "string"),
        ("price", "string"), ("status", "object"), ("", "array"), ("Price", "number"),
    }


def test_payloads_are_parsed_once_on_the_way_to_silver(spark, data_root):
    silver = clean_rides(bronze_from_records(spark.read.parquet(f"{data_root}/odd/ride_messages.parquet")))
    assert silver._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_changes_of_late_rides(spark, data_root):
    records = spark.read.parquet(f"{data_root}/odd/ride_messages.parquet")
    silver = clean_rides(bronze_from_records(records, keep=("timestamp",)))
    cut = F.lit("2025-03-17 00:00:00").cast("timestamp")
    old, late = silver.where(F.col("timestamp") < cut), silver.where((F.col("timestamp") >= cut) & (F.col("created_at_ts") < cut))
    # A made-up row of a group that was not stored, without a status.
    late = late.unionByName(late.limit(1).withColumn("status", F.lit(None).cast("string")).withColumn("created_at_ts", F.lit("2024-01-01").cast("timestamp")))
    for table in PERIOD_TABLES:
        before, after = gold(old, table).collect(), gold(old.unionByName(late), table).collect()
        stored, width = {tuple(r[k] for k in table.keys): r for r in before}, len(table.keys)
        rides = defaultdict(int)
        for row in late.withColumns(table.key_columns()).select(*table.keys).collect():
            rides[tuple(row)] += 1
        expected = [
            (table.name, str(key[0])[:10], key[1] if width > 1 else None, m, rides[key], *(float(r[m]) if r and r[m] is not None else None for r in (stored.get(key), row)))
            for row in after if (key := tuple(row)[:width]) in rides for m in row.asDict() if m not in table.keys
        ]
        found = gold_changes(gold(old, table), gold(old.unionByName(late), table), late, table).collect()
        assert rows_of((r[0], str(r[1])[:10], *r[2:]) for r in found) == rows_of(expected) and expected
        assert all((r.value_before or 0) + r.late_rides == r.value_after for r in found if r.measure == "total_rides")
