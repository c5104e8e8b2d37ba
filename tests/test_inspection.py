"""Row counts, previews, sorts and schema descriptions."""

from __future__ import annotations

import os
from datetime import date, datetime


from ridelake.operators.gold import sort_by_date_status, sort_by_hour
from ridelake.operators.inspection import describe_schema, preview, row_count, row_counts
from ridelake.sources.topic import read_landing_lines
from ridelake.streaming.ingest import append_stream, run_until_caught_up

import edge_cases


def test_row_count_and_row_counts(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/ride_events.parquet")
    assert row_count(events).first().row_count == events.count()
    got = {r.table_name: r.row_count for r in row_counts({"a": events, "b": events.limit(3)}).collect()}
    assert got == {"a": events.count(), "b": 3}


def test_preview_is_a_top_k_with_nulls_first(spark):
    df = spark.createDataFrame([(3,), (None,), (1,), (2,)], "k int")
    assert [r.k for r in preview(df, 3, order_by=["k"]).collect()] == [None, 1, 2]
    assert preview(df, 2).count() == 2


def test_sorts_put_nulls_first(spark):
    hours = spark.createDataFrame(
        [(datetime(2025, 1, 2),), (None,), (datetime(2025, 1, 1),)], "event_hour timestamp"
    )
    assert [r.event_hour for r in sort_by_hour(hours).collect()] == [
        None, datetime(2025, 1, 1), datetime(2025, 1, 2)
    ]
    days = spark.createDataFrame(
        [(date(2025, 1, 1), "b"), (date(2025, 1, 1), None), (None, "z"), (date(2025, 1, 1), "a")],
        "ride_date date, status string",
    )
    assert [tuple(r) for r in sort_by_date_status(days).collect()] == [
        (None, "z"), (date(2025, 1, 1), None), (date(2025, 1, 1), "a"), (date(2025, 1, 1), "b")
    ]


def test_describe_schema_lists_positions_names_and_types(spark):
    df = spark.createDataFrame([], "a string, b bigint, c timestamp")
    rows = [tuple(r) for r in describe_schema(spark, {"t": df}).collect()]
    assert rows == [("t", 1, "a", "string", True), ("t", 2, "b", "bigint", True), ("t", 3, "c", "timestamp", True)]


def test_the_splittable_line_reader_drops_a_leading_byte_order_mark(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made up for the test: a file whose first line starts with a byte-order mark.
    lines = ["﻿" + edge_cases.MESSAGES[0], edge_cases.MESSAGES[2], ""]
    with open(os.path.join(landing, "a.jsonl"), "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    results = {}
    for whole in (True, False):
        out = os.path.join(scratch, f"out-{whole}")
        stream = read_landing_lines(spark, landing, whole_files=whole)
        run_until_caught_up(append_stream(stream, out, out + "-ckpt", trigger={"availableNow": True}))
        results[whole] = sorted(r.value for r in spark.read.parquet(out).collect())
    assert results[True] == sorted(lines)
    assert results[False] == sorted([lines[0][1:]] + lines[1:])
