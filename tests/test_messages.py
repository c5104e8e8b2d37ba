"""Decoding, parsing, classifying and encoding ride event messages."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from ridelake.functions.messages import (
    decode_payload,
    encode_event,
    is_json_object,
    parse_event,
    payload_problem,
)
from ridelake.operators.cleaning import clean_rides
from ridelake.schemas import BRONZE_SCHEMA, EVENT_FIELDS
from ridelake.streaming.ingest import bronze_from_records, bronze_from_text

from edge_cases import SILVER_RIDES, message_records


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return df.select(parse_event("s").alias("e")).select("e.*").collect()


def test_bronze_keeps_every_message_and_silver_keeps_positive_durations(spark):
    bronze = bronze_from_records(message_records(spark))
    assert bronze.schema.fieldNames() == BRONZE_SCHEMA.fieldNames()
    rows = bronze.collect()
    assert len(rows) == 13
    assert all(v is None for v in rows[-1])
    silver = {r.ride_id: (r.ride_duration_minutes, r.price_bucket) for r in clean_rides(bronze).collect()}
    assert silver == SILVER_RIDES
    assert clean_rides(bronze).count() == 8


def test_payloads_without_an_object_give_all_null_rows(spark):
    texts = [None, "", "{}", "null", "[]", '[{"ride_id":"a"}]', "5", '{"ride_id":"a"',
             '﻿{"ride_id":"a"}', "not json"]
    for row in _parse(spark, texts):
        assert all(v is None for v in row)


def test_fields_keep_their_text_and_mistyped_fields_are_null(spark):
    (row,) = _parse(spark, ['  {"ride_id":123,"price":"12.5","distance_km":3,"Price":4,"status":" Completed","extra":{"a":1}}\t\r'])
    assert row.ride_id == "123"
    assert row.price is None
    assert row.distance_km == 3.0
    assert row.status == " Completed"
    (nan_row,) = _parse(spark, ['{"price":NaN}'])
    assert math.isnan(nan_row.price)


def test_decoding_replaces_invalid_bytes_like_python(spark, small_dir):
    records = spark.read.parquet(f"{small_dir}/ride_messages.parquet")
    got = records.select("value", decode_payload("value").alias("text")).collect()
    for row in got:
        expected = None if row.value is None else bytes(row.value).decode("utf-8", "replace")
        assert row.text == expected
    odd = spark.createDataFrame([(bytearray(b"ab\xffc\xe2\x82d\xf0\x9f\x98"),)], "v binary")
    assert odd.select(decode_payload("v")).first()[0] == b"ab\xffc\xe2\x82d\xf0\x9f\x98".decode(
        "utf-8", "replace"
    )


def _python_problem(value):
    if value is None:
        return "null"
    if len(value) == 0:
        return "empty"
    try:
        parsed = json.loads(bytes(value).decode("utf-8", "replace"))
    except ValueError:
        return "malformed"
    return None if isinstance(parsed, dict) else "malformed"


def test_payload_problems_agree_with_a_plain_json_parser(spark, data_root):
    records = spark.read.parquet(f"{data_root}/odd/ride_messages.parquet")
    got = records.select("value", payload_problem("value").alias("p")).collect()
    assert [r.p for r in got] == [_python_problem(r.value) for r in got]
    assert {r.p for r in got} >= {"null", "empty", "malformed", None}


def test_object_check_accepts_nan_and_white_space(spark):
    df = spark.createDataFrame([('{"price": NaN}',), (' {} ',), ("[]",), ("null",)], "s string")
    assert [r[0] for r in df.select(is_json_object("s")).collect()] == [True, True, False, False]


def test_encoded_messages_read_back_to_the_input_rows(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/ride_events.parquet")
    messages = encode_event(events)
    assert messages.schema.simpleString() == "struct<key:binary,value:binary>"
    for row in messages.limit(20).collect():
        assert row.key is None
        assert set(json.loads(bytes(row.value).decode("utf-8"))) == set(EVENT_FIELDS)
    back = bronze_from_text(messages.select(F.col("value").cast("string").alias("value")))
    original = events.select(*EVENT_FIELDS)
    # A NaN price survives as NaN; Spark's set difference treats NaN as equal.
    assert back.select(*EVENT_FIELDS).exceptAll(original).count() == 0
    assert original.exceptAll(back.select(*EVENT_FIELDS)).count() == 0


def test_messages_keep_all_unicode_and_nulls(spark):
    # Made up for the test: a status with a no-break space and full-width letters.
    df = spark.createDataFrame(
        [("ré", None, "d", "completed ", None, float("nan"), "x", None, "ｃ")],
        ",".join(f"{n} {'double' if n in ('distance_km', 'price') else 'string'}" for n in EVENT_FIELDS),
    )
    text = bytes(encode_event(df).first().value).decode("utf-8")
    assert "é" in text and "ｃ" in text and '"passenger_id":null' in text
    assert '"price":NaN' in text


def test_published_parquet_messages_ingest_back_to_the_input(spark, small_dir, scratch):
    from ridelake.sources.topic import publish_events

    events = spark.read.parquet(f"{small_dir}/ride_events.parquet").select(*EVENT_FIELDS)
    folder = f"{scratch}/topic"
    publish_events(events, format="parquet", path=folder)
    messages = spark.read.parquet(folder)
    assert messages.schema.simpleString() == "struct<key:binary,value:binary>"
    back = bronze_from_records(messages).select(*EVENT_FIELDS)
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0


# Payloads made up for the test: valid JSON values of the wrong type, and text that is not one object.
@pytest.mark.parametrize(
    "payload, status, price",
    [
        ('{"status":"completed","price":"NaN"}', "completed", None),
        ('{"status":"completed","price":"1.5"}', "completed", None),
        ('{"status":true,"price":1.5}', None, 1.5),
        ('{"status":"true","price":1.5}', "true", 1.5),
        ('{"status":{"a":1},"price":2}', None, 2.0),
        ('{"status":["x"],"price":2}', None, 2.0),
        ('{"status":"[x]","price":2}', "[x]", 2.0),
        ('{"status":7,"price":2}', "7", 2.0),
        (' {"status":"a","price":2}\n', "a", 2.0),
    ],
)
def test_mistyped_fields_are_null_and_the_others_survive(spark, payload, status, price):
    df = spark.createDataFrame([(payload,)], "t string")
    row = df.select(parse_event("t").alias("e"), is_json_object("t").alias("ok")).first()
    assert (row["e"]["status"], row["e"]["price"], row["ok"]) == (status, price, True)


@pytest.mark.parametrize(
    "payload",
    ['{"status":"a"} xyz', '{"status":"a"}{"status":"b"}', '{"status":"a"},{"status":"b"}', '{"status":"a"}]', "{'status':'a'}", "", "null", "[]"],
)
def test_text_that_is_not_one_object_gives_no_event(spark, payload):
    df = spark.createDataFrame([(payload,)], "t string")
    row = df.select(parse_event("t")["status"].alias("status"), is_json_object("t").alias("ok")).first()
    assert (row["status"], row["ok"]) == (None, False)
