"""Message-based queries against plain-Python versions computed record by record."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from ridelake.plans import jobs
from ridelake.schemas import EVENT_FIELDS

from compare import rows_of

ISO = re.compile(r"\s*\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\s*")


@pytest.fixture(scope="module")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def records(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/ride_messages.parquet").collect()


def _text(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")


def _object(value):
    text = _text(value)
    if not text:
        return None
    try:
        parsed = json.loads(text)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _problem(value):
    if value is None:
        return "null"
    if len(value) == 0:
        return "empty"
    return None if _object(value) is not None else "malformed"


def _string_field(obj, name):
    v = obj.get(name)
    if isinstance(v, bool) or v is None:
        return None
    return v if isinstance(v, str) else str(v)


def _double_field(obj, name):
    v = obj.get(name)
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def _event(value):
    obj = _object(value) or {}
    return tuple(
        _double_field(obj, n) if n in ("distance_km", "price") else _string_field(obj, n)
        for n in EVENT_FIELDS
    )


def _time(text):
    if text is None or not ISO.fullmatch(text):
        return None
    text = text.strip().replace("Z", "+00:00")
    try:
        t = datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def test_parse_event_matches_a_record_by_record_parse(spark, odd_dir, records):
    got = jobs.parse_event_job(spark, odd_dir).collect()
    expected = [(r.partition, r.offset) + _event(r.value) for r in records]
    assert rows_of(got) == rows_of(expected)


def test_decode_payload_matches_python(spark, odd_dir, records):
    got = jobs.decode_payload_job(spark, odd_dir).collect()
    assert rows_of(got) == rows_of([(r.partition, r.offset, _text(r.value)) for r in records])


def test_quarantine_holds_every_record_without_an_object(spark, odd_dir, records):
    got = jobs.quarantine_malformed_messages_job(spark, odd_dir).collect()
    expected = [
        (r.partition, r.offset, r.timestamp, _text(r.value), _problem(r.value))
        for r in records
        if _problem(r.value) is not None
    ]
    assert {p for *_, p in expected} == {"null", "empty", "malformed"}
    assert rows_of(got) == rows_of(expected)


def test_parse_summary_counts_per_partition(spark, odd_dir, records):
    counts = defaultdict(Counter)
    for r in records:
        counts[r.partition][_problem(r.value)] += 1
    expected = [
        (p, sum(c.values()), c["null"] + c["empty"], c["malformed"], c[None]) for p, c in counts.items()
    ]
    got = jobs.message_parse_summary_job(spark, odd_dir).collect()
    assert rows_of(got) == rows_of(expected)


def test_late_arrivals_by_hour(spark, odd_dir, records):
    groups = defaultdict(list)
    for r in records:
        created = _time(_event(r.value)[EVENT_FIELDS.index("created_at")])
        if created is None:
            continue
        hour = created.replace(minute=0, second=0, microsecond=0)
        delay = r.timestamp - created
        micros = (delay.days * 86400 + delay.seconds) * 1_000_000 + delay.microseconds
        seconds = int(micros / 1_000_000) if micros >= 0 else -int(-micros // 1_000_000)
        late = (r.timestamp - hour).total_seconds() >= 3600
        groups[hour].append((late, seconds))
    expected = [
        (h, len(v), sum(1 for late, _ in v if late), max(s for _, s in v)) for h, v in groups.items()
    ]
    got = jobs.late_arrivals_by_hour_job(spark, odd_dir).collect()
    assert rows_of(got) == rows_of(expected)


def test_preview_bronze_has_ten_rows_of_the_bronze_schema(spark, odd_dir):
    got = jobs.preview_bronze_job(spark, odd_dir)
    assert len(got.columns) == 12 and got.count() == 10


def test_published_messages_are_one_per_event(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    messages = jobs.publish_events_job(spark, sf_dir).collect()
    events = spark.read.parquet(f"{sf_dir}/ride_events.parquet").collect()
    assert len(messages) == len(events)
    decoded = [json.loads(bytes(m.value).decode("utf-8")) for m in messages]
    assert all(m.key is None for m in messages)
    assert all(set(d) == set(EVENT_FIELDS) for d in decoded)

    def key(values):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in values)

    expected = Counter(key(tuple(e)) for e in events)
    published = Counter(key(tuple(d[n] for n in EVENT_FIELDS)) for d in decoded)
    assert published == expected
