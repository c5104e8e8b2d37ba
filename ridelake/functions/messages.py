"""Ride event messages: payload bytes to typed fields, and back.

Parsing is permissive and never drops a record.  A payload that is NULL,
empty, cut off, not a JSON object, or led by a byte-order mark becomes a row
whose nine fields are all NULL; a missing, ``null`` or mistyped field is NULL
while the other fields survive.  Field names are case-sensitive and extra
fields are ignored.  String fields take strings or a number's text; double
fields take JSON numbers (``NaN`` included) but not quoted numbers.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.schemas import EVENT_FIELDS, EVENT_SCHEMA

# Why a payload yields no event object; NULL means it does.
PAYLOAD_NULL = "null"
PAYLOAD_EMPTY = "empty"
PAYLOAD_MALFORMED = "malformed"

# A whole JSON string, and what marks it: a letter after its opening quote.
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_STRING_MARK = "s"

# A double field the JSON writer emitted as a quoted non-finite value; the
# leading brace or comma rules out text inside a string, where quotes are escaped.
_QUOTED_NON_FINITE = r'([{,])("(?:distance_km|price)"):"(NaN|Infinity|-Infinity)"'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value: Column | str) -> Column:
    """Message bytes to text: UTF-8, each invalid byte sequence becoming U+FFFD.

    NULL stays NULL and zero bytes give the empty string; nothing is trimmed.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def _read_object(text: Column, schema: T.DataType, take: Callable[[Column], Column]) -> Column:
    """``take`` of the one JSON object that ``text`` holds, or NULL if it holds anything else.

    The parser ignores what follows a complete value, so the text is read as the
    first of two array elements, the second being ``null``: trailing text, a
    second object or a surplus bracket then breaks the array or its length.
    """
    listed = F.from_json(
        F.concat(F.lit("["), text, F.lit(",null]")), T.ArrayType(schema), {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    )
    # The lambda binds the parsed value, so the text is parsed once.
    single = lambda rows: F.when((F.size(rows) == 2) & F.get(rows, F.lit(1)).isNull(), take(F.get(rows, F.lit(0))))
    return F.get(F.transform(F.array(listed), single), F.lit(0))


def _typed(text: Column, event: Column, field: T.StructField) -> Column:
    """A parsed field, or NULL where the parser converted a value of another type.

    The text is searched only where the value looks converted: a number that is
    not finite may have been quoted, and text may have been a boolean, an object
    or an array.
    """
    value, name = event[field.name], re.escape(field.name)
    if isinstance(field.dataType, T.DoubleType):
        odd = F.isnan(value) | (F.abs(value) == float("inf"))
        other = text.rlike(rf'"{name}"\s*:\s*"')
    elif isinstance(field.dataType, T.StringType):
        odd = value.isin("true", "false") | F.substring(value, 1, 1).isin("{", "[")
        other = text.rlike(rf'"{name}"\s*:\s*[tf{{\[]')
    else:
        return value
    return F.when(~F.coalesce(odd, F.lit(False)), value).when(~other, value)


def parse_event(text: Column | str, schema: T.StructType = EVENT_SCHEMA) -> Column:
    """JSON text to a struct of the event fields, permissively."""
    text = _col(text)
    fields = lambda event: F.struct(*[_typed(text, event, f).alias(f.name) for f in schema])
    return _read_object(text, schema, lambda event: F.when(event.isNotNull(), fields(event)))


def flatten_event(df: DataFrame, column: str, fields=EVENT_FIELDS) -> DataFrame:
    """Expand an event struct into its fields and drop every other column."""
    return df.select(*[F.col(f"{column}.{name}").alias(name) for name in fields])


def event_fields(text: Column | str, schema: T.StructType = EVENT_SCHEMA) -> Column:
    """JSON text to one column per event field; all are NULL if the text is no object.

    This is a generator, for use in ``select``.  Each text is parsed once, whatever is
    done with the fields: Spark copies an ordinary expression into every later filter
    and projection that uses it, but never a generator.
    """
    nothing = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    return F.inline(F.array(F.coalesce(parse_event(text, schema), nothing)))


def is_json_object(text: Column | str) -> Column:
    """True when the text is one complete JSON object (outer white space allowed).

    Read like :func:`parse_event`, so the two agree on what counts as an
    object.  NULL text gives NULL.
    """
    text = _col(text)
    # A string field accepts any value, so no field type makes an object look wrong.
    probe = T.StructType([T.StructField("ride_id", T.StringType())])
    found = _read_object(text, probe, lambda event: event.isNotNull())
    return F.when(text.isNotNull(), F.coalesce(found, F.lit(False)))


def typed_members(text: Column | str) -> Column:
    """The members of a JSON object as an array of ``field_name`` and ``json_type``; NULL for other text.

    Types are string, number (NaN and infinities included), boolean, object, array and
    null.  Of members with the same name, the last one counts.
    """
    # Read as text, "1" and 1 would look alike; every string in the object is marked first.
    marked = F.regexp_replace(_col(text), _JSON_STRING, f'"{_STRING_MARK}$1"')
    kind = lambda value: (
        F.when(value.isNull(), "null")
        .when(F.startswith(value, F.lit(_STRING_MARK)), "string")
        .when(value.isin("true", "false"), "boolean")
        .when(F.startswith(value, F.lit("{")), "object")
        .when(F.startswith(value, F.lit("[")), "array")
        .otherwise("number")
    )
    member = lambda entry: F.struct(
        F.substring(entry["key"], F.lit(2), F.length(entry["key"])).alias("field_name"), kind(entry["value"]).alias("json_type")
    )

    def last_ones(entries: Column) -> Column:
        names = F.transform(entries, lambda e: e["key"])
        later = lambda e, i: F.array_position(F.reverse(names), e["key"]) == F.size(names) - i
        repeats = F.size(F.array_distinct(names)) < F.size(names)
        return F.when(repeats, F.filter(entries, later)).otherwise(entries)

    take = lambda members: F.when(members.isNotNull(), F.transform(last_ones(F.map_entries(members)), member))
    return _read_object(marked, T.MapType(T.StringType(), T.StringType()), take)


def payload_problem(value: Column | str) -> Column:
    """Why a payload yields no event: 'null', 'empty', 'malformed', or NULL if it is fine."""
    raw = _col(value)
    return (
        F.when(raw.isNull(), F.lit(PAYLOAD_NULL))
        .when(F.length(raw) == 0, F.lit(PAYLOAD_EMPTY))
        .when(~is_json_object(decode_payload(raw)), F.lit(PAYLOAD_MALFORMED))
    )


def encode_event(df: DataFrame, fields=EVENT_FIELDS) -> DataFrame:
    """Rows of the nine event fields to keyless UTF-8 JSON messages.

    Every field is written, a NULL as JSON ``null``; strings keep all Unicode
    and doubles are JSON numbers, NaN and infinities as the bare tokens the
    parser accepts (the JSON writer would quote them).  Time strings are passed
    through unchanged.
    """
    body = F.to_json(F.struct(*[F.col(n) for n in fields]), {"ignoreNullFields": "false"})
    body = F.regexp_replace(body, _QUOTED_NON_FINITE, "$1$2:$3")
    return df.select(F.lit(None).cast("binary").alias("key"), body.cast("binary").alias("value"))
