"""Reading event time strings and deriving durations, hours and days.

Event times arrive as ISO-8601 text.  Spark's own string-to-timestamp cast is
more liberal than ISO-8601: it takes a bare year, single-digit months and a
time with no date (which it places on today's date).  A regular expression
therefore decides what is readable, and only matching text reaches the cast.
The whole path is built-in expressions, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.schemas import TIME_FIELDS

# A date, optionally a time after "T" or a space (seconds and a fraction
# optional), optionally "Z" or a numeric offset; outer white space allowed.
ISO_TIMESTAMP_PATTERN = (
    r"^\s*\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\s*$"
)
_ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)$"
# The characters "\s" matches in the pattern above.
_WHITE_SPACE = " \t\n\r\f\u000b"

# A time of hours and minutes only.  The cast takes it on its own, but not before
# a zone.
_NO_SECONDS_PATTERN = r"(\d[T ]\d{2}:\d{2})(?![:\d])"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _session_zone() -> str | None:
    session = SparkSession.getActiveSession()
    return session.conf.get("spark.sql.session.timeZone") if session is not None else None


def _cast_time(text: Column) -> Column:
    """Text to a timestamp; seconds are added only where the plain cast fails."""
    complete = F.regexp_replace(text, _NO_SECONDS_PATTERN, "$1:00")
    return F.coalesce(text.try_cast("timestamp"), complete.try_cast("timestamp"))


def parse_time(
    text: Column | str,
    time_zone: str | None = "UTC",
    strict: bool = False,
    label: str | None = None,
) -> Column:
    """ISO-8601 text to a timestamp.

    An explicit "Z" or offset is honoured; text without one is read in
    ``time_zone`` (the session zone when ``None``).  A bare date is midnight.
    When the session zone is ``time_zone`` the expression is one pattern test
    and a cast; otherwise the zone is appended to zone-less text first.
    Unreadable or NULL text gives NULL, or with ``strict`` any present but
    unreadable text (the empty string included) fails the query.
    """
    raw = _col(text)
    readable = raw.rlike(ISO_TIMESTAMP_PATTERN)
    if time_zone is None or time_zone == _session_zone():
        # The cast reads text without an offset in the session zone already.
        parsed = F.when(readable, _cast_time(raw))
    else:
        trimmed = F.btrim(raw, F.lit(_WHITE_SPACE))
        with_time = F.when(
            F.length(trimmed) == 10, F.concat(trimmed, F.lit("T00:00:00"))
        ).otherwise(trimmed)
        with_zone = F.when(with_time.rlike(_ZONE_SUFFIX_PATTERN), with_time).otherwise(
            F.concat(with_time, F.lit(f" {time_zone}"))
        )
        parsed = F.when(readable, _cast_time(with_zone))
    if not strict:
        return parsed
    name = label or (text if isinstance(text, str) else "time")
    failure = F.raise_error(
        F.concat(
            F.lit(f"CAST_INVALID_INPUT: cannot read {name} value '"),
            raw,
            F.lit("' as an ISO-8601 timestamp"),
        )
    )
    return F.when(raw.isNotNull() & parsed.isNull(), failure.cast("timestamp")).otherwise(parsed)


def parse_times(
    df: DataFrame,
    columns: Iterable[str] = TIME_FIELDS,
    strict: bool = False,
    time_zone: str | None = "UTC",
) -> DataFrame:
    """Add ``<name>_ts`` for each time string column, keeping the strings."""
    return df.withColumns(
        {f"{c}_ts": parse_time(c, time_zone=time_zone, strict=strict, label=c) for c in columns}
    )


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole epoch seconds of the end minus those of the start.

    Each endpoint loses its fraction before the subtraction, so 10:00:00.9 to
    10:00:01.1 is one second while 10:00:00.1 to 10:00:00.9 is none.
    """
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Ride duration in minutes: ``duration_seconds / 60`` as a double."""
    return duration_seconds(start, end) / F.lit(60)


def event_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``; NULL stays NULL."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def ride_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``; NULL stays NULL."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def delay_seconds(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole seconds, truncated toward zero."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    whole = diff - diff % F.lit(_MICROS_PER_SECOND)
    return (whole / F.lit(_MICROS_PER_SECOND)).cast("long")
