"""Column functions: payload decoding, time reading and measure rules."""

from ridelake.functions.measures import (
    completion_rate,
    price_bucket,
    status_flag,
    status_flag_or_zero,
)
from ridelake.functions.messages import (
    decode_payload,
    encode_event,
    flatten_event,
    is_json_object,
    parse_event,
    payload_problem,
)
from ridelake.functions.times import (
    delay_seconds,
    duration_minutes,
    duration_seconds,
    event_hour,
    parse_time,
    parse_times,
    ride_date,
)

__all__ = [
    "completion_rate",
    "decode_payload",
    "delay_seconds",
    "duration_minutes",
    "duration_seconds",
    "encode_event",
    "event_hour",
    "flatten_event",
    "is_json_object",
    "parse_event",
    "parse_time",
    "parse_times",
    "payload_problem",
    "price_bucket",
    "ride_date",
    "status_flag",
    "status_flag_or_zero",
]
