"""Column expressions shared by the operators.

All of them are built-in Spark expressions (whole-stage code generation,
no Python per row), except ``city_normal_form``, a vectorised pandas UDF
applied to distinct city spellings only. ``with_wire_event`` works on a
DataFrame so the JSON is parsed once per record.
"""

from ridewatch.functions.numeric import round_half_even
from ridewatch.functions.time import (
    epoch_seconds, iso_text, local_date, parse_iso_timestamp, utc_date,
    utc_hour, utc_hour_start, utc_wall_clock, week_start, weekday_iso,
)
from ridewatch.functions.wire import (
    decode_payload, encode_event_json, is_json_object, with_wire_event,
)

__all__ = [
    "round_half_even", "epoch_seconds",
    "iso_text", "local_date", "parse_iso_timestamp", "utc_date", "utc_hour",
    "utc_hour_start", "utc_wall_clock", "week_start", "weekday_iso",
    "decode_payload", "encode_event_json", "is_json_object", "with_wire_event",
]
