"""Column expressions shared by the batch and speed layers."""

from meterline.functions.decode import decode_frame, decode_value, is_json_object
from meterline.functions.timecols import (
    bucket_start, calendar_parts, hour_parts, parse_hour, with_calendar,
)

__all__ = [
    "decode_frame", "decode_value", "is_json_object", "bucket_start", "calendar_parts",
    "hour_parts", "parse_hour", "with_calendar",
]
