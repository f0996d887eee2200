"""Scalar column expressions: event-time parsing, minute waits, surrogate keys."""

from wardline.functions.keys import NULL_TOKEN, surrogate_key
from wardline.functions.timestamps import (
    OPEN_END,
    date_parts,
    hour_floor,
    hours_spanned,
    iso_text,
    minute_number,
    minutes_between,
    ntz_literal,
    parse_day_first_minute,
    parse_event_time,
    seconds_between,
    utc_now,
)

__all__ = [
    "NULL_TOKEN",
    "OPEN_END",
    "date_parts",
    "hour_floor",
    "hours_spanned",
    "iso_text",
    "minute_number",
    "minutes_between",
    "ntz_literal",
    "parse_day_first_minute",
    "parse_event_time",
    "seconds_between",
    "surrogate_key",
    "utc_now",
]
