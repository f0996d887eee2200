"""Column expressions for event times.

Everything here works on ``timestamp_ntz`` values that hold UTC and never
consults the session time zone, so results do not move across daylight-saving
changes or between clusters configured differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date-time as producers send it: date, 'T' or a blank, time with an
# optional 1-6 digit fraction, then optionally 'Z' or a +hh:mm / -hh:mm offset.
ISO_DATETIME = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)"
    r"(Z|([+-])(\d{2}):(\d{2}))?\z"
)

# Day-first text written by some wards, 'DD/MM/YYYY hh:mm', read as UTC.
DAY_FIRST_MINUTE = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})\z"

_ORIGIN = "timestamp_ntz'0001-01-01 00:00:00'"
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"

# End of time used for open intervals.
OPEN_END = "9999-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Strictly parse ISO-8601 text to a UTC ``timestamp_ntz``; anything else is null.

    Time-only text, empty text, junk and impossible dates or times give null. An
    offset is subtracted to reach UTC and no zone means the text is already UTC.
    """
    s = _col(text)
    ok = s.rlike(ISO_DATETIME)
    local = F.concat_ws(
        " ", F.regexp_extract(s, ISO_DATETIME, 1), F.regexp_extract(s, ISO_DATETIME, 2)
    ).try_cast("timestamp_ntz")
    sign = F.when(F.regexp_extract(s, ISO_DATETIME, 4) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(s, ISO_DATETIME, 5)
    minutes = F.regexp_extract(s, ISO_DATETIME, 6)
    has_offset = hours != ""
    offset_ok = ~has_offset | ((hours.cast("int") <= 23) & (minutes.cast("int") <= 59))
    offset_minutes = F.when(
        has_offset, sign * (hours.cast("int") * 60 + minutes.cast("int"))
    ).otherwise(F.lit(0))
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes)
    return F.when(ok & offset_ok, utc)


def parse_day_first_minute(text: Column | str) -> Column:
    """Parse 'DD/MM/YYYY hh:mm' text as a UTC time; null if it is not that form."""
    s = _col(text)
    iso = F.format_string(
        "%s-%s-%s %s:%s:00",
        F.regexp_extract(s, DAY_FIRST_MINUTE, 3),
        F.regexp_extract(s, DAY_FIRST_MINUTE, 2),
        F.regexp_extract(s, DAY_FIRST_MINUTE, 1),
        F.regexp_extract(s, DAY_FIRST_MINUTE, 4),
        F.regexp_extract(s, DAY_FIRST_MINUTE, 5),
    )
    return F.when(s.rlike(DAY_FIRST_MINUTE), iso.try_cast("timestamp_ntz"))


def minute_number(ts: Column | str) -> Column:
    """Whole minutes from a fixed origin to ``ts``, seconds dropped."""
    return F.expr(
        f"cast(cast({_sql(ts)} - {_ORIGIN} as interval minute) as bigint)"
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Signed count of minute boundaries crossed from ``start`` to ``end``.

    10:00:59 to 10:01:00 is 1 and the reverse is -1; null if either end is null.
    """
    return minute_number(end) - minute_number(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double, fractions kept, negative if end is first."""
    return F.expr(
        f"cast(cast(cast({_sql(end)} - {_sql(start)} as interval second) as decimal(24,6)) as double)"
    )


def utc_now() -> Column:
    """The query's current instant as a UTC ``timestamp_ntz``, whatever the session zone."""
    return F.expr(
        f"{_EPOCH} + make_dt_interval(0, 0, 0, unix_micros(current_timestamp()) / 1000000)"
    )


def ntz_literal(text: str) -> Column:
    """A ``timestamp_ntz`` literal from 'YYYY-MM-DD hh:mm:ss[.ffffff]' text."""
    return F.lit(text).cast("timestamp_ntz")


def iso_text(ts: Column | str) -> Column:
    """'YYYY-MM-DDThh:mm:ss', plus '.ffffff' when the microseconds are not zero.

    Built from the zone-free text form of ``timestamp_ntz`` so a wall-clock time
    that falls in a daylight-saving gap of the session zone is never shifted.
    """
    text = _col(ts).cast("timestamp_ntz").cast("string")
    base = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8))
    fraction = F.regexp_extract(text, r"\.(\d+)$", 1)
    return F.when(text.isNull(), F.lit(None).cast("string")).when(
        fraction == "", base
    ).otherwise(F.concat(base, F.lit("."), F.rpad(fraction, 6, "0")))


def hour_floor(ts: Column | str) -> Column:
    """The start of the UTC hour holding ``ts``, as ``timestamp_ntz``, zone-free."""
    text = _col(ts).cast("timestamp_ntz").cast("string")
    return F.concat(F.substring(text, 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def hours_spanned(start: Column | str, end: Column | str) -> Column:
    """Every hour start from the hour of ``start`` to the hour of ``end``; empty if end is first."""
    first, last = hour_floor(start), hour_floor(end)
    return F.when(
        last >= first, F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))
    ).otherwise(F.array().cast("array<timestamp_ntz>"))


def date_parts(ts: Column | str) -> dict[str, Column]:
    """Zero-padded year, month and day text of a timestamp or date, zone-free."""
    text = _col(ts).cast("string")
    return {
        "year": F.substring(text, 1, 4),
        "month": F.substring(text, 6, 2),
        "day": F.substring(text, 9, 2),
    }


def _sql(c: Column | str) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass a column name to SQL-built expressions")
