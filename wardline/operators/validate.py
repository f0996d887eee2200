"""Parsing and validating delivered JSON lines.

A landed line is parsed with an explicit all-text schema, so ids such as "007"
keep their text and a bad time survives long enough to be reported. Times are
then coerced strictly (see :func:`wardline.functions.parse_event_time`), and a
line is valid only when every required field is present after coercion.
Rejected lines keep their original text and the list of reasons, so they can be
repaired and replayed later.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.timestamps import parse_event_time
from wardline.schemas import EVENT_FIELDS, EVENT_TEXT_SCHEMA, EVENT_TYPES, TEXT_FIELDS, TIME_FIELDS

MALFORMED = "malformed_json"
# A line is parsed as the first of two elements. Anything after its object would
# then change the number of elements or hide the last, or isn't JSON at all.
_END = ',{"event_id":"end"}]'
_PARSE_SCHEMA = T.ArrayType(EVENT_TEXT_SCHEMA)
# Strict JSON: no single quotes and no NaN/Infinity, which plain JSON forbids.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_event_json(line: Column | str) -> tuple[Column, Column]:
    """Return ``(fields, malformed)`` for one JSON line.

    ``fields`` is a struct of the eight event fields as text: a JSON string
    gives its decoded value, a number, boolean, object or array its JSON text,
    and null or absent gives null; other keys are ignored. ``malformed`` is
    true when the line is not one complete JSON object.
    """
    text = F.col(line) if isinstance(line, str) else line
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(_END)), _PARSE_SCHEMA, _JSON_OPTIONS)
    first, last = F.get(parsed, F.lit(0)), F.get(parsed, F.lit(1))
    complete = (
        text.rlike(r"^[ \t\r\n]*\{")
        & (F.size(parsed) == 2)
        & first.isNotNull()
        & last.getField("event_id").eqNullSafe("end")
    )
    malformed = ~F.coalesce(complete, F.lit(False))
    fields = F.struct(*[first.getField(c).alias(c) for c in EVENT_FIELDS])
    return fields, malformed


def scan_json_lines(lines: DataFrame, keep: Sequence[str] = ("file_path", "line_no")) -> DataFrame:
    """Lines parsed into ``keep``, the eight text fields and ``malformed``.

    A malformed line gives eight nulls. Nothing is trimmed or case-mapped.
    """
    fields, malformed = parse_event_json("line")
    parsed = lines.select(*keep, "line", fields.alias("_f"), malformed.alias("malformed"))
    return parsed.select(
        *keep,
        *[F.when(~F.col("malformed"), F.col(f"_f.{c}")).alias(c) for c in EVENT_FIELDS],
        "malformed",
        "line",
    )


def coerce_times(df: DataFrame, parsers: Mapping[str, Column] | None = None) -> DataFrame:
    """Replace the text times with UTC ``timestamp_ntz`` values, null when unparseable.

    ``parsers`` may override the expression used for a time field.
    """
    parsers = dict(parsers or {})
    return df.withColumns(
        {c: parsers.get(c, parse_event_time(F.col(c))) for c in TIME_FIELDS}
    )


def quarantine_reasons(
    required: Sequence[str] = tuple(EVENT_FIELDS),
    max_bytes: int | None = None,
    malformed: str = "malformed",
) -> Column:
    """Reasons a coerced line is rejected, in field order; empty when it is valid.

    A malformed line gives ``['malformed_json']``. Otherwise each required
    field that is null adds its name. With ``max_bytes`` a text field whose
    UTF-8 encoding is longer adds ``<field>_too_long`` instead. An empty string
    is not null.
    """
    per_field = []
    for c in EVENT_FIELDS:
        reason = F.when(F.col(c).isNull(), F.lit(c)) if c in required else None
        if max_bytes is not None and c in TEXT_FIELDS:
            too_long = F.when(F.octet_length(F.col(c)) > max_bytes, F.lit(f"{c}_too_long"))
            reason = too_long if reason is None else F.coalesce(reason, too_long)
        if reason is not None:
            per_field.append(reason)
    found = F.array_compact(F.array(*per_field)) if per_field else F.array().cast("array<string>")
    return F.when(F.col(malformed), F.array(F.lit(MALFORMED))).otherwise(found)


def validate_lines(
    lines: DataFrame,
    keep: Sequence[str] = ("file_path", "line_no"),
    required: Sequence[str] = tuple(EVENT_FIELDS),
    max_bytes: int | None = None,
    parsers: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Parse, coerce and judge every line in one narrow pass (no shuffle).

    Output: ``keep``, the eight coerced fields, the eight fields as text
    (``text_<field>``), ``raw_line``, ``valid`` and ``reasons``.
    """
    scanned = scan_json_lines(lines, keep)
    texted = scanned.withColumns({f"text_{c}": F.col(c) for c in EVENT_FIELDS})
    coerced = coerce_times(texted, parsers)
    reasons = quarantine_reasons(required, max_bytes)
    judged = coerced.withColumn("reasons", reasons)
    return judged.select(
        *keep,
        *EVENT_FIELDS,
        *[f"text_{c}" for c in EVENT_FIELDS],
        F.col("line").alias("raw_line"),
        (F.size("reasons") == 0).alias("valid"),
        "reasons",
    )


def unknown_event_types(scanned: DataFrame, keep: Sequence[str] = ("file_path", "line_no")) -> DataFrame:
    """Parsed lines whose type is null or not exactly one of the six known types."""
    ok = F.col("event_type").isin(EVENT_TYPES)
    return scanned.where(~F.col("malformed") & (F.col("event_type").isNull() | ~ok)).select(
        *keep, "event_type"
    )
