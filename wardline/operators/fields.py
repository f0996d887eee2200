"""Which fields delivered JSON really has, at any depth and of any type.

Conversion reads the declared fields and ignores the rest, so a producer who renames a
field or sends a number for a text goes unnoticed until rows are missing. JSON can nest
to any depth, which no fixed schema covers: each line is walked by a small function,
and its findings are counted by Spark.
"""

from __future__ import annotations

import json
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from wardline.operators.validate import parse_event_json
from wardline.schemas import EVENT_FIELDS

_FOUND = T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("json_type", T.StringType())]))
_ARROW_FOUND = pa.list_(pa.struct([("field", pa.string()), ("json_type", pa.string())]))


def json_type(value: Any) -> str:
    """The JSON type of a decoded value."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    return {str: "string", dict: "object", list: "array"}.get(type(value), "number")


def fields_of(line: str) -> list[dict[str, str]]:
    """The fields of an object and of the objects in it, each once with each of its types.

    A field inside another is named by its path, joined with dots. Arrays aren't
    entered. A declared event field that the line lacks has the type 'absent'.
    """
    # Numbers of any length are only told apart from other types, never computed with.
    top = json.loads(line, strict=False, parse_int=float)
    found = {(name, "absent"): None for name in EVENT_FIELDS if name not in top}
    waiting = [("", top)]
    while waiting:
        prefix, parent = waiting.pop()
        for key, value in parent.items():
            found[prefix + key, json_type(value)] = None
            if isinstance(value, dict):
                waiting.append((f"{prefix}{key}.", value))
    return [{"field": _storable(field), "json_type": kind} for field, kind in found]


def _storable(text: str) -> str:
    """Half of a surrogate pair, which JSON may escape alone, has no UTF-8 form and becomes '?'."""
    return text.encode("utf-8", "replace").decode("utf-8")


@arrow_udf(_FOUND)
def _fields(lines: pa.Array) -> pa.Array:
    return pa.array([fields_of(line) if line is not None else [] for line in lines.to_pylist()], type=_ARROW_FOUND)


def field_inventory(lines: DataFrame) -> DataFrame:
    """Per field and JSON type: how many lines and files have it, and when they landed.

    ``lines`` have ``file_path``, ``landed_ts`` and ``line``; malformed ones don't count.
    ``declared`` marks the event fields, whose ``lines`` add up to all lines that count.
    """
    _, malformed = parse_event_json("line")
    whole = lines.select("file_path", "landed_ts", F.when(~malformed, F.col("line")).alias("line"))
    found = whole.select("file_path", "landed_ts", F.inline(_fields("line")))
    # Counted by file first, so that no task has to tell the files of a common field apart.
    by_file = found.groupBy("field", "json_type", "file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.min("landed_ts").alias("first"), F.max("landed_ts").alias("last")
    )
    return by_file.groupBy("field", "json_type").agg(
        F.col("field").isin(EVENT_FIELDS).alias("declared"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("files"),
        F.min("first").alias("first_landed_ts"),
        F.max("last").alias("last_landed_ts"),
    )
