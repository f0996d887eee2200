"""Producing events: envelope business fields and publish them as JSON lines.

The producer side of the pipeline. Business fields get a fresh random id and
the publish time as ``recorded_ts``; rows whose type is not exactly one of the
six known types are kept apart instead of being sent. Events land as UTF-8
JSON lines under ``year=/month=/day=`` folders of the delivery date, the
layout the converter reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.timestamps import date_parts, iso_text, utc_now
from wardline.schemas import DATE_PARTS, EVENT_FIELDS, EVENT_TYPES
from wardline.sources.sinks import write_json_lines

BUSINESS_FIELDS = ["attendance_id", "patient_id", "event_type", "event_ts", "source_system", "patient_name"]


def unknown_type_rows(fields: DataFrame) -> DataFrame:
    """Rows that would be refused: type null or not exactly one of the six (case-sensitive)."""
    return fields.where(F.col("event_type").isNull() | ~F.col("event_type").isin(EVENT_TYPES))


def build_envelopes(fields: DataFrame) -> DataFrame:
    """Accepted rows as eight text fields plus the delivery date parts.

    ``event_id`` is a new random UUID, ``event_ts`` ISO text (fraction only
    when not zero) and ``recorded_ts`` the publish instant in UTC with
    '+00:00'.
    """
    now = utc_now()
    accepted = fields.where(F.col("event_type").isin(EVENT_TYPES))
    parts = date_parts(now)
    return accepted.select(
        F.expr("uuid()").alias("event_id"),
        F.col("attendance_id").cast("string"),
        F.col("patient_id").cast("string"),
        F.col("event_type").cast("string"),
        iso_text("event_ts").alias("event_ts"),
        F.concat(iso_text(now), F.lit("+00:00")).alias("recorded_ts"),
        F.col("source_system").cast("string"),
        F.col("patient_name").cast("string"),
        *[parts[p].alias(p) for p in DATE_PARTS],
    )


def publish_json_lines(envelopes: DataFrame, landing_root: str) -> None:
    """Append the events as JSON lines under the delivery-date folders."""
    write_json_lines(envelopes.select(*EVENT_FIELDS, *DATE_PARTS), landing_root, DATE_PARTS)


PUBLISHED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EVENT_FIELDS + DATE_PARTS])


def read_published(spark: SparkSession, landing_root: str) -> DataFrame:
    """Read published JSON lines back, every field and date part as text."""
    return spark.read.schema(PUBLISHED_SCHEMA).json(landing_root).select(*EVENT_FIELDS, *DATE_PARTS)
