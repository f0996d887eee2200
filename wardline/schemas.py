"""Record layouts shared by every stage of the pipeline.

All timestamps are ``timestamp_ntz`` holding UTC wall-clock time with microsecond
precision. Column order is part of each layout: writers select columns by name in
exactly this order so appends never depend on the order of an upstream frame.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields every event carries, in delivery order.
EVENT_FIELDS = [
    "event_id",
    "attendance_id",
    "patient_id",
    "event_type",
    "event_ts",
    "recorded_ts",
    "source_system",
    "patient_name",
]

TIME_FIELDS = ["event_ts", "recorded_ts"]
TEXT_FIELDS = [c for c in EVENT_FIELDS if c not in TIME_FIELDS]

# The six event types producers may send, exactly as spelled by them.
EVENT_TYPES = [
    "ARRIVAL",
    "TRIAGE_COMPLETED",
    "CLINICAL_REVIEW_STARTED",
    "DISCHARGE_HOME",
    "TRANSFER_TO_WARD",
    "LEFT_WITHOUT_BEING_SEEN",
]

# Milestone name -> the event type that sets it. Only a home discharge sets the
# discharge milestone; the other two ways of leaving are ignored by default.
MILESTONES = {
    "arrival": "ARRIVAL",
    "triage": "TRIAGE_COMPLETED",
    "review": "CLINICAL_REVIEW_STARTED",
    "discharge": "DISCHARGE_HOME",
}

# Event types that end an attendance when every way of leaving counts.
DISCHARGE_TYPES = ["DISCHARGE_HOME", "TRANSFER_TO_WARD", "LEFT_WITHOUT_BEING_SEEN"]

# Systems that send synthetic traffic rather than real attendances.
TEST_SYSTEMS = ["QA_HARNESS", "SYNTH_LOAD"]

# Columns the loader adds when it appends converted rows to the raw table.
LINEAGE_FIELDS = ["source_filename", "ingestion_ts"]
RAW_FIELDS = EVENT_FIELDS + LINEAGE_FIELDS

# Zero-padded date of the conversion run, used as folder partitions.
DATE_PARTS = ["year", "month", "day"]

STAGED_FIELDS = [
    "event_id",
    "attendance_id",
    "patient_key",
    "event_type",
    "event_ts",
    "recorded_ts",
    "source_system",
    "patient_name",
]

DIM_PATIENT_FIELDS = ["patient_sk", "patient_key", "patient_name", "from_dttm", "to_dttm"]

FACT_EVENT_FIELDS = [
    "event_id",
    "attendance_id",
    "patient_key",
    "event_type",
    "event_ts",
    "recorded_ts",
    "source_system",
    "patient_sk",
]

FACT_ATTENDANCE_FIELDS = [
    "attendance_id",
    "source_system",
    "arrival_ts",
    "review_ts",
    "triage_ts",
    "discharge_ts",
    "arrival_to_review_mins",
    "arrival_to_triage_mins",
    "arrival_to_discharge_mins",
    "patient_key",
    "patient_sk",
]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Every field of a delivered JSON line read as text: ids such as "007" must not
# be inferred as numbers, and a bad time must survive to be quarantined.
EVENT_TEXT_SCHEMA = _struct([(c, T.StringType()) for c in EVENT_FIELDS])

EVENT_SCHEMA = _struct(
    [(c, T.TimestampNTZType() if c in TIME_FIELDS else T.StringType()) for c in EVENT_FIELDS]
)

RAW_SCHEMA = _struct(
    [(f.name, f.dataType) for f in EVENT_SCHEMA.fields]
    + [("source_filename", T.StringType()), ("ingestion_ts", T.TimestampNTZType())]
)

LANDING_LINE_SCHEMA = _struct(
    [
        ("file_path", T.StringType()),
        ("line_no", T.LongType()),
        ("landed_ts", T.TimestampNTZType()),
        ("line", T.StringType()),
    ]
)

LEDGER_SCHEMA = _struct([("filepath", T.StringType())])
