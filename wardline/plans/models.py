"""The emergency-department model: staged events, patient history and two facts.

Each function maps DataFrames to a DataFrame with the documented columns in
order. Nothing here reads or writes storage; see :mod:`wardline.plans.jobs`
for the runs that materialize these relations.

Shuffles: staging groups by ``event_id`` (partial aggregation first), the
spine and the milestone roll-up group by attendance, and the patient history
and point-in-time lookups group by patient, busy patients also by time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.timestamps import minutes_between
from wardline.operators.latest import latest_of_types, latest_per_key
from wardline.operators.sequence import previous_value, segment_busy
from wardline.operators.temporal import as_of_join, scd2
from wardline.schemas import (
    DIM_PATIENT_FIELDS,
    DISCHARGE_TYPES,
    FACT_ATTENDANCE_FIELDS,
    FACT_EVENT_FIELDS,
    MILESTONES,
    RAW_FIELDS,
    STAGED_FIELDS,
    TEST_SYSTEMS,
)

# Winner order for a redelivered event: the latest recorded copy, then the
# later event time; the remaining columns settle exact ties.
DELIVERY_ORDER = ["recorded_ts", "event_ts"]
# Winner order among an attendance's candidate events for one milestone.
MILESTONE_ORDER = ["recorded_ts", "event_id"]
# Event-time order of one patient's events for the type-2 history.
_HISTORY_TIEBREAK = ["recorded_ts", "event_id"]


def normalize_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Staging's column mapping applied to every raw row, copies kept, with the columns ``keep`` as they are.

    ``patient_id`` becomes ``patient_key``; type and system are upper-cased and
    the name lower-cased with full Unicode case mapping; nothing is trimmed.
    """
    return raw.select(
        F.col("event_id").cast("string").alias("event_id"),
        F.col("attendance_id").cast("string").alias("attendance_id"),
        F.col("patient_id").cast("string").alias("patient_key"),
        F.upper(F.col("event_type").cast("string")).alias("event_type"),
        F.col("event_ts").cast("timestamp_ntz").alias("event_ts"),
        F.col("recorded_ts").cast("timestamp_ntz").alias("recorded_ts"),
        F.upper(F.col("source_system").cast("string")).alias("source_system"),
        F.lower(F.col("patient_name").cast("string")).alias("patient_name"),
        *keep,
    )


def stg_ed_events(raw: DataFrame) -> DataFrame:
    """One normalized row per ``event_id``, the latest recorded delivery winning."""
    return latest_per_key(normalize_events(raw), ["event_id"], DELIVERY_ORDER, STAGED_FIELDS)


def dedup_latest(raw: DataFrame) -> DataFrame:
    """The winning raw row per ``event_id`` with all ten raw columns unchanged."""
    return latest_per_key(raw.select(*RAW_FIELDS), ["event_id"], DELIVERY_ORDER, RAW_FIELDS)


def exclude_test_data(staged: DataFrame, systems: list[str] | None = None) -> DataFrame:
    """Staged events not sent by test systems; applied after deduplication."""
    return staged.where(~F.col("source_system").isin(systems or TEST_SYSTEMS))


def dim_patient(staged: DataFrame, null_safe: bool = False) -> DataFrame:
    """Type-2 patient history over every staged event, in event-time order."""
    versions = scd2(
        staged, "patient_key", "patient_name", "event_ts", _HISTORY_TIEBREAK, null_safe=null_safe
    )
    return versions.select(*DIM_PATIENT_FIELDS)


def scd2_current_flag(dim: DataFrame) -> DataFrame:
    """The dimension plus ``is_current``: true exactly for the open version."""
    return dim.withColumn("is_current", F.col("to_dttm").isNull())


def patient_name_changes(staged: DataFrame) -> DataFrame:
    """The staged events that open a patient version: where the name changes."""
    order = ["event_ts", *_HISTORY_TIEBREAK]
    rows = staged.select("event_id", "patient_key", "patient_name", "event_ts", "recorded_ts")
    seg = segment_busy(rows, ["patient_key"], "event_ts")
    scanned = previous_value(
        seg, ["patient_key"], order, F.struct(F.col("patient_name").alias("a")), "_prev", False
    )
    prev = F.col("_prev.a")
    opens = F.col("_prev").isNull() | prev.isNull() | (
        F.col("patient_name").isNotNull() & (F.col("patient_name") != prev)
    )
    return scanned.where(opens).select(
        "event_id", "patient_key", "patient_name", F.col("event_ts").alias("from_dttm")
    )


def fact_ed_events(staged: DataFrame, dim: DataFrame, half_open: bool = False) -> DataFrame:
    """Every staged event with the patient version in force at its ``event_ts``."""
    facts = staged.select(*[c for c in FACT_EVENT_FIELDS if c != "patient_sk"])
    joined = as_of_join(facts, dim, "patient_key", "event_ts", ["patient_sk"], half_open=half_open)
    return joined.select(*FACT_EVENT_FIELDS)


def attendance_spine(staged: DataFrame) -> DataFrame:
    """Distinct (attendance, source system, patient) triples over all event types."""
    return staged.select("attendance_id", "source_system", "patient_key").distinct()


def milestone_pivot(staged: DataFrame, modified: bool = False) -> DataFrame:
    """Per attendance, ``event_ts`` of the latest recorded event of each milestone type.

    With ``modified`` each milestone also gets ``<name>_modified_ts``, the
    ``recorded_ts`` of the same winning event.
    """
    wide = latest_of_types(
        staged,
        "attendance_id",
        "event_type",
        MILESTONES,
        MILESTONE_ORDER,
        "event_ts",
        carry=["recorded_ts"] if modified else [],
    )
    return wide.select(
        "attendance_id",
        *[F.col(m).alias(f"{m}_ts") for m in MILESTONES],
        *[F.col(f"{m}_recorded_ts").alias(f"{m}_modified_ts") for m in MILESTONES if modified],
    )


def latest_milestone(staged: DataFrame, event_type: str, name: str) -> DataFrame:
    """Per attendance having one, ``event_ts`` of its latest recorded ``event_type`` event."""
    wide = latest_of_types(
        staged.where(F.col("event_type") == event_type),
        "attendance_id",
        "event_type",
        {name: event_type},
        MILESTONE_ORDER,
        "event_ts",
    )
    return wide.select("attendance_id", name)


def discharge_any_method(staged: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Per attendance with any way of leaving: the latest recorded one's time and type."""
    wanted = types or DISCHARGE_TYPES
    wide = latest_of_types(
        staged.where(F.col("event_type").isin(wanted)),
        "attendance_id",
        "event_type",
        {"discharge": wanted},
        MILESTONE_ORDER,
        "event_ts",
        carry=["event_type"],
    )
    return wide.select(
        "attendance_id",
        F.col("discharge").alias("discharge_ts"),
        F.col("discharge_event_type").alias("discharge_method"),
    )


def fact_ed_attendances(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per spine triple: latest milestones, minute waits, patient version at arrival."""
    wide = attendance_spine(staged).join(milestone_pivot(staged), "attendance_id", "left")
    waits = wide.select(
        "attendance_id",
        "source_system",
        "arrival_ts",
        "review_ts",
        "triage_ts",
        "discharge_ts",
        minutes_between("arrival_ts", "review_ts").alias("arrival_to_review_mins"),
        minutes_between("arrival_ts", "triage_ts").alias("arrival_to_triage_mins"),
        minutes_between("arrival_ts", "discharge_ts").alias("arrival_to_discharge_mins"),
        "patient_key",
    )
    joined = as_of_join(waits, dim, "patient_key", "arrival_ts", ["patient_sk"])
    return joined.select(*FACT_ATTENDANCE_FIELDS)
