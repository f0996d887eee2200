"""The 35 data checks of the ED model and their report.

27 not-null checks (raw 7, staged 7, dimension 1, event fact 8, attendance
fact 4), 4 uniqueness checks, 2 non-empty checks, discharge order and future
recorded times. Four not-null checks only warn: ``patient_key`` and
``patient_sk`` on both facts. Failures are reported, not raised, unless the
caller asks for strict mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.timestamps import ntz_literal
from wardline.operators.quality import (
    duplicate_keys,
    empty_relations,
    finish_report,
    null_counts,
    report_rows,
    violations,
)
from wardline.schemas import FACT_EVENT_FIELDS

NOT_NULL = {
    "ed_raw": [
        "event_id",
        "attendance_id",
        "patient_id",
        "event_type",
        "event_ts",
        "recorded_ts",
        "source_system",
    ],
    "stg_ed_events": [
        "event_id",
        "attendance_id",
        "patient_key",
        "event_type",
        "event_ts",
        "recorded_ts",
        "source_system",
    ],
    "dim_patient": ["patient_sk"],
    "fact_ed_events": list(FACT_EVENT_FIELDS),
    "fact_ed_attendances": ["attendance_id", "source_system", "patient_key", "patient_sk"],
}

WARN_ONLY = {
    ("fact_ed_events", "patient_key"),
    ("fact_ed_events", "patient_sk"),
    ("fact_ed_attendances", "patient_key"),
    ("fact_ed_attendances", "patient_sk"),
}

UNIQUE = [
    ("stg_ed_events", "event_id"),
    ("dim_patient", "patient_sk"),
    ("fact_ed_events", "event_id"),
    ("fact_ed_attendances", "attendance_id"),
]

FACTS = ["fact_ed_events", "fact_ed_attendances"]


def severity(relation: str, column: str | None) -> str:
    return "warn" if (relation, column) in WARN_ONLY else "error"


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count of each of the 27 checked columns (text 'None'/'nan' are values)."""
    parts = [
        null_counts(
            tables[rel], rel, cols, {c: severity(rel, c) for c in cols}
        )
        for rel, cols in NOT_NULL.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated non-null key values of the four keyed relations."""
    parts = [duplicate_keys(tables[rel], rel, col) for rel, col in UNIQUE]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per fact table that has no rows."""
    return empty_relations({rel: tables[rel] for rel in FACTS})


def check_discharge_order(attendances: DataFrame) -> DataFrame:
    """Attendances discharged before they arrived; equal times and nulls pass."""
    return violations(attendances, F.col("discharge_ts") < F.col("arrival_ts"))


def check_no_future_events(staged: DataFrame, as_of: str) -> DataFrame:
    """Staged events recorded after ``as_of``; ``event_ts`` is not checked."""
    return violations(staged, F.col("recorded_ts") > ntz_literal(as_of))


def check_report(tables: Mapping[str, DataFrame], as_of: str) -> DataFrame:
    """One status row per check; ``tables`` holds raw, staged and the three marts."""
    nulls = check_not_null(tables).select(
        F.lit("not_null").alias("check_name"),
        "relation",
        "column_name",
        "severity",
        F.col("null_count").alias("failures"),
    )
    entries = [nulls]
    for rel, col in UNIQUE:
        entries.append(
            report_rows("unique", rel, col, "error", duplicate_keys(tables[rel], rel, col))
        )
    for rel in FACTS:
        entries.append(
            report_rows("not_empty", rel, None, "error", empty_relations({rel: tables[rel]}))
        )
    entries.append(
        report_rows(
            "discharge_order",
            "fact_ed_attendances",
            None,
            "error",
            check_discharge_order(tables["fact_ed_attendances"]),
        )
    )
    entries.append(
        report_rows(
            "no_future_events",
            "stg_ed_events",
            None,
            "error",
            check_no_future_events(tables["stg_ed_events"], as_of),
        )
    )
    return finish_report(entries)
