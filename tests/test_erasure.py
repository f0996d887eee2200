"""Erasing patients removes exactly their rows, wherever their ids stand."""

from __future__ import annotations

import datetime as dt

from tests.conftest import assert_same_rows
from wardline.plans.erasure import erase_patients, store_tables
from wardline.plans.jobs import ed_marts
from wardline.schemas import DATE_PARTS, EVENT_FIELDS, EVENT_SCHEMA, LANDING_LINE_SCHEMA, RAW_SCHEMA
from wardline.session import new_work_dir
from wardline.sources.versions import published_tables, read_version

NOW = dt.datetime(2026, 3, 1)


def event(name, attendance, patient, label="ann"):
    return (name, attendance, patient, "ARRIVAL", NOW, NOW, "S", label)


def test_rows_go_from_every_table(spark):
    # Patients and lines made up for the test; P7 is to be erased.
    raw = [
        event("e1", "A1", "P7"), event("e1", "A1", "P7"), event("e2", "A1", "nan"), event("e3", "A1", "P8"), event("e4", "A2", "None"),
        event("e5", "A3", "P77"), event("e6", "A4", "P9", "see p7!"), event("e7", "None", "P7"), event("e8", "None", None),
    ]
    lines = [
        '{"event_id": "e9", "attendance_id": "A2", "patient_id": "\\u00507"}', '{"patient_id": "P7", "event', '{"patient_id": "xP7"}',
        '{"attendance_id": "A2"}', "",
    ]
    fields = ", ".join(f"{c} string" for c in EVENT_FIELDS)
    rejected = [(None,) * 8 + (text, ["malformed_json"], "f", NOW) for text in ('{"P7', '{"P70')]
    converted = spark.createDataFrame([event("e10", "A5", "P8")], EVENT_SCHEMA)
    tables = {
        "ed_raw": spark.createDataFrame([row + ("f", NOW) for row in raw], RAW_SCHEMA),
        "converted_events": converted.selectExpr("*", *[f"'01' as {c}" for c in DATE_PARTS], "'f' as converted_file"),
        "landing_lines": spark.createDataFrame([("f", i, NOW, line) for i, line in enumerate(lines)], LANDING_LINE_SCHEMA),
        "quarantine_rows": spark.createDataFrame(rejected, f"{fields}, raw_line string, reasons array<string>, source_filename string, quarantined_ts timestamp_ntz"),
    }
    root = f"{new_work_dir(spark, 'erase')}/stored"
    store_tables(spark, root, tables)
    got = {r.relation: (r.rows_left, r.rows_removed) for r in erase_patients(spark, root, ["P7"]).collect()}
    # e4 names no patient, but a landed line tells that its attendance is P7's.
    assert {name: got[name] for name in tables} == {
        "ed_raw": (3, 6), "converted_events": (1, 0), "landing_lines": (2, 3), "quarantine_rows": (1, 1),
    }
    assert got["fact_ed_events"] == (3, 5)
    files = spark.read.option("recursiveFileLookup", "true").schema("patient_id string, patient_key string, line string, raw_line string").parquet(
        *[f"{root}/{name}" for name in got]
    )
    assert files.where("concat_ws(' ', patient_id, patient_key, line, raw_line) rlike '(^|[^x])P7([^0-9]|$)'").count() == 0
    assert {r.rows_removed for r in erase_patients(spark, root, ["P7"]).collect()} == {0}


def test_only_the_patients_part_of_the_marts_is_rebuilt(spark):
    # Patients made up for the test. e1 has a copy of another patient, A1 two patients, and some events have no time.
    def at(name, attendance, patient, hour, kind="ARRIVAL", label="ann"):
        time = None if hour is None else NOW.replace(hour=hour)
        return (name, attendance, patient, kind, time, NOW.replace(hour=hour or 0), "S", label, "f", NOW)

    rows = [
        at("e1", "A1", "P7", 5), at("e1", "A9", "P8", 3, label="bob"), at("e2", "A1", "P8", 6, "TRIAGE_COMPLETED", "eve"),
        at("e3", "A2", "P7", None), at("e4", "A3", "P8", None, label="joe"), at("e5", "A1", None, 7, "DISCHARGE_HOME"),
        at("e6", "A4", None, 8), at("e7", "A1", "P9", 9, "CLINICAL_REVIEW_STARTED"), at("e8", "A5", "P9", 10, label="kim"),
    ] + [at(f"f{i}", f"B{i}", f"Q{i}", 1) for i in range(3)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    none = raw.limit(0)
    tables = {
        "ed_raw": raw,
        "converted_events": none.selectExpr(*EVENT_FIELDS, "source_filename as converted_file"),
        "landing_lines": spark.createDataFrame([], LANDING_LINE_SCHEMA),
        "quarantine_rows": none.selectExpr(*EVENT_FIELDS, "source_filename"),
    }
    root = f"{new_work_dir(spark, 'erase')}/stored"
    store_tables(spark, root, tables)
    before = published_tables(spark, root)
    erase_patients(spark, root, ["P7"])
    marts = ["dim_patient", "fact_ed_events", "fact_ed_attendances"]
    stored = read_version(spark, root, ["ed_raw", *marts])
    assert stored["ed_raw"].count() == len(rows) - 3
    fresh = ed_marts(stored["ed_raw"])
    for name in marts:
        assert_same_rows(stored[name], fresh[name].collect())
    after = published_tables(spark, root)
    assert set(before["fact_ed_events"].folders.values()) & set(after["fact_ed_events"].folders.values())
