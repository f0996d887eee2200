"""Edge cases of staging, milestones, history and checks, on rows made up for each test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardline.operators.temporal import scd2
from wardline.plans import jobs, models
from wardline.plans.checks import check_no_future_events, check_unique
from wardline.schemas import RAW_SCHEMA

T0 = dt.datetime(2026, 5, 1, 10, 0, 0)


def raw(spark, rows):
    """Rows of (event_id, attendance, patient, type, event_ts, recorded_ts, system, name)."""
    full = [r + ("file-a", T0) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def at(minutes=0, seconds=0, micros=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds, microseconds=micros)


def test_repeated_delivery_collapses(spark):
    row = ("e1", "A1", "P1", "ARRIVAL", at(), at(1), "SYS", "Ann")
    staged = models.stg_ed_events(raw(spark, [row, row]))
    assert staged.count() == 1


def test_correction_changing_type_counts_only_under_new_type(spark):
    df = raw(spark, [
        ("e1", "A1", "P1", "ARRIVAL", at(), at(1), "SYS", "Ann"),
        ("e1", "A1", "P1", "TRIAGE_COMPLETED", at(5), at(30), "SYS", "Ann"),
    ])
    pivot = models.milestone_pivot(models.stg_ed_events(df)).first()
    assert pivot.arrival_ts is None and pivot.triage_ts == at(5)


def test_equal_recorded_times_go_to_greater_event_id(spark):
    df = raw(spark, [
        ("e1", "A1", "P1", "ARRIVAL", at(0), at(10), "SYS", "Ann"),
        ("e2", "A1", "P1", "ARRIVAL", at(3), at(10), "SYS", "Ann"),
    ])
    assert models.milestone_pivot(models.stg_ed_events(df)).first().arrival_ts == at(3)


def test_later_recorded_wins_even_with_older_event_time(spark):
    df = raw(spark, [
        ("e1", "A1", "P1", "DISCHARGE_HOME", at(120), at(121), "SYS", "Ann"),
        ("e2", "A1", "P1", "DISCHARGE_HOME", at(60), at(200), "SYS", "Ann"),
    ])
    assert models.milestone_pivot(models.stg_ed_events(df)).first().discharge_ts == at(60)


def test_minute_boundaries_in_waits(spark):
    df = raw(spark, [
        ("e1", "A1", "P1", "ARRIVAL", at(0, 59), at(2), "SYS", "Ann"),
        ("e2", "A1", "P1", "TRIAGE_COMPLETED", at(1, 0), at(3), "SYS", "Ann"),
        ("e3", "A2", "P1", "ARRIVAL", at(1, 0), at(2), "SYS", "Ann"),
        ("e4", "A2", "P1", "TRIAGE_COMPLETED", at(0, 59), at(3), "SYS", "Ann"),
    ])
    waits = {r.attendance_id: r.arrival_to_triage_mins for r in jobs.ed_marts(df)["fact_ed_attendances"].collect()}
    assert waits == {"A1": 1, "A2": -1}


def test_names_differing_in_case_only_are_one_version(spark):
    names = ["Ann", "ANN", "Bea", "Ann"]
    df = raw(spark, [(f"e{i}", "A1", "P1", "TRIAGE_COMPLETED", at(i), at(i), "SYS", n) for i, n in enumerate(names)])
    dim = models.dim_patient(models.stg_ed_events(df))
    assert sorted((r.patient_name, r.from_dttm) for r in dim.collect()) == [
        ("ann", at(0)), ("ann", at(3)), ("bea", at(2))]


def test_null_name_opens_no_version_but_the_next_row_does(spark):
    df = spark.createDataFrame(
        [("P1", "a", at(0)), ("P1", None, at(1)), ("P1", "a", at(2))], "k string, name string, ts timestamp_ntz"
    )
    versions = scd2(df, "k", "name", "ts").collect()
    assert sorted((v["name"], v.from_dttm) for v in versions) == [("a", at(0)), ("a", at(2))]
    safe = scd2(df, "k", "name", "ts", null_safe=True).collect()
    assert len(safe) == 3


def test_event_just_before_a_name_change_matches_no_version(spark):
    df = raw(spark, [
        ("e1", "A1", "P1", "ARRIVAL", at(0), at(0), "SYS", "Ann"),
        ("e2", "A1", "P1", "TRIAGE_COMPLETED", at(10), at(11), "SYS", "Bea"),
        ("e3", "A1", "P1", "CLINICAL_REVIEW_STARTED", at(10, micros=-500), at(12), "SYS", "Ann"),
    ])
    marts = jobs.ed_marts(df)
    sk = {r.event_id: r.patient_sk for r in marts["fact_ed_events"].collect()}
    assert sk["e3"] is None and sk["e1"] is not None and sk["e2"] is not None
    half = models.fact_ed_events(marts["stg_ed_events"], marts["dim_patient"], half_open=True)
    assert {r.event_id: r.patient_sk for r in half.collect()}["e3"] == sk["e1"]


def test_attendance_from_two_systems_gives_two_rows_and_fails_unique(spark):
    df = raw(spark, [
        ("e1", "A1", "P1", "ARRIVAL", at(0), at(0), "SYS_A", "Ann"),
        ("e2", "A1", "P1", "TRIAGE_COMPLETED", at(5), at(6), "SYS_B", "Ann"),
    ])
    marts = jobs.ed_marts(df)
    rows = marts["fact_ed_attendances"].collect()
    assert len(rows) == 2 and {r.triage_ts for r in rows} == {at(5)}
    dups = check_unique(marts).where("relation = 'fact_ed_attendances'").collect()
    assert [(d.key_value, d.occurrences) for d in dups] == [("A1", 2)]


def test_transfer_is_not_a_discharge_unless_asked(spark):
    df = raw(spark, [
        ("e1", "A1", "P1", "ARRIVAL", at(0), at(0), "SYS", "Ann"),
        ("e2", "A1", "P1", "TRANSFER_TO_WARD", at(90), at(91), "SYS", "Ann"),
    ])
    staged = models.stg_ed_events(df)
    assert models.milestone_pivot(staged).first().discharge_ts is None
    any_method = models.discharge_any_method(staged).first()
    assert (any_method.discharge_ts, any_method.discharge_method) == (at(90), "TRANSFER_TO_WARD")


def test_future_recorded_time_is_one_violation(spark):
    df = raw(spark, [
        ("e1", "A1", "P1", "ARRIVAL", at(0), dt.datetime(2030, 1, 1), "SYS", "Ann"),
        ("e2", "A1", "P1", "TRIAGE_COMPLETED", at(5), at(6), "SYS", "Ann"),
    ])
    staged = models.stg_ed_events(df)
    assert [r.event_id for r in check_no_future_events(staged, "2026-10-01 00:00:00").collect()] == ["e1"]


def test_text_none_and_nan_ids_are_values_not_nulls(spark):
    df = raw(spark, [
        ("None", "nan", "P1", "ARRIVAL", at(0), at(0), "SYS", "Ann"),
        ("nan", "nan", "P1", "TRIAGE_COMPLETED", at(1), at(1), "SYS", "Ann"),
    ])
    staged = models.stg_ed_events(df)
    assert sorted(r.event_id for r in staged.collect()) == ["None", "nan"]
    assert staged.where(F.col("attendance_id").isNull()).count() == 0


def test_views_answer_sql(spark):
    df = raw(spark, [
        ("e1", "A1", "P1", "ARRIVAL", at(0), at(0), "SYS", "Ann"),
        ("e2", "A1", "P1", "TRIAGE_COMPLETED", at(7), at(8), "SYS", "Ann"),
    ])
    jobs.register_views(models.stg_ed_events(df), prefix="t_")
    row = spark.sql(
        "select a.arrival_ts, t.triage_ts from t_int_latest_arrival a join t_int_latest_triage t using (attendance_id)"
    ).first()
    assert (row.arrival_ts, row.triage_ts) == (at(0), at(7))


def test_union_batches_fills_missing_columns(spark):
    from wardline.sources.sinks import union_batches

    a = spark.createDataFrame([("e1", "x")], "event_id string, extra string")
    b = spark.createDataFrame([("e1",), ("e2",)], "event_id string")
    out = union_batches(a, b).collect()
    assert sorted((r.event_id, r.extra or "") for r in out) == [("e1", ""), ("e1", "x"), ("e2", "")]
