"""The six delivery scenarios: expected attendance rows after every delivery.

The events are made up for the test: scenario n uses attendance
``Test_Attendance_ID_n`` and patient ``Test_Patient_ID_n`` from system
``FUNCTIONALITY_TESTS``; ids are ``s<n>-<seq>`` and each event is recorded
2 s after the previous one, starting 2026-03-01 00:00:00.
"""

from __future__ import annotations

import datetime as dt

import pytest

from wardline.plans import jobs
from wardline.plans.checks import check_discharge_order
from wardline.schemas import RAW_SCHEMA

START = dt.datetime(2026, 3, 1)
NAMES = {1: "Testforename Testsurname", 6: None}

# Deliveries per scenario: (event type, event time) in send order, and the name.
SCENARIOS = {
    1: [[("ARRIVAL", "01-01 00:00"), ("TRIAGE_COMPLETED", "01-01 01:00"),
         ("CLINICAL_REVIEW_STARTED", "01-01 02:00"), ("DISCHARGE_HOME", "01-01 03:00")]],
    2: [[("ARRIVAL", "01-01 00:00")], [("ARRIVAL", "02-01 00:00")]],
    3: [[("ARRIVAL", "02-01 00:00"), ("DISCHARGE_HOME", "01-01 03:00")],
        [("DISCHARGE_HOME", "01-01 02:00")]],
    4: [[("ARRIVAL", "02-01 00:00"), ("DISCHARGE_HOME", "01-01 03:00")],
        [("TRIAGE_COMPLETED", "01-01 01:00")]],
    5: [[("DISCHARGE_HOME", "01-01 03:00")], [("ARRIVAL", "02-01 00:00")]],
    6: [[("ARRIVAL", "01-01 00:00"), ("TRIAGE_COMPLETED", "01-01 01:00"),
         ("CLINICAL_REVIEW_STARTED", "01-01 02:00"), ("DISCHARGE_HOME", "01-01 03:00")],
        [("ARRIVAL", "01-02 00:00"), ("TRIAGE_COMPLETED", "01-02 01:00"),
         ("CLINICAL_REVIEW_STARTED", "01-02 02:00"), ("DISCHARGE_HOME", "01-02 03:00")]],
}

# After each delivery: arrival, triage, review, discharge, waits to triage,
# review and discharge, version start behind patient_sk, event rows, Q4 fails.
EXPECTED = {
    (1, 0): ("01-01 00:00", "01-01 01:00", "01-01 02:00", "01-01 03:00", 60, 120, 180, "01-01 00:00", 4, False),
    (2, 0): ("01-01 00:00", None, None, None, None, None, None, "01-01 00:00", 1, False),
    (2, 1): ("02-01 00:00", None, None, None, None, None, None, "01-01 00:00", 2, False),
    (3, 0): ("02-01 00:00", None, None, "01-01 03:00", None, None, -44460, "01-01 03:00", 2, True),
    (3, 1): ("02-01 00:00", None, None, "01-01 02:00", None, None, -44520, "01-01 02:00", 3, True),
    (4, 0): ("02-01 00:00", None, None, "01-01 03:00", None, None, -44460, "01-01 03:00", 2, True),
    (4, 1): ("02-01 00:00", "01-01 01:00", None, "01-01 03:00", -44580, None, -44460, "01-01 01:00", 3, True),
    (5, 0): (None, None, None, "01-01 03:00", None, None, None, None, 1, False),
    (5, 1): ("02-01 00:00", None, None, "01-01 03:00", None, None, -44460, "01-01 03:00", 2, True),
    (6, 0): ("01-01 00:00", "01-01 01:00", "01-01 02:00", "01-01 03:00", 60, 120, 180, "01-01 00:00", 4, False),
    (6, 1): ("01-02 00:00", "01-02 01:00", "01-02 02:00", "01-02 03:00", 60, 120, 180, "01-02 00:00", 8, False),
}


def _ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    month_day, hm = text.split(" ")
    month, day = month_day.split("-")
    hour, minute = hm.split(":")
    return dt.datetime(2026, int(month), int(day), int(hour), int(minute))


def _name(n: int, delivery: int) -> str:
    if n == 6:
        return "Initial Name" if delivery == 0 else "Updated Name"
    return NAMES.get(n, "Test Patient")


def raw_rows(n: int, upto: int) -> list[tuple]:
    rows, seq = [], 0
    for d, delivery in enumerate(SCENARIOS[n][: upto + 1]):
        for event_type, when in delivery:
            seq += 1
            rows.append((
                f"s{n}-{seq}", f"Test_Attendance_ID_{n}", f"Test_Patient_ID_{n}", event_type,
                _ts(when), START + dt.timedelta(seconds=2 * seq), "FUNCTIONALITY_TESTS",
                _name(n, d), f"file-{n}-{d}", START,
            ))
    return rows


@pytest.mark.parametrize("case", sorted(EXPECTED))
def test_attendance_after_each_delivery(spark, case):
    n, upto = case
    raw = spark.createDataFrame(raw_rows(n, upto), RAW_SCHEMA)
    marts = jobs.ed_marts(raw)
    rows = marts["fact_ed_attendances"].collect()
    assert len(rows) == 1
    row = rows[0]
    arrival, triage, review, discharge, w_t, w_r, w_d, start, events, q4 = EXPECTED[case]
    assert (row.arrival_ts, row.triage_ts, row.review_ts, row.discharge_ts) == (
        _ts(arrival), _ts(triage), _ts(review), _ts(discharge))
    assert (row.arrival_to_triage_mins, row.arrival_to_review_mins, row.arrival_to_discharge_mins) == (w_t, w_r, w_d)
    starts = {r.patient_sk: r.from_dttm for r in marts["dim_patient"].collect()}
    assert starts.get(row.patient_sk) == _ts(start)
    assert marts["fact_ed_events"].count() == events
    assert (check_discharge_order(marts["fact_ed_attendances"]).count() > 0) == q4


def test_all_scenarios_together(spark):
    rows = [r for n in SCENARIOS for r in raw_rows(n, len(SCENARIOS[n]) - 1)]
    marts = jobs.ed_marts(spark.createDataFrame(rows, RAW_SCHEMA))
    assert marts["fact_ed_events"].count() == 22
    assert marts["fact_ed_attendances"].count() == 6
    assert marts["dim_patient"].count() == 7
    assert check_discharge_order(marts["fact_ed_attendances"]).count() == 3
    versions = {
        (r.patient_sk, r.patient_name, r.from_dttm, r.to_dttm)
        for r in marts["dim_patient"].where("patient_key = 'Test_Patient_ID_6'").collect()
    }
    assert versions == {
        ("ce9e53c008cb7a2bc693943af02db29e", "initial name", dt.datetime(2026, 1, 1),
         dt.datetime(2026, 1, 1, 23, 59, 59, 999000)),
        ("83832d634bbbf10386504a3ad9fe45d9", "updated name", dt.datetime(2026, 1, 2), None),
    }
    per_version = marts["fact_ed_events"].where("patient_key = 'Test_Patient_ID_6'").groupBy("patient_sk").count()
    assert sorted(r["count"] for r in per_version.collect()) == [4, 4]
