"""Approximate reports checked against exact brute-force answers, and the publish round trip."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardline.plans import queries as q
from wardline.plans.publish import build_envelopes, publish_json_lines, read_published, unknown_type_rows
from wardline.schemas import EVENT_TYPES

SAMPLE = "sf0.01"


def _rank_ok(values: list, got, quantile: float) -> bool:
    """``got`` is a value of the group whose rank is within 1% of n of the exact nearest rank."""
    if not values:
        return got is None
    values = sorted(values)
    n = len(values)
    exact = max(1, math.ceil(quantile * n))
    tolerance = 0.01 * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - exact) <= tolerance for r in ranks)


def test_wait_percentiles_are_within_rank_tolerance(spark):
    root = data_dir(SAMPLE)
    facts = q.fact_ed_attendances(spark, root).where("arrival_ts is not null").collect()
    groups = defaultdict(lambda: defaultdict(list))
    counts = defaultdict(int)
    for r in facts:
        key = (r.source_system, r.arrival_ts.strftime("%Y-%m"))
        counts[key] += 1
        for name, col in (("triage", "arrival_to_triage_mins"), ("review", "arrival_to_review_mins"),
                          ("discharge", "arrival_to_discharge_mins")):
            if r[col] is not None:
                groups[key][name].append(r[col])
    result = q.wait_time_percentiles(spark, root).collect()
    assert len(result) == len(counts)
    for r in result:
        key = (r.source_system, r.arrival_month)
        assert r.attendances == counts[key]
        for name in ("triage", "review", "discharge"):
            for quantile in (0.5, 0.9):
                got = r[f"{name}_p{int(quantile * 100)}"]
                assert _rank_ok(groups[key][name], got, quantile), (key, name, quantile, got)


def test_lateness_percentiles_are_within_rank_tolerance(spark):
    root = data_dir(SAMPLE)
    staged = q.stg_ed_events(spark, root).collect()
    late = defaultdict(list)
    for r in staged:
        late[r.source_system].append((r.recorded_ts - r.event_ts).total_seconds())
    result = q.lateness_percentiles(spark, root).collect()
    assert {r.source_system for r in result} == set(late)
    for r in result:
        values = late[r.source_system]
        assert r.events == len(values)
        assert math.isclose(r.max_s, max(values), abs_tol=1e-6)
        for quantile, got in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            rounded = [round(v, 6) for v in values]
            assert _rank_ok(rounded, round(got, 6), quantile), (r.source_system, quantile, got)


def test_distinct_patients_within_five_percent(spark):
    root = data_dir(SAMPLE)
    arrivals = q.stg_ed_events(spark, root).where("event_type = 'ARRIVAL'").collect()
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in arrivals:
        month = r.event_ts.strftime("%Y-%m")
        exact[month].add(r.patient_key)
        rows[month] += 1
    for r in q.distinct_patients_monthly(spark, root).collect():
        assert r.arrivals == rows[r.arrival_month]
        assert abs(r.patients_approx - len(exact[r.arrival_month])) <= 0.05 * len(exact[r.arrival_month])


def test_publish_round_trip(spark, tmp_path):
    # Made-up business fields, including a lower-case type that must be refused.
    fields = spark.createDataFrame(
        [
            ("A1", "P1", "ARRIVAL", dt.datetime(2026, 6, 1, 10, 0), "EDIS_NORTH", "Ann Example"),
            ("A1", "P1", "TRIAGE_COMPLETED", dt.datetime(2026, 6, 1, 10, 5, 0, 120000), "EDIS_NORTH", None),
            ("A2", "P2", "arrival", dt.datetime(2026, 6, 1, 11, 0), "EDIS_NORTH", "Bea Example"),
        ],
        "attendance_id string, patient_id string, event_type string, event_ts timestamp_ntz,"
        " source_system string, patient_name string",
    )
    assert [r.event_type for r in unknown_type_rows(fields).collect()] == ["arrival"]
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    publish_json_lines(build_envelopes(fields), str(tmp_path / "landing"))
    back = read_published(spark, str(tmp_path / "landing")).collect()
    assert len(back) == 2 and len({r.event_id for r in back}) == 2
    uuid = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")
    assert all(uuid.match(r.event_id) for r in back)
    by_type = {r.event_type: r for r in back}
    assert by_type["ARRIVAL"].event_ts == "2026-06-01T10:00:00"
    assert by_type["TRIAGE_COMPLETED"].event_ts == "2026-06-01T10:05:00.120000"
    assert by_type["TRIAGE_COMPLETED"].patient_name is None
    recorded = by_type["ARRIVAL"].recorded_ts
    assert recorded.endswith("+00:00")
    stamp = dt.datetime.fromisoformat(recorded[:-6])
    assert before - dt.timedelta(seconds=5) <= stamp <= dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert {(r.year, r.month, r.day) for r in back} == {(recorded[:4], recorded[5:7], recorded[8:10])}
    raw_lines = [p.read_text() for p in (tmp_path / "landing").rglob("*.json")]
    assert any('"patient_name":null' in text for text in raw_lines)
    assert set(EVENT_TYPES) >= {r.event_type for r in back}


def test_registered_publish_reads_every_staged_row(spark):
    root = data_dir("sf0.001")
    staged = q.stg_ed_events(spark, root)
    accepted = staged.where(F.col("event_type").isin(EVENT_TYPES)).count()
    assert q.publish_event_json(spark, root).count() == accepted


def test_length_of_stay_exact_columns_and_percentile_ranks(spark):
    from tests.conftest import duck, normalize
    from wardline.plans import sql as ref

    root = data_dir(SAMPLE)
    got = q.attendance_length_of_stay(spark, root)
    exact_cols = ["arrival_date", "source_system", "left_count", "home", "ward", "unseen",
                  "negative_stays", "mean_stay_mins"]
    expected = duck(SAMPLE).execute(ref.ATTENDANCE_LENGTH_OF_STAY_EXACT_SQL).fetchall()
    assert normalize(got.select(*exact_cols).collect()) == normalize(expected)
    stays = defaultdict(list)
    for r in duck(SAMPLE).execute(
        "select cast(arrival_ts as date), source_system, stay_mins from ("
        + ref.ATTENDANCE_STAYS_SQL + ")"
    ).fetchall():
        stays[(r[0], r[1])].append(r[2])
    for r in got.collect():
        values = stays[(r.arrival_date, r.source_system)]
        assert _rank_ok(values, r.p50_stay_mins, 0.5) and _rank_ok(values, r.p90_stay_mins, 0.9)
