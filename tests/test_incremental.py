"""Merging new events into existing marts equals a full rebuild, and is idempotent."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, normalize
from wardline.plans import jobs
from wardline.plans.incremental import current_version, merge_events, publish_marts, read_marts
from wardline.schemas import RAW_SCHEMA
from wardline.sources.tables import read_table

TABLES = ["stg_ed_events", "dim_patient", "fact_ed_events", "fact_ed_attendances"]


def _same(a, b):
    assert normalize(a.collect()) == normalize(b.collect())


def test_merge_equals_full_rebuild(spark):
    raw = read_table(spark, data_dir("sf0.01"), "ed_raw")
    cut = raw.agg(F.percentile_approx("ingestion_ts", 0.9)).first()[0]
    old, new = raw.where(F.col("ingestion_ts") < cut), raw.where(F.col("ingestion_ts") >= cut)
    # A made-up correction of an old event that moves it to another attendance and patient.
    moved = old.where("event_type = 'ARRIVAL'").limit(1).withColumns({
        "attendance_id": F.lit("ED_MOVED_1"), "patient_id": F.lit("P_MOVED_1"),
        "recorded_ts": F.col("recorded_ts") + F.expr("INTERVAL 1 DAY"),
    })
    new = jobs.materialize(new.unionByName(moved))
    root = tempfile.mkdtemp(prefix="wardline-merge-")
    publish_marts(spark, root, jobs.ed_marts(old))
    merged = merge_events(read_marts(spark, root), new)
    full = jobs.ed_marts(old.unionByName(new))
    for t in TABLES:
        _same(merged[t], full[t])
    version = publish_marts(spark, root, merged)
    assert current_version(spark, root) == version == 2
    again = merge_events(read_marts(spark, root), new)
    for t in TABLES:
        _same(again[t], full[t])


def test_merge_of_a_late_name_change_rekeys_earlier_facts(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [
        ("e1", "A1", "P1", "ARRIVAL", t0, t0, "SYS", "Ann", "f", t0),
        ("e2", "A1", "P1", "DISCHARGE_HOME", t0 + dt.timedelta(hours=3), t0, "SYS", "Ann", "f", t0),
    ]
    late = [("e3", "A1", "P1", "TRIAGE_COMPLETED", t0 - dt.timedelta(hours=1), t0, "SYS", "Bea", "g", t0)]
    old = spark.createDataFrame(rows, RAW_SCHEMA)
    new = spark.createDataFrame(late, RAW_SCHEMA)
    root = tempfile.mkdtemp(prefix="wardline-merge-")
    publish_marts(spark, root, jobs.ed_marts(old))
    merged = merge_events(read_marts(spark, root), new)
    full = jobs.ed_marts(old.unionByName(new))
    for t in TABLES:
        _same(merged[t], full[t])


def _random_history(seed: int):
    """Made-up events for two patients, one of them busy, with ties, name flips and moves."""
    import random

    rng = random.Random(seed)
    t0 = dt.datetime(2026, 1, 1)
    types = ["ARRIVAL", "TRIAGE_COMPLETED", "CLINICAL_REVIEW_STARTED", "DISCHARGE_HOME", "TRANSFER_TO_WARD"]
    rows, new = [], []
    for i in range(160):
        patient = "P_BUSY" if rng.random() < 0.7 else "P_QUIET"
        name = rng.choice(["Ann", "ann", "Bea", None])
        when = t0 + dt.timedelta(minutes=rng.randint(0, 400))
        rows.append((f"e{i}", f"A{rng.randint(0, 12)}", patient, rng.choice(types), when,
                     when + dt.timedelta(minutes=rng.randint(0, 30)), "SYS", name, "f", t0))
    for j in range(25):
        base = rng.choice(rows)
        moved = rng.random() < 0.3
        when = base[4] - dt.timedelta(minutes=rng.randint(-60, 120))
        new.append((base[0] if rng.random() < 0.6 else f"n{j}",
                    f"A{rng.randint(0, 14)}" if moved else base[1],
                    "P_QUIET" if moved and base[2] == "P_BUSY" else base[2],
                    rng.choice(types), when, base[5] + dt.timedelta(hours=rng.randint(0, 3)),
                    "SYS", rng.choice(["Ann", "Cid", None]), "g", t0))
    return rows, new


def test_random_merges_equal_full_rebuilds(spark):
    for seed in (1, 2, 3):
        rows, new = _random_history(seed)
        old = spark.createDataFrame(rows, RAW_SCHEMA)
        fresh = spark.createDataFrame(new, RAW_SCHEMA)
        root = tempfile.mkdtemp(prefix="wardline-merge-")
        publish_marts(spark, root, jobs.ed_marts(old))
        merged = merge_events(read_marts(spark, root), fresh)
        full = jobs.ed_marts(old.unionByName(fresh))
        for t in TABLES:
            _same(merged[t], full[t])
