"""Streaming ingest and refresh over made-up JSON landing files.

Files land in three waves; the streams must end where the batch jobs end,
restarts from the checkpoint must add nothing, and late amendments must
revise earlier results.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalize
from wardline.plans import jobs, models
from wardline.plans.incremental import publish_marts, read_marts
from wardline.schemas import LEDGER_SCHEMA, RAW_SCHEMA
from wardline.sources.landing import read_landing, stream_landing
from wardline.sources.sinks import read_ledger, read_raw
from wardline.streaming import refresh
from wardline.streaming.ingest import run_ingest


def line(event_id, attendance, event_type, event_ts, recorded_ts, name="Ann Example", patient="P1"):
    return json.dumps({
        "event_id": event_id, "attendance_id": attendance, "patient_id": patient,
        "event_type": event_type, "event_ts": event_ts, "recorded_ts": recorded_ts,
        "source_system": "EDIS_NORTH", "patient_name": name,
    })


# Three waves of made-up deliveries: a redelivery, a backdated amendment and
# a late name change arrive after the first results were produced.
WAVES = [
    [line("e1", "A1", "ARRIVAL", "2026-09-01T10:00:00Z", "2026-09-01T10:00:05+00:00"),
     line("e2", "A1", "TRIAGE_COMPLETED", "2026-09-01T10:20:00Z", "2026-09-01T10:21:00+00:00"),
     "{broken line"],
    [line("e1", "A1", "ARRIVAL", "2026-09-01T10:00:00Z", "2026-09-01T10:00:05+00:00"),
     line("e3", "A1", "DISCHARGE_HOME", "2026-09-01T13:00:00Z", "2026-09-01T13:01:00+00:00"),
     line("e4", "A2", "ARRIVAL", "2026-09-02T08:00:00Z", "2026-09-02T08:00:09+00:00", patient="P2")],
    [line("e2", "A1", "TRIAGE_COMPLETED", "2026-09-01T10:10:00Z", "2026-09-03T09:00:00+00:00"),
     line("e5", "A1", "CLINICAL_REVIEW_STARTED", "2026-09-01T09:30:00Z", "2026-09-03T09:05:00+00:00", name="Ann Other"),
     line("e6", "A2", "ARRIVAL", "not-a-time", "2026-09-03T10:00:00+00:00", patient="P2")],
]


def land(folder):
    for i, wave in enumerate(WAVES):
        os.makedirs(f"{folder}/day={i}", exist_ok=True)
        with open(f"{folder}/day={i}/wave-{i}.jsonl", "w", encoding="utf-8") as fh:
            fh.write("\n".join(wave) + "\n")
        time.sleep(0.05)


def _ingest(spark, work, on_batch=None):
    ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    run_ingest(
        stream_landing(spark, f"{work}/landing", max_files_per_trigger=1),
        ledger, f"{work}/raw", f"{work}/quarantine", f"{work}/ledger", f"{work}/checkpoint",
        run_date="2026-10-01", on_batch=on_batch,
    )


def test_stream_ingest_matches_batch_and_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="wardline-stream-")
    land(f"{work}/landing")
    _ingest(spark, work)
    _ingest(spark, work)
    raw = read_raw(spark, f"{work}/raw")
    assert raw.count() == 7
    assert spark.read.parquet(f"{work}/quarantine").count() == 2
    batch = jobs.validate_lines(read_landing(spark, f"{work}/landing")).where("valid")
    assert normalize(raw.select("event_id", "event_ts", "recorded_ts").collect()) == normalize(
        batch.select("event_id", "event_ts", "recorded_ts").collect())
    assert raw.where(F.col("source_filename").endswith(".jsonl")).count() == 7


def test_stream_refresh_equals_batch_rebuild(spark):
    work = tempfile.mkdtemp(prefix="wardline-stream-")
    land(f"{work}/landing")
    marts_root = f"{work}/marts"
    publish_marts(spark, marts_root, jobs.ed_marts(spark.createDataFrame([], RAW_SCHEMA)))
    _ingest(spark, work, on_batch=refresh.mart_refresher(marts_root))
    full = jobs.ed_marts(read_raw(spark, f"{work}/raw"))
    current = read_marts(spark, marts_root)
    for t in ["stg_ed_events", "dim_patient", "fact_ed_events", "fact_ed_attendances"]:
        assert normalize(current[t].collect()) == normalize(full[t].collect())
    a1 = current["fact_ed_attendances"].where("attendance_id = 'A1'").first()
    assert a1.triage_ts == dt.datetime(2026, 9, 1, 10, 10)
    assert a1.review_ts == dt.datetime(2026, 9, 1, 9, 30)


def test_streamed_milestones_and_dedup_equal_batch(spark):
    work = tempfile.mkdtemp(prefix="wardline-stream-")
    land(f"{work}/landing")
    empty = spark.createDataFrame([], RAW_SCHEMA)
    refresh.seed_milestones(models.stg_ed_events(empty), f"{work}/staged", f"{work}/milestones")
    _ingest(spark, work, on_batch=refresh.milestone_refresher(f"{work}/staged", f"{work}/milestones"))
    staged = models.stg_ed_events(read_raw(spark, f"{work}/raw"))
    assert normalize(refresh.current_milestones(spark, f"{work}/milestones").collect()) == normalize(
        models.milestone_pivot(staged).collect())

    query = refresh.start_dedup(
        stream_landing(spark, f"{work}/landing", max_files_per_trigger=1),
        spark.createDataFrame([], LEDGER_SCHEMA), f"{work}/updates", f"{work}/dedup-checkpoint",
    )
    query.awaitTermination()
    assert normalize(refresh.staged_with_updates(empty, f"{work}/updates").collect()) == normalize(staged.collect())


class Stopped(Exception):
    """Raised by the tests where a run is to end early."""


def _hook_that_stops_once(hook):
    calls = []

    def on_batch(rows, name):
        calls.append(name)
        if len(calls) == 1:
            raise Stopped
        hook(rows, name)

    return on_batch


def test_restart_after_a_stop_in_the_hook_refreshes_the_marts(spark):
    work = tempfile.mkdtemp(prefix="wardline-stream-")
    land(f"{work}/landing")
    publish_marts(spark, f"{work}/marts", jobs.ed_marts(spark.createDataFrame([], RAW_SCHEMA)))
    hook = _hook_that_stops_once(refresh.mart_refresher(f"{work}/marts"))

    def ingest():
        run_ingest(
            stream_landing(spark, f"{work}/landing"), read_ledger(spark, f"{work}/ledger"), f"{work}/raw",
            f"{work}/quarantine", f"{work}/ledger", f"{work}/checkpoint", run_date="2026-10-01", on_batch=hook,
        )

    with pytest.raises(Exception, match="Stopped"):
        ingest()
    ingest()
    full = jobs.ed_marts(read_raw(spark, f"{work}/raw"))
    assert full["stg_ed_events"].count() > 0
    for name, table in read_marts(spark, f"{work}/marts").items():
        assert normalize(table.collect()) == normalize(full[name].collect())


def test_milestones_follow_an_event_that_moves_although_the_refresh_stopped(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="wardline-stream-")
    t = dt.datetime(2026, 9, 1, 10)

    def delivery(attendance, recorded):
        return spark.createDataFrame([("e1", attendance, "P1", "ARRIVAL", t, recorded, "SYS", "Ann", "f", t)], RAW_SCHEMA)

    roots = f"{work}/staged", f"{work}/milestones"
    refresh.seed_milestones(models.stg_ed_events(delivery("A", t)), *roots)
    moved = delivery("B", t + dt.timedelta(hours=1))
    write = refresh.write_run

    def stop_before_milestones(rows, root, *args):
        if root == roots[1]:
            raise Stopped
        write(rows, root, *args)

    monkeypatch.setattr(refresh, "write_run", stop_before_milestones)
    with pytest.raises(Stopped):
        refresh.milestone_refresher(*roots)(moved, "stream-1")
    monkeypatch.setattr(refresh, "write_run", write)
    refresh.milestone_refresher(*roots)(moved, "stream-1")
    assert [r.attendance_id for r in refresh.current_milestones(spark, roots[1]).collect()] == ["B"]


def test_arrivals_are_converted_and_loaded_once(spark, monkeypatch):
    from wardline.streaming import arrivals

    work = tempfile.mkdtemp(prefix="wardline-arrivals-")
    land(f"{work}/landing")

    def cycle():
        arrivals.convert_arrivals(spark, f"{work}/landing", f"{work}/clean", f"{work}/quarantine", f"{work}/converted",
                                  f"{work}/c1", "2026-10-01", max_files=2)
        arrivals.load_arrivals(spark, f"{work}/clean", f"{work}/raw", f"{work}/loaded", f"{work}/c2")
        return read_raw(spark, f"{work}/raw").count(), spark.read.parquet(f"{work}/quarantine").count()

    assert cycle() == cycle() == (7, 2)
    # A run that stops before it records its files gets them again, and adds them once.
    with open(f"{work}/landing/late.jsonl", "w", encoding="utf-8") as fh:
        fh.write(line("e9", "A9", "ARRIVAL", "2026-09-05T10:00:00Z", "2026-09-05T10:00:05+00:00") + "\n")
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, "commit_ledger", lambda *args: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            cycle()
    assert cycle() == cycle() == (8, 2)
    assert read_ledger(spark, f"{work}/converted").count() == 4
