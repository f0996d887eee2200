"""Bucketed versions: small writes for small changes, safe replacement, and row changes. All events are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, normalize
from wardline.operators.changes import apply_changes, change_feed, row_changes
from wardline.plans import jobs
from wardline.plans.analytics import reconcile_landing_to_raw
from wardline.plans.incremental import merge_and_publish, publish_marts, read_marts
from wardline.schemas import RAW_FIELDS, RAW_SCHEMA
from wardline.session import checkpoint_root
from wardline.sources.folders import folder_size
from wardline.sources.tables import read_table
from wardline.sources.versions import (
    Draft, current_version, published_tables, read_differences, read_keys, retire_versions, stored_versions,
)

T0 = dt.datetime(2026, 3, 1)


def test_a_single_event_leaves_other_buckets_as_they_are(spark, tmp_path):
    checkpoint_root(spark)
    raw, root = read_table(spark, data_dir("sf0.001"), "ed_raw"), str(tmp_path / "marts")
    publish_marts(spark, root, jobs.ed_marts(raw))
    before = published_tables(spark, root)
    event = ("new-event", "new-attendance", "new-patient", "ARRIVAL", T0, T0, "SYS", "Ann", "f", T0)
    new = spark.createDataFrame([event], RAW_SCHEMA)
    assert merge_and_publish(spark, root, new) == 2
    after = published_tables(spark, root)
    for name, table in after.items():
        changed = {b for b in table.folders | before[name].folders if table.folders.get(b) != before[name].folders.get(b)}
        assert len(changed) == 1 < len(table.folders)
    full = jobs.ed_marts(raw.select(*RAW_FIELDS).unionByName(new))
    for name, table in read_marts(spark, root).items():
        assert normalize(table.collect()) == normalize(full[name].collect())
    # The same event again changes nothing, so nothing is written.
    merge_and_publish(spark, root, new, retire=True)
    assert published_tables(spark, root) == after
    assert {(r.relation, r.version) for r in stored_versions(spark, root, jobs.MART_TABLES).collect()} == {(t, "3") for t in jobs.MART_TABLES}


def test_replacing_keeps_one_version_and_survives_failures(spark, tmp_path):
    root = str(tmp_path / "tables")
    for n in (3, 5, 4):
        draft = Draft(spark, root)
        draft.write("numbers", spark.range(n), ["id"])
        if n == 5:
            continue  # a run that stops before it publishes
        draft.publish()
        assert read_numbers(spark, root) == n
    assert len(stored_versions(spark, root, ["numbers"]).collect()) == 3
    retire_versions(spark, root)
    assert [tuple(r) for r in stored_versions(spark, root, ["numbers"]).collect()] == [("numbers", "2", 4)]
    assert current_version(spark, root) == 2 and read_numbers(spark, root) == 4
    assert [f for f in os.listdir(f"{root}/_published") if f.startswith("version")] == ["version=2"]


def read_numbers(spark, root) -> int:
    return published_tables(spark, root)["numbers"] and Draft(spark, root, published_tables(spark, root)).read("numbers").count()


def test_a_failed_rebuild_leaves_the_current_marts(spark, tmp_path):
    root = str(tmp_path / "marts")
    good = ("e1", "A1", "P1", "ARRIVAL", T0, T0, "SYS", "Ann", "f", T0)
    jobs.build_ed_marts(spark.createDataFrame([good], RAW_SCHEMA), root, "2026-10-01 00:00:00")
    with pytest.raises(ValueError, match="not_empty"):
        jobs.build_ed_marts(spark.createDataFrame([], RAW_SCHEMA), root, "2026-10-01 00:00:00", strict=True, retire=True)
    assert read_marts(spark, root)["fact_ed_attendances"].count() == 1


def test_keys_are_read_from_their_buckets_alone(spark, tmp_path):
    root = str(tmp_path / "tables")
    draft = Draft(spark, root)
    draft.write("numbers", spark.range(100).selectExpr("nullif(id % 50, 0) as k", "id"), ["k"])
    draft.publish()
    found = read_keys(spark, root, "numbers", spark.createDataFrame([(7,), (7,), (None,), (999,)], "k bigint"))
    assert sorted(r.id for r in found.collect()) == [0, 7, 50, 57]
    assert len(found.inputFiles()) <= 3 < len(draft.read("numbers").inputFiles())


def test_a_line_is_traced_through_every_stage(spark):
    """Two landed files went into one converted file, which was loaded twice."""
    event = '{{"event_id": {}, "attendance_id": "A", "patient_id": "P", "event_type": "ARRIVAL", "event_ts": "2026-03-01T00:00:00Z", "recorded_ts": "2026-03-01T00:00:00Z", "source_system": "S", "patient_name": "N"}}'
    texts = [("f1", 1, event.format('"e1"')), ("f1", 2, event.format("null")), ("f1", 3, "{broken"), ("f2", 1, event.format('"e2"')), ("f3", 1, event.format('"e1"'))]
    lines = spark.createDataFrame([(f, n, T0, text) for f, n, text in texts], "file_path string, line_no bigint, landed_ts timestamp_ntz, line string")
    files = spark.createDataFrame([("f1", "c1"), ("f2", "c1"), ("f2", "c2")], "file_path string, converted_file string")
    ledger = spark.createDataFrame([("f1",), ("c1",)], "filepath string")
    held = spark.createDataFrame([("f1", "{broken"), ("f2", "{broken")], "source_filename string, raw_line string")
    rows = [(e, "A", "P", "ARRIVAL", T0, T0, "S", "N", "c1", T0 + dt.timedelta(days=d)) for e in ("e1", "nan") for d in (1, 2)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    converted = spark.createDataFrame([("e2", T0, T0, "c2")], "event_id string, event_ts timestamp_ntz, recorded_ts timestamp_ntz, converted_file string")
    found = reconcile_landing_to_raw(lines, files, ledger, held, converted, ledger, raw)
    assert sorted(map(tuple, found.collect())) == [
        ("f1", 3, 2, 1, 2, 4, True, True), ("f2", 1, 1, 0, 0, 0, False, False), ("f3", 1, 0, 0, 0, 0, False, False),
    ]


def test_row_changes_and_feed(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "n")], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (2, None), (3, "d"), (4, "e"), (4, "e"), (None, None)], "k int, v string")
    changes = row_changes(before, after)
    assert normalize(changes.collect()) == normalize([(1, "a", -1), (3, "c", -1), (3, "d", 1), (4, "e", 2), (None, "n", -1), (None, None, 1)])
    assert normalize(apply_changes(before, changes).collect()) == normalize(after.collect())
    feed = change_feed(before.distinct(), after.distinct().where(F.coalesce("k", F.lit(0)) != 1), ["k"])
    assert normalize(feed.collect()) == normalize(
        [("delete", 1, "a"), ("update", 3, "d"), ("insert", 4, "e"), ("update", None, None)]
    )


def test_changes_are_stored_without_writing_the_table_again(spark, tmp_path):
    """Repeated rows, null keys and rows changed twice keep their number of copies, before and after settling."""
    checkpoint_root(spark)
    root, columns = str(tmp_path / "tables"), "k string, v bigint"
    states = [
        [(str(i), i) for i in range(5000)] + [("twice", 1)] * 2 + [(None, 7), (None, None)],
        [(str(i), i) for i in range(10, 5000)] + [("twice", 1), ("0", -1), (None, 7), ("new", 1)],
        [(str(i), i) for i in range(20, 5000)] + [("twice", 1)] * 3 + [("0", 0), (None, None), ("new", 1)],
    ]
    frames = [spark.createDataFrame(rows, columns) for rows in states]
    draft = Draft(spark, root)
    draft.write("t", frames[0], ["k"])
    first = draft.publish()
    size = folder_size(spark, f"{root}/t")[1]
    for before, after in zip(frames, frames[1:]):
        draft.update("t", row_changes(before, after))
        assert normalize(draft.read("t").collect()) == normalize(after.collect())
        version = draft.publish()
        old, new = read_differences(spark, root, "t", first, version)
        assert old.count() < 100 and normalize(row_changes(old, new).collect()) == normalize(row_changes(frames[0], after).collect())
        old, new = read_differences(spark, root, "t", version - 1, version)
        assert normalize(row_changes(old, new).collect()) == normalize(row_changes(before, after).collect())
    assert folder_size(spark, f"{root}/t")[1] < 2 * size
    assert {r.version for r in stored_versions(spark, root, ["t"]).collect()} >= {"3", "replaced"}
    draft.settle("t")
    draft.publish()
    retire_versions(spark, root)
    assert [tuple(r) for r in stored_versions(spark, root, ["t"]).collect()] == [("t", "4", len(states[2]))]
    assert normalize(draft.read("t").collect()) == normalize(states[2])
