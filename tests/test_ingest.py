"""Conversion and loading: ledgers, idempotent reruns, restart after a stop, failures.

Landed lines here are made up for the test, including deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wardline.plans import jobs
from wardline.schemas import LANDING_LINE_SCHEMA, LEDGER_SCHEMA
from wardline.sources.landing import read_landing
from wardline.sources.sinks import read_converted, read_ledger, read_raw

LANDED = dt.datetime(2026, 9, 30, 12, 0)


def event(i: int, raw_text: bool = False, **overrides) -> str:
    body = {
        "event_id": f"id-{i}", "attendance_id": "A1", "patient_id": "P1", "event_type": "ARRIVAL",
        "event_ts": "2026-09-30T10:00:00Z", "recorded_ts": "2026-09-30T10:01:00.000001+00:00",
        "source_system": "EDIS_NORTH", "patient_name": "Ann Example",
    }
    body.update(overrides)
    return json.dumps(body, ensure_ascii=not raw_text)


LINES = [
    ("landing/f1.jsonl", 1, event(1)),
    ("landing/f1.jsonl", 2, event(2, event_ts="not-a-time")),
    ("landing/f1.jsonl", 3, '{"event_id": "id-3", "attendance_id": "A1", "pat'),
    ("landing/f2.jsonl", 1, event(4, attendance_id=None)),
    ("landing/f2.jsonl", 2, event(1)),
    ("landing/f3.jsonl", 1, event(5, event_type="arrival")),
    ("landing/old.jsonl", 1, event(6)),
]


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="wardline-ingest-")


def lines_df(spark, lines=LINES):
    return spark.createDataFrame([(f, n, LANDED, line) for f, n, line in lines], LANDING_LINE_SCHEMA)


def ledger_df(spark, paths=("landing/old.jsonl",)):
    return spark.createDataFrame([(p,) for p in paths], LEDGER_SCHEMA)


def convert(spark, work, ledger, commit=True, lines=None):
    return jobs.convert_landing_files(
        lines if lines is not None else lines_df(spark), ledger, f"{work}/clean", f"{work}/quarantine",
        f"{work}/ledger", "2026-10-01", commit=commit,
    )


def test_clean_and_quarantine_split_every_line_once(spark, work):
    run = convert(spark, work, ledger_df(spark))
    assert (run.new_files, run.rows, run.valid_rows) == (3, 6, 3)
    clean = spark.read.parquet(f"{work}/clean")
    quarantine = spark.read.parquet(f"{work}/quarantine")
    assert clean.count() + quarantine.count() == 6
    reasons = {tuple(r.reasons) for r in quarantine.collect()}
    assert reasons == {("event_ts",), ("malformed_json",), ("attendance_id",)}
    assert quarantine.where("raw_line like '%not-a-time%'").first().event_ts == "not-a-time"
    assert {(r.year, r.month, r.day) for r in clean.select("year", "month", "day").collect()} == {(2026, 10, 1)}
    assert sorted(r.filepath for r in read_ledger(spark, f"{work}/ledger").collect()) == [
        "landing/f1.jsonl", "landing/f2.jsonl", "landing/f3.jsonl"]


def test_rerun_with_updated_ledger_adds_nothing(spark, work):
    convert(spark, work, ledger_df(spark))
    before = spark.read.parquet(f"{work}/clean").count()
    ledger = ledger_df(spark).unionByName(read_ledger(spark, f"{work}/ledger"))
    run = convert(spark, work, ledger)
    assert run.run_id is None
    assert spark.read.parquet(f"{work}/clean").count() == before


def test_restart_after_stop_before_commit_neither_loses_nor_doubles(spark, work):
    stopped = convert(spark, work, ledger_df(spark), commit=False)
    assert not os.path.exists(f"{work}/ledger")
    again = convert(spark, work, ledger_df(spark))
    assert again.run_id == stopped.run_id
    assert spark.read.parquet(f"{work}/clean").count() == 3
    assert spark.read.parquet(f"{work}/quarantine").count() == 3


def test_failed_write_leaves_ledger_unchanged(spark, work):
    os.makedirs(work, exist_ok=True)
    with open(f"{work}/quarantine", "w") as blocker:
        blocker.write("a file where the quarantine folder should go")
    with pytest.raises(Exception):
        convert(spark, work, ledger_df(spark))
    assert not os.path.exists(f"{work}/ledger")


def test_idle_run_is_a_no_op_and_strict_raises(spark, work):
    ledger = ledger_df(spark, [f for f, _, _ in LINES])
    assert convert(spark, work, ledger).run_id is None
    assert not os.path.exists(f"{work}/clean")
    with pytest.raises(ValueError):
        jobs.convert_landing_files(lines_df(spark), ledger, f"{work}/c", f"{work}/q", f"{work}/l", "2026-10-01", strict=True)


def test_only_invalid_rows_still_writes_quarantine(spark, work):
    bad = [("landing/bad.jsonl", 1, "{broken"), ("landing/bad.jsonl", 2, event(9, recorded_ts="junk"))]
    run = convert(spark, work, ledger_df(spark), lines=lines_df(spark, bad))
    assert run.valid_rows == 0
    assert spark.read.parquet(f"{work}/quarantine").count() == 2
    assert not os.path.exists(f"{work}/clean")


def test_load_stamps_lineage_and_reruns_append_nothing(spark, work):
    convert(spark, work, ledger_df(spark))
    converted = read_converted(spark, f"{work}/clean")
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    first = jobs.load_converted_files(converted, empty, f"{work}/raw", f"{work}/load_ledger", "2026-10-01 00:00:00")
    assert first.rows == 3
    raw = read_raw(spark, f"{work}/raw")
    assert raw.select("ingestion_ts").distinct().collect()[0][0] == dt.datetime(2026, 10, 1)
    assert raw.where(F.col("source_filename").contains("/clean/")).count() == 3
    second = jobs.load_converted_files(
        converted, read_ledger(spark, f"{work}/load_ledger"), f"{work}/raw", f"{work}/load_ledger"
    )
    assert second.run_id is None and read_raw(spark, f"{work}/raw").count() == 3


def test_landing_reader_numbers_lines_per_file(spark, work):
    folder = f"{work}/landing/year=2026"
    os.makedirs(folder)
    with open(f"{folder}/a.jsonl", "w", encoding="utf-8") as fh:
        fh.write(event(1) + "\n" + event(2) + "\n")
    with open(f"{folder}/b.jsonl", "w", encoding="utf-8") as fh:
        fh.write(event(3, raw_text=True, patient_name="SØREN") + "\n")
    lines = read_landing(spark, f"{work}/landing")
    got = sorted((os.path.basename(r.file_path), r.line_no) for r in lines.collect())
    assert got == [("a.jsonl", 1), ("a.jsonl", 2), ("b.jsonl", 1)]
    assert lines.where("line_no = 1 and file_path like '%b.jsonl'").first().line.count("Ø") == 1


def test_only_new_files_are_read(spark, work):
    folder = f"{work}/landing"
    os.makedirs(folder)
    for name, lines in (("old.jsonl", [event(1)]), ("new.jsonl", [event(2), event(3)])):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    ledger = spark.createDataFrame([(f"file:{folder}/old.jsonl",)], LEDGER_SCHEMA)
    pending = jobs.pending_landing(spark, folder, ledger)
    assert sorted(os.path.basename(r.file_path) for r in pending.collect()) == ["new.jsonl", "new.jsonl"]
    jobs.convert_landing_files(pending, ledger, f"{work}/clean", f"{work}/q", f"{work}/l", "2026-10-01")
    converted = jobs.pending_converted(spark, f"{work}/clean", spark.createDataFrame([], LEDGER_SCHEMA))
    assert converted.count() == 2 and converted.where("year = '2026' or year = 2026").count() == 2
    loaded_ledger = converted.select(F.col("converted_file").alias("filepath")).distinct()
    assert jobs.pending_converted(spark, f"{work}/clean", loaded_ledger).count() == 0


def test_split_reader_numbers_lines_of_large_files_exactly(spark, work):
    folder = f"{work}/big"
    os.makedirs(folder)
    with open(f"{folder}/big.jsonl", "w", encoding="utf-8") as fh:
        fh.write("\n".join(event(i) for i in range(1, 4001)) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        from wardline.sources.landing import read_landing_split

        lines = read_landing_split(spark, folder)
        got = {r.line_no: json.loads(r.line)["event_id"] for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i: f"id-{i}" for i in range(1, 4001)}


def test_blank_lines_are_kept_and_empty_files_have_none(spark, work):
    folder = f"{work}/blank"
    os.makedirs(folder)
    with open(f"{folder}/a.jsonl", "w", encoding="utf-8") as fh:
        fh.write(event(1) + "\n\n" + event(2) + "\n")
    open(f"{folder}/empty.jsonl", "w").close()
    from wardline.sources.landing import read_landing_split

    for reader in (read_landing, read_landing_split):
        rows = sorted((os.path.basename(r.file_path), r.line_no, r.line == "") for r in reader(spark, folder).collect())
        assert rows == [("a.jsonl", 1, False), ("a.jsonl", 2, True), ("a.jsonl", 3, False)], reader.__name__
    validated = jobs.validate_lines(read_landing(spark, folder))
    assert [tuple(r.reasons) for r in validated.where("line_no = 2").collect()] == [("malformed_json",)]


def test_one_day_of_converted_files_is_pruned_by_folder(spark, work):
    from wardline.sources.sinks import read_converted_day

    for i, day in enumerate(("2026-09-30", "2026-10-01")):
        lines = lines_df(spark, [(f"landing/{day}.jsonl", 1, event(100 + i))])
        jobs.convert_landing_files(lines, ledger_df(spark), f"{work}/clean", f"{work}/q", f"{work}/l-{day}", day)
    one = read_converted_day(spark, f"{work}/clean", "2026-10-01")
    assert one.count() == 1
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_strict_build_raises_on_failed_checks(spark, work):
    from wardline.schemas import RAW_SCHEMA

    t = dt.datetime(2026, 2, 1)
    rows = [("e1", "A1", "P1", "ARRIVAL", t, t, "SYS", "Ann", "f", t),
            ("e2", "A1", "P1", "DISCHARGE_HOME", t - dt.timedelta(days=31), t, "SYS", "Ann", "f", t)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    report = jobs.build_ed_marts(raw, f"{work}/marts", "2026-10-01 00:00:00")["check_report"]
    failed = {(r.check_name, r.status) for r in report.where("status != 'pass'").collect()}
    assert failed == {("discharge_order", "fail")}
    with pytest.raises(ValueError, match="discharge_order"):
        jobs.build_ed_marts(raw, f"{work}/marts2", "2026-10-01 00:00:00", strict=True)


def test_replay_adds_recovered_lines_once_and_leaves_bad_ones(spark, work):
    lines = lines_df(spark, [("landing/x.jsonl", 1, event(1, event_ts="31/12/2025 14:05")), ("landing/x.jsonl", 2, "{broken")])
    jobs.convert_landing_files(lines, ledger_df(spark), f"{work}/clean", f"{work}/q", f"{work}/l", "2026-10-01")
    for recovered in (1, 0):
        held = jobs.quarantined(spark, f"{work}/q", f"{work}/replayed")
        replayed = jobs.materialize(jobs.replay_quarantine(held, ("line_id",)))
        assert jobs.apply_replay(replayed, f"{work}/clean", f"{work}/replayed", "2026-10-02") == recovered
    assert [r.event_ts for r in spark.read.parquet(f"{work}/clean").collect()] == [dt.datetime(2025, 12, 31, 14, 5)]
    assert [r.raw_line for r in jobs.quarantined(spark, f"{work}/q", f"{work}/replayed").collect()] == ["{broken"]


def test_restart_with_more_files_keeps_every_line_once(spark, work):
    first = [("landing/a.jsonl", 1, event(1)), ("landing/a.jsonl", 2, "{broken")]
    more = [("landing/b.jsonl", 1, event(2)), ("landing/b.jsonl", 2, "[]")]
    roots = f"{work}/clean", f"{work}/q", f"{work}/l"
    jobs.convert_landing_files(lines_df(spark, first), ledger_df(spark), *roots, "2026-10-01", commit=False)
    jobs.convert_landing_files(lines_df(spark, first + more), ledger_df(spark), *roots, "2026-10-02")
    assert sorted(r.event_id for r in spark.read.parquet(roots[0]).collect()) == ["id-1", "id-2"]
    assert sorted(r.raw_line for r in spark.read.parquet(roots[1]).collect()) == ["[]", "{broken"]
    converted = jobs.pending_converted(spark, roots[0], ledger_df(spark))
    one = converted.where("event_id = 'id-1'")
    jobs.load_converted_files(one, ledger_df(spark), f"{work}/raw", f"{work}/ll", "2026-10-02 00:00:00", commit=False)
    jobs.load_converted_files(converted, ledger_df(spark), f"{work}/raw", f"{work}/ll", "2026-10-02 00:00:00")
    assert sorted(r.event_id for r in spark.read.parquet(f"{work}/raw").collect()) == ["id-1", "id-2"]


@pytest.mark.parametrize(
    "line, malformed",
    [
        ('{"event_id": "a"}', False), ('{"event_id": "a"}\t', False), (' {"event_id": "a"}\r', False), ("{}", False),
        ('{"event_id": "a"}{"event_id": "b"}', True), ('{"event_id": "a"},{"event_id": "b"}', True),
        ('{"event_id": "a"} b}', True), ('{"event_id": "a"}]', True), ('{"event_id": "a"}] [{}', True),
        ('{"event_id": "a"', True), ("[]", True), ("1", True), ("null", True), ("", True), (" ", True), (None, True),
    ],
)
def test_a_line_is_one_complete_object(spark, line, malformed):
    from wardline.operators.validate import scan_json_lines

    lines = spark.createDataFrame([("f", 1, line)], "file_path string, line_no int, line string")
    row = scan_json_lines(lines).first()
    assert (row.malformed, row.event_id) == (malformed, None if malformed or line == "{}" else "a")


def test_a_last_blank_line_counts_and_names_may_have_blanks(spark, work):
    folder = f"{work}/odd names"
    os.makedirs(folder)
    with open(f"{folder}/f 1.jsonl", "w", encoding="utf-8") as fh:
        fh.write("a\n\n")
    from wardline.sources.landing import read_landing_split

    assert read_landing(spark, folder).count() == read_landing_split(spark, folder).count() == 2
    pending = jobs.pending_landing(spark, folder, ledger_df(spark))
    seen = pending.select(F.col("file_path").alias("filepath")).distinct()
    assert pending.count() == 2 and jobs.pending_landing(spark, folder, seen).count() == 0


def test_rebuilds_publish_identical_versions(spark, work):
    from tests.conftest import normalize
    from wardline.schemas import RAW_SCHEMA
    from wardline.sources.versions import current_version, read_version

    t = dt.datetime(2026, 2, 1)
    raw = spark.createDataFrame([("e1", "A1", "P1", "ARRIVAL", t, t, "SYS", "Ann", "f", t)], RAW_SCHEMA)
    jobs.build_ed_marts(raw, f"{work}/marts", "2026-10-01 00:00:00")
    jobs.build_ed_marts(raw, f"{work}/marts", "2026-10-01 00:00:00")
    assert current_version(spark, f"{work}/marts") == 2
    tables = jobs.MART_TABLES + ["check_report"]
    first = read_version(spark, f"{work}/marts", tables, 1)
    second = read_version(spark, f"{work}/marts", tables)
    for name in tables:
        assert normalize(first[name].collect()) == normalize(second[name].collect())
