"""Ready-made queries over a folder of pipeline tables.

Every function takes a Spark session and a folder holding the pipeline's
tables as ``<name>.parquet`` (``ed_raw``, ``converted_events``,
``landing_lines``, ``convert_ledger``, ``load_ledger``, ``quarantine_rows``,
``conversion_log``)
and returns a DataFrame. Queries that write (conversion, loading, mart
builds) write into a fresh folder under the session's shared checkpoint
directory and return what they read back; the input folder is never changed.

The tables are a snapshot taken at 2026-10-01 00:00:00, which is therefore the
run date, load time and check time used below.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.timestamps import ntz_literal
from wardline.operators.changes import change_feed
from wardline.operators.fields import field_inventory
from wardline.operators.ledger import ledger_after, new_files, unprocessed
from wardline.operators.temporal import version_at
from wardline.operators import validate
from wardline.operators.validate import unknown_event_types, validate_lines
from wardline.plans import analytics, checks, erasure, history, jobs, models
from wardline.plans.incremental import build_and_publish, merge_and_publish, read_marts
from wardline.plans.publish import build_envelopes, publish_json_lines, read_published
from wardline.plans.views import publish_views, view_sizes
from wardline.schemas import DATE_PARTS, EVENT_FIELDS, EVENT_SCHEMA
from wardline.session import new_work_dir
from wardline.sources import compaction, sinks
from wardline.sources.sinks import RUN, read_converted, read_ledger, read_raw
from wardline.sources.tables import read_table
from wardline.sources.versions import Draft, read_differences, read_keys, stored_versions

# The snapshot instant of the tables: run date, load run time and check time.
SNAPSHOT = "2026-10-01 00:00:00"
RUN_DATE = "2026-10-01"
# Past instant used by the point-in-time views.
PAST_INSTANT = "2026-06-01 00:00:00"
# The patients who asked for their data to be erased.
ERASED_PATIENTS = ["P0000000000", "P0000000001"]


def _raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "ed_raw")


def _staged(spark: SparkSession, sf_dir: str) -> DataFrame:
    return models.stg_ed_events(_raw(spark, sf_dir))


def _marts(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return jobs.ed_marts(_raw(spark, sf_dir))


# ---------------------------------------------------------------------------
# The model


def stg_ed_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One normalized row per event id, the latest recorded delivery winning."""
    return _staged(spark, sf_dir)


def normalize_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw row with staging's column mapping and case rules, copies kept."""
    return models.normalize_events(_raw(spark, sf_dir))


def dedup_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The winning raw row per event id, all ten raw columns unchanged."""
    return models.dedup_latest(_raw(spark, sf_dir))


def exclude_test_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged events without those sent by the test systems."""
    return models.exclude_test_data(_staged(spark, sf_dir))


def dim_patient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type-2 patient history: one row per run of the same name, in event-time order."""
    return models.dim_patient(jobs.materialize(_staged(spark, sf_dir)))


def scd2_current_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The patient history with a flag on each patient's open version."""
    return models.scd2_current_flag(dim_patient(spark, sf_dir))


def scd2_null_safe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Patient history in which a null name is a value of its own."""
    return models.dim_patient(jobs.materialize(_staged(spark, sf_dir)), null_safe=True)


def patient_name_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The staged events at which a patient version opens."""
    return models.patient_name_changes(_staged(spark, sf_dir))


def patient_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each patient's version in force at the past instant."""
    return version_at(dim_patient(spark, sf_dir), PAST_INSTANT)


def fact_ed_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every staged event with the patient version in force at its time."""
    return _marts(spark, sf_dir)["fact_ed_events"]


def point_in_time_half_open(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Event facts matched to versions by half-open intervals (no gaps)."""
    m = _marts(spark, sf_dir)
    return models.fact_ed_events(m["stg_ed_events"], m["dim_patient"], half_open=True)


def fact_ed_attendances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per attendance: milestones, minute waits, version at arrival."""
    return _marts(spark, sf_dir)["fact_ed_attendances"]


def attendance_snapshot_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attendance rows as they stood using only events recorded by the past instant."""
    raw = _raw(spark, sf_dir).where(F.col("recorded_ts") <= ntz_literal(PAST_INSTANT))
    return jobs.ed_marts(raw)["fact_ed_attendances"]


def attendance_spine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct (attendance, system, patient) triples."""
    return models.attendance_spine(_staged(spark, sf_dir))


def milestone_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per attendance, the event time of the latest recorded event of each milestone."""
    return models.milestone_pivot(_staged(spark, sf_dir))


def milestone_modified_ts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Milestone times plus the recorded time of each winning event."""
    return models.milestone_pivot(_staged(spark, sf_dir), modified=True)


def latest_arrival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per attendance with one, its latest recorded arrival time."""
    return models.latest_milestone(_staged(spark, sf_dir), "ARRIVAL", "arrival_ts")


def latest_triage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per attendance with one, its latest recorded triage time."""
    return models.latest_milestone(_staged(spark, sf_dir), "TRIAGE_COMPLETED", "triage_ts")


def latest_review(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per attendance with one, its latest recorded clinical review time."""
    return models.latest_milestone(_staged(spark, sf_dir), "CLINICAL_REVIEW_STARTED", "clinic_review_ts")


def latest_discharge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per attendance with one, its latest recorded home discharge time."""
    return models.latest_milestone(_staged(spark, sf_dir), "DISCHARGE_HOME", "discharge_ts")


def discharge_any_method(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per attendance, when and how it left, counting every way of leaving."""
    return models.discharge_any_method(_staged(spark, sf_dir))


# ---------------------------------------------------------------------------
# Checks


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null counts of the 27 not-null checks."""
    return checks.check_not_null(_marts(spark, sf_dir))


def check_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated key values of the four keyed relations."""
    return checks.check_unique(_marts(spark, sf_dir))


def check_not_empty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact tables without rows."""
    return checks.check_not_empty(_marts(spark, sf_dir))


def check_discharge_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attendances discharged before they arrived."""
    return checks.check_discharge_order(fact_ed_attendances(spark, sf_dir))


def check_no_future_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged events recorded after the snapshot time."""
    return checks.check_no_future_events(_staged(spark, sf_dir), SNAPSHOT)


def check_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Status of all 35 checks with warn or error severity applied."""
    return checks.check_report(_marts(spark, sf_dir), SNAPSHOT)


def error_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Discharges before arrival, missing attendance ids, attendances never arrived."""
    m = _marts(spark, sf_dir)
    return analytics.error_log(m["stg_ed_events"], m["fact_ed_attendances"])


# ---------------------------------------------------------------------------
# Reports


def daily_attendance_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per arrival date and system: attendances, milestone counts, mean waits."""
    return analytics.daily_attendance_summary(fact_ed_attendances(spark, sf_dir))


def wait_time_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 90th percentile waits per system and month."""
    return analytics.wait_time_percentiles(fact_ed_attendances(spark, sf_dir))


def _departures(marts: dict[str, DataFrame]) -> DataFrame:
    return models.discharge_any_method(marts["stg_ed_events"])


def attendance_length_of_stay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per arrival date and system: ways of leaving and stay lengths."""
    m = _marts(spark, sf_dir)
    return analytics.attendance_length_of_stay(m["fact_ed_attendances"], _departures(m))


def patient_version_attendances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per patient version: attendances that arrived under it."""
    m = _marts(spark, sf_dir)
    return analytics.patient_version_attendances(m["dim_patient"], m["fact_ed_attendances"])


def hourly_occupancy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per hour and system: attendances present, arriving and leaving."""
    m = _marts(spark, sf_dir)
    return analytics.hourly_occupancy(m["fact_ed_attendances"], _departures(m), SNAPSHOT)


def distinct_patients_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Arrivals and approximate distinct arriving patients per month."""
    return analytics.distinct_patients_monthly(_staged(spark, sf_dir))


def lateness_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recording delay distribution per source system."""
    return analytics.lateness_percentiles(_staged(spark, sf_dir))


def milestone_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per attendance and milestone: candidates and whether the winner is latest."""
    return analytics.milestone_revisions(_staged(spark, sf_dir))


def event_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per event id: file and load run of the winning delivery, delivery count."""
    return analytics.event_lineage(_raw(spark, sf_dir))


def reconcile_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per converted file: converted rows, loaded rows, load runs, ledger status."""
    return analytics.reconcile_by_file(
        read_table(spark, sf_dir, "converted_events"),
        _raw(spark, sf_dir),
        read_table(spark, sf_dir, "load_ledger"),
    )


def reconcile_landing_to_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per landed file: where its lines are, from landing to the raw table."""
    tables = ["landing_lines", "conversion_log", "convert_ledger", "quarantine_rows", "converted_events", "load_ledger", "ed_raw"]
    return analytics.reconcile_landing_to_raw(*[read_table(spark, sf_dir, t) for t in tables])


def attendance_pathways(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The routes through the department, with how many took each and how long."""
    return analytics.attendance_pathways(_staged(spark, sf_dir))


def patient_reattendances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attendances within seven days of the same patient's previous arrival."""
    return analytics.patient_reattendances(fact_ed_attendances(spark, sf_dir))


# ---------------------------------------------------------------------------
# Landing lines: parsing and validation


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "landing_lines")


def _new_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return unprocessed(_lines(spark, sf_dir), read_table(spark, sf_dir, "convert_ledger"), "file_path")


def discover_new_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed files the converter has not finished."""
    return new_files(_lines(spark, sf_dir), read_table(spark, sf_dir, "convert_ledger"))


def scan_json_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landed line parsed into the eight fields as text."""
    return validate.scan_json_lines(_lines(spark, sf_dir)).drop("line")


def coerce_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landed line with times coerced to UTC, unparseable times null."""
    return validate_lines(_lines(spark, sf_dir)).select("file_path", "line_no", *EVENT_FIELDS)


def split_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landed line judged valid or quarantined, with reasons."""
    return validate_lines(_lines(spark, sf_dir)).select("file_path", "line_no", "valid", "reasons")


def quarantine_long_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As split_quarantine, also rejecting text fields over 50 bytes."""
    validated = validate_lines(_lines(spark, sf_dir), max_bytes=50)
    return validated.select("file_path", "line_no", "valid", "reasons")


def validate_event_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed lines whose type is not exactly one of the six known types."""
    return unknown_event_types(validate.scan_json_lines(_lines(spark, sf_dir)))


def check_batch_guards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether a conversion run would find no files, new files, rows or valid rows."""
    return jobs.batch_guards(_lines(spark, sf_dir), read_table(spark, sf_dir, "convert_ledger"))


def replay_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantined lines re-validated after repairing day-first event times."""
    work = new_work_dir(spark, "replay")
    # The table has no line numbers, so a line is named by its place in it.
    rows = read_table(spark, sf_dir, "quarantine_rows").withColumn("line_id", F.monotonically_increasing_id().cast("string"))
    replayed = jobs.materialize(jobs.replay_quarantine(rows, ("source_filename", "line_id")))
    jobs.apply_replay(replayed, f"{work}/clean", f"{work}/replayed", RUN_DATE)
    return replayed.drop("line_id")


# ---------------------------------------------------------------------------
# Conversion, loading and their sinks (each writes into a fresh work folder)


def _convert(spark: SparkSession, sf_dir: str, work: str, commit: bool = True) -> jobs.ConversionRun:
    return jobs.convert_landing_files(
        _lines(spark, sf_dir),
        read_table(spark, sf_dir, "convert_ledger"),
        f"{work}/clean",
        f"{work}/quarantine",
        f"{work}/convert_ledger",
        RUN_DATE,
        commit=commit,
    )


_CLEAN_COLUMNS = EVENT_FIELDS + DATE_PARTS


_CLEAN_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField(p, T.StringType()) for p in DATE_PARTS + [RUN]]
)
_QUARANTINE_COLUMNS = ["file_path", "line_no", *EVENT_FIELDS, "raw_line", "reasons", *DATE_PARTS]
_QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in EVENT_FIELDS + ["raw_line"]]
    + [T.StructField("reasons", T.ArrayType(T.StringType()))]
    + [T.StructField(p, T.StringType()) for p in DATE_PARTS + [RUN]]
)


def _read_written(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a folder written here; the explicit schema keeps date folders as zero-padded text."""
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], schema)
        raise


def landed_field_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every field that producers send in landed lines, with its JSON types and dates."""
    return field_inventory(read_table(spark, sf_dir, "landing_lines"))


def convert_landing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean rows of one conversion run over the new landed files."""
    work = new_work_dir(spark, "convert")
    _convert(spark, sf_dir, work)
    return _read_written(spark, f"{work}/clean", _CLEAN_SCHEMA).select(*_CLEAN_COLUMNS)


def sink_parquet_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean rows written under the run date and read back."""
    return convert_landing_files(spark, sf_dir)


def sink_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected lines written to their own dated folder and read back."""
    work = new_work_dir(spark, "convert")
    _convert(spark, sf_dir, work)
    return _read_written(spark, f"{work}/quarantine", _QUARANTINE_SCHEMA).select(*_QUARANTINE_COLUMNS)


def commit_file_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The convert ledger after one conversion run."""
    work = new_work_dir(spark, "convert")
    _convert(spark, sf_dir, work)
    given = read_table(spark, sf_dir, "convert_ledger")
    return ledger_after(given, read_ledger(spark, f"{work}/convert_ledger"), "filepath")


def scan_parquet_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Converted rows of the latest conversion date."""
    converted = read_table(spark, sf_dir, "converted_events")
    latest = converted.agg(F.max(F.struct(*DATE_PARTS)).alias("d")).first()["d"]
    if latest is None:
        return converted.drop(*DATE_PARTS)
    today = (F.col("year") == latest["year"]) & (F.col("month") == latest["month"]) & (
        F.col("day") == latest["day"]
    )
    return converted.where(today).select(*EVENT_FIELDS, "converted_file")


def load_file_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Converted files still to be loaded, with their row counts."""
    pending = unprocessed(
        read_table(spark, sf_dir, "converted_events"), read_table(spark, sf_dir, "load_ledger"), "converted_file"
    )
    return pending.groupBy(F.col("converted_file").alias("url")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def stamp_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Converted rows with source file and load time, date folders dropped."""
    return jobs.stamp_lineage(read_table(spark, sf_dir, "converted_events"), SNAPSHOT)


def _load(spark: SparkSession, sf_dir: str, work: str, converted: DataFrame | None = None, commit: bool = True) -> jobs.LoadRun:
    return jobs.load_converted_files(
        converted if converted is not None else read_table(spark, sf_dir, "converted_events"),
        read_table(spark, sf_dir, "load_ledger"),
        f"{work}/raw",
        f"{work}/load_ledger",
        SNAPSHOT,
        commit=commit,
    )


def union_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw and converted events in one table, matched by column name, every row kept."""
    return sinks.union_batches(_raw(spark, sf_dir), read_table(spark, sf_dir, "converted_events")).select(
        *EVENT_FIELDS, "source_filename", "ingestion_ts", *DATE_PARTS, "converted_file"
    )


def append_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rows one load run appends; an idle run appends, and so returns, nothing."""
    work = new_work_dir(spark, "load")
    _load(spark, sf_dir, work)
    return read_raw(spark, f"{work}/raw")


def load_converted_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rows one load run appends to the raw table."""
    return append_raw(spark, sf_dir)


# ---------------------------------------------------------------------------
# Whole cycles


def build_ed_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full rebuild of staging, history and facts, with the checks; the attendance fact."""
    work = new_work_dir(spark, "marts")
    return jobs.build_ed_marts(_raw(spark, sf_dir), f"{work}/marts", SNAPSHOT)["fact_ed_attendances"]


def _cycle(spark: SparkSession, sf_dir: str, work: str, stop_before_commit: bool) -> DataFrame:
    """Convert, load and return the full raw table (given raw plus everything appended)."""
    if stop_before_commit:
        _convert(spark, sf_dir, work, commit=False)
    _convert(spark, sf_dir, work, commit=True)
    given = read_table(spark, sf_dir, "converted_events").select(*EVENT_FIELDS, "converted_file")
    fresh = _read_converted_folder(spark, f"{work}/clean")
    converted = given.unionByName(fresh) if fresh is not None else given
    if stop_before_commit:
        _load(spark, sf_dir, work, converted, commit=False)
    _load(spark, sf_dir, work, converted, commit=True)
    return _raw(spark, sf_dir).unionByName(read_raw(spark, f"{work}/raw"))


def _read_converted_folder(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return read_converted(spark, root).select(*EVENT_FIELDS, "converted_file")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return None
        raise


def scheduled_ed_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One cycle: convert, load, rebuild, check; the attendance fact."""
    work = new_work_dir(spark, "refresh")
    raw = _cycle(spark, sf_dir, work, stop_before_commit=False)
    return jobs.build_ed_marts(raw, f"{work}/marts", SNAPSHOT)["fact_ed_attendances"]


def resume_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged events after a cycle stopped before its ledger commits and restarted."""
    work = new_work_dir(spark, "resume")
    raw = _cycle(spark, sf_dir, work, stop_before_commit=True)
    return models.stg_ed_events(raw)


def _unloaded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Converted rows still to be loaded, as raw rows."""
    pending = unprocessed(
        read_table(spark, sf_dir, "converted_events"), read_table(spark, sf_dir, "load_ledger"), "converted_file"
    )
    return jobs.stamp_lineage(pending, SNAPSHOT)


def _unconverted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid lines of landed files still to be converted, as raw rows."""
    valid = validate_lines(_new_lines(spark, sf_dir)).where("valid")
    return jobs.stamp_lineage(valid.withColumnRenamed("file_path", "converted_file"), SNAPSHOT)


def incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The attendance fact after merging unloaded converted rows into built marts."""
    root = f"{new_work_dir(spark, 'merge')}/marts"
    build_and_publish(spark, root, _raw(spark, sf_dir))
    merge_and_publish(spark, root, _unloaded(spark, sf_dir))
    return read_marts(spark, root)["fact_ed_attendances"]


def retire_mart_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is stored of the marts after three refreshes, each replacing the one before."""
    root = f"{new_work_dir(spark, 'replace')}/marts"
    build_and_publish(spark, root, _raw(spark, sf_dir))
    merge_and_publish(spark, root, _unloaded(spark, sf_dir), retire=True)
    merge_and_publish(spark, root, _unconverted(spark, sf_dir), retire=True)
    stored = stored_versions(spark, root, ["dim_patient", "fact_ed_events", "fact_ed_attendances"])
    return stored.select("relation", "row_count")


def compact_raw_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored raw table by load month after the small files of its loads were merged."""
    root = f"{new_work_dir(spark, 'compact')}/stored"
    compaction.store_loads(spark, root, _raw(spark, sf_dir))
    compaction.compact(spark, root)
    return compaction.stored_months(spark, root)


def erase_patients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows left and removed per stored table and mart after two patients were erased."""
    root = f"{new_work_dir(spark, 'erase')}/stored"
    erasure.store_tables(spark, root, {name: read_table(spark, sf_dir, name) for name in erasure.EVENT_TABLES})
    return erasure.erase_patients(spark, root, ERASED_PATIENTS)


def attendance_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The attendance rows that merging all waiting events inserts, updates or deletes."""
    root = f"{new_work_dir(spark, 'feed')}/marts"
    old = build_and_publish(spark, root, _raw(spark, sf_dir))
    new = merge_and_publish(spark, root, _unloaded(spark, sf_dir).unionByName(_unconverted(spark, sf_dir)))
    before, after = read_differences(spark, root, "fact_ed_attendances", old, new)
    return change_feed(before, after, jobs.MART_KEYS["fact_ed_attendances"])


def delivery_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each event waiting to be loaded changes, reading only stored files that may hold it."""
    root = f"{new_work_dir(spark, 'effects')}/stored"
    draft = Draft(spark, root)
    draft.write("ed_raw", _raw(spark, sf_dir), ["event_id"])
    draft.publish()
    waiting = _unloaded(spark, sf_dir)
    return analytics.delivery_effects(read_keys(spark, root, "ed_raw", waiting), waiting)


def attendance_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every state that each attendance's milestones have had since its first load."""
    return history.attendance_versions(_raw(spark, sf_dir))


def arrival_count_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How later loads revised the number of arrivals reported for each day."""
    return history.arrival_count_revisions(_raw(spark, sf_dir))


def latency_target_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events available within the accepted time, per load date and system, waiting ones included."""
    waiting = _unloaded(spark, sf_dir).unionByName(_unconverted(spark, sf_dir))
    return history.latency_target_report(_raw(spark, sf_dir).unionByName(waiting))


def materialize_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row counts of the named model views after a load that came later than their definition."""
    work = new_work_dir(spark, "views")
    _raw(spark, sf_dir).withColumn(RUN, F.lit("history")).write.partitionBy(RUN).parquet(f"{work}/raw")
    schema = "views_" + work.rsplit("-", 1)[1]
    publish_views(spark, f"{work}/raw", schema)
    _load(spark, sf_dir, work)
    return view_sizes(spark, schema)


# ---------------------------------------------------------------------------
# Publishing events


def publish_event_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Envelope staged business fields as new events and publish them as JSON lines."""
    staged = _staged(spark, sf_dir)
    fields = staged.select(
        "attendance_id",
        F.col("patient_key").alias("patient_id"),
        "event_type",
        "event_ts",
        "source_system",
        "patient_name",
    )
    work = new_work_dir(spark, "publish")
    envelopes = build_envelopes(fields)
    publish_json_lines(envelopes, f"{work}/landing")
    return read_published(spark, f"{work}/landing")
