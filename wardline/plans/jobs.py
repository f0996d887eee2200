"""Batch runs of the pipeline: convert landed files, load converted files, build the marts.

Each run is restartable. It notes its files, writes their data under a partition
of its own name, and records the files in the ledger only after every write
succeeded. A run stopped in between is repeated with the same files under the same
name, and overwrites its partial output: no event is lost and none is doubled,
also if more files have arrived meanwhile.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.timestamps import date_parts, ntz_literal, parse_day_first_minute, parse_event_time, utc_now
from wardline.operators.ledger import unprocessed
from wardline.operators.quality import raise_on_failures
from wardline.operators.validate import validate_lines
from wardline.plans import models
from wardline.plans.checks import check_report
from wardline.schemas import DATE_PARTS, EVENT_FIELDS, EVENT_SCHEMA, LANDING_LINE_SCHEMA, RAW_FIELDS
from wardline.sources.landing import list_files, read_landing
from wardline.sources import versions
from wardline.sources.sinks import RUN, commit_ledger, open_runs, read_ledger, write_run


CONVERTED_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [T.StructField(p, T.StringType()) for p in DATE_PARTS]
    + [T.StructField("run", T.StringType()), T.StructField("converted_file", T.StringType())]
)

# ---------------------------------------------------------------------------
# Conversion: landed JSON lines -> clean Parquet + quarantine


def clean_rows(validated: DataFrame, run_date: str) -> DataFrame:
    """Valid lines as typed events, stamped with the zero-padded run date."""
    parts = date_parts(ntz_literal(f"{run_date} 00:00:00"))
    return validated.where("valid").select(
        *EVENT_FIELDS, *[parts[p].alias(p) for p in DATE_PARTS]
    )


def quarantine_rows(validated: DataFrame, run_date: str, keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Rejected lines with their text fields, original line, reasons and run date."""
    parts = date_parts(ntz_literal(f"{run_date} 00:00:00"))
    return validated.where(~F.col("valid")).select(
        *keep,
        *[F.col(f"text_{c}").alias(c) for c in EVENT_FIELDS],
        "raw_line",
        "reasons",
        *[parts[p].alias(p) for p in DATE_PARTS],
    )


@dataclass
class ConversionRun:
    """What a conversion did: the name of its last run (None when idle) and counts of all its runs."""

    run_id: str | None
    new_files: int
    rows: int
    valid_rows: int


def convert_landing_files(
    lines: DataFrame,
    convert_ledger: DataFrame,
    clean_root: str,
    quarantine_root: str,
    ledger_root: str,
    run_date: str,
    strict: bool = False,
    commit: bool = True,
    max_bytes: int | None = None,
) -> ConversionRun:
    """Convert every landed file not yet in the ledger; record them after both writes.

    ``lines`` holds ``file_path, line_no, line`` (see :func:`pending_landing`,
    which reads only files the ledger lacks). An idle run (no new files)
    writes nothing. ``commit=False`` stops after the data writes, leaving the
    ledger as it was, as a crash there would. ``strict`` raises on an idle run
    or a run without valid rows, after writing its quarantine.
    """
    pending = unprocessed(lines, convert_ledger, "file_path")
    done = ConversionRun(None, 0, 0, 0)
    for run_id, date, rows in open_runs(pending, "file_path", ledger_root, run_date):
        validated = validate_lines(rows, max_bytes=max_bytes).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counts = validated.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if("valid").alias("valid"),
                F.count_distinct("file_path").alias("files"),
            ).first()
            if counts["valid"] > 0:
                write_run(clean_rows(validated, date), clean_root, run_id, DATE_PARTS)
            if counts["rows"] > counts["valid"]:
                write_run(quarantine_rows(validated, date), quarantine_root, run_id, DATE_PARTS)
            if commit:
                commit_ledger(validated.select("file_path"), ledger_root, run_id)
        finally:
            validated.unpersist()
        done = ConversionRun(
            run_id, done.new_files + counts["files"], done.rows + counts["rows"], done.valid_rows + counts["valid"]
        )
    if strict and done.run_id is None:
        raise ValueError("no new landed files to convert")
    if strict and done.valid_rows == 0:
        raise ValueError("no valid rows in the new landed files")
    return done


def batch_guards(lines: DataFrame, convert_ledger: DataFrame) -> DataFrame:
    """The four run guards as rows ``guard, value, triggered`` (no files, no new files, ...)."""
    pending = unprocessed(lines, convert_ledger, "file_path")
    validated = validate_lines(pending)
    all_files = lines.agg(F.count_distinct("file_path").alias("v")).select(
        F.lit("no_files").alias("guard"), "v"
    )
    new = validated.agg(
        F.count_distinct("file_path").alias("new_files"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("valid").alias("valid_rows"),
    )
    stacked = new.select(
        F.explode(
            F.array(
                F.struct(F.lit("no_new_files").alias("guard"), F.col("new_files").alias("v")),
                F.struct(F.lit("no_rows").alias("guard"), F.col("rows").alias("v")),
                F.struct(F.lit("no_valid_rows").alias("guard"), F.col("valid_rows").alias("v")),
            )
        ).alias("g")
    ).select("g.guard", "g.v")
    out = all_files.unionByName(stacked)
    return out.select(
        "guard", F.col("v").cast("bigint").alias("value"), (F.col("v") == 0).alias("triggered")
    )


def new_paths(listing: DataFrame, ledger: DataFrame) -> list[str]:
    """Where the listed files absent from the ledger lie.

    The driver receives their paths, which suits a run over some thousand files.
    :mod:`wardline.streaming.arrivals` finds any number of files without a list.
    """
    done = ledger.select(F.col("filepath").alias("file_path"))
    return [r.path for r in listing.join(done, "file_path", "left_anti").select("path").collect()]


def pending_landing(spark: SparkSession, landing_root: str, convert_ledger: DataFrame) -> DataFrame:
    """Lines of the landed files not yet converted, reading only those files."""
    paths = new_paths(list_files(spark, landing_root), convert_ledger)
    if not paths:
        return spark.createDataFrame([], LANDING_LINE_SCHEMA)
    return read_landing(spark, paths)


def pending_converted(spark: SparkSession, clean_root: str, load_ledger: DataFrame) -> DataFrame:
    """Rows of converted files not yet loaded, reading only those files."""
    paths = new_paths(list_files(spark, clean_root, "*.parquet"), load_ledger)
    if not paths:
        return spark.createDataFrame([], CONVERTED_SCHEMA)
    df = spark.read.option("basePath", clean_root).parquet(*paths)
    return df.withColumn("converted_file", F.col("_metadata.file_path"))


# ---------------------------------------------------------------------------
# Loading: converted Parquet -> raw table


def stamp_lineage(converted: DataFrame, ingestion_ts: Column | str | None = None) -> DataFrame:
    """Drop the date folders; add the converted file and one run time for every row."""
    ts = (
        ntz_literal(ingestion_ts)
        if isinstance(ingestion_ts, str)
        else (ingestion_ts if ingestion_ts is not None else utc_now())
    )
    return converted.select(
        *EVENT_FIELDS,
        F.col("converted_file").alias("source_filename"),
        ts.alias("ingestion_ts"),
    ).select(*RAW_FIELDS)


@dataclass
class LoadRun:
    run_id: str | None
    rows: int


def load_converted_files(
    converted: DataFrame,
    load_ledger: DataFrame,
    raw_root: str,
    ledger_root: str,
    ingestion_ts: str | None = None,
    commit: bool = True,
) -> LoadRun:
    """Append converted files absent from the load ledger to the raw table, then record them.

    Files in the ledger are skipped even if raw lacks their rows; files missing
    from it are loaded again. ``commit=False`` stops before the ledger update.
    """
    pending = unprocessed(converted, load_ledger, "converted_file")
    done = LoadRun(None, 0)
    for run_id, _, files in open_runs(pending, "converted_file", ledger_root):
        write_run(stamp_lineage(files, ingestion_ts), raw_root, run_id)
        if commit:
            commit_ledger(files.select("converted_file"), ledger_root, run_id, "converted_file")
        rows = converted.sparkSession.read.parquet(raw_root).where(F.col(RUN) == run_id).count()
        done = LoadRun(run_id, done.rows + rows)
    return done


# ---------------------------------------------------------------------------
# Marts


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there."""
    return df.checkpoint(eager=True)


def lookup_keys(keys: DataFrame, few: int = 1_000_000) -> DataFrame:
    """Distinct ``keys``, computed once, by which to look up rows of a large table.

    Up to ``few`` of them go to every task, so that the large table isn't shuffled.
    """
    keys = materialize(keys.distinct())
    return F.broadcast(keys) if keys.count() <= few else keys


def ed_marts(raw: DataFrame, materialize_facts: bool = False) -> dict[str, DataFrame]:
    """Staged events, patient dimension and both facts, each computed once.

    Staging and the dimension feed several consumers, so they are materialized
    before the facts read them. ``materialize_facts`` does the same for both
    facts, for callers such as the checks that read them many times.
    """
    staged = materialize(models.stg_ed_events(raw))
    dim = materialize(models.dim_patient(staged))
    events = models.fact_ed_events(staged, dim)
    attendances = models.fact_ed_attendances(staged, dim)
    if materialize_facts:
        events, attendances = materialize(events), materialize(attendances)
    return {
        "ed_raw": raw,
        "stg_ed_events": staged,
        "dim_patient": dim,
        "fact_ed_events": events,
        "fact_ed_attendances": attendances,
    }


# The columns by which each mart is dealt into buckets: they tell rows apart, so no bucket is much larger.
MART_KEYS = {
    "stg_ed_events": ["event_id"],
    "dim_patient": ["patient_sk"],
    "fact_ed_events": ["event_id"],
    "fact_ed_attendances": ["attendance_id", "source_system", "patient_key"],
}
MART_TABLES = list(MART_KEYS)


def register_views(staged: DataFrame, prefix: str = "") -> dict[str, DataFrame]:
    """Expose staging and the intermediate relations as temporary views for SQL users.

    Views are lazy: nothing is computed until a query reads them, and Catalyst
    inlines them into that query's plan.
    """
    views = {
        "stg_ed_events": staged,
        "int_attendance_spine": models.attendance_spine(staged),
        "int_latest_arrival": models.latest_milestone(staged, "ARRIVAL", "arrival_ts"),
        "int_latest_triage": models.latest_milestone(staged, "TRIAGE_COMPLETED", "triage_ts"),
        "int_latest_review": models.latest_milestone(staged, "CLINICAL_REVIEW_STARTED", "clinic_review_ts"),
        "int_latest_discharge": models.latest_milestone(staged, "DISCHARGE_HOME", "discharge_ts"),
        "int_milestone_pivot": models.milestone_pivot(staged),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
    return views


def write_marts(draft: versions.Draft, raw: DataFrame) -> dict[str, DataFrame]:
    """Build the four marts from ``raw`` and write each to ``draft``; the next ones read what was written."""
    written: dict[str, DataFrame] = {"ed_raw": raw}

    def write(name: str, rows: DataFrame) -> None:
        written[name] = draft.write(name, rows, MART_KEYS[name])

    write("stg_ed_events", models.stg_ed_events(raw))
    write("dim_patient", models.dim_patient(written["stg_ed_events"]))
    write("fact_ed_events", models.fact_ed_events(written["stg_ed_events"], written["dim_patient"]))
    write("fact_ed_attendances", models.fact_ed_attendances(written["stg_ed_events"], written["dim_patient"]))
    return written


def build_ed_marts(
    raw: DataFrame, out_root: str, as_of: str, strict: bool = False, retire: bool = False
) -> dict[str, DataFrame]:
    """Rebuild staging, the dimension and both facts in full, then run the 35 checks.

    All tables and the check report are written as a new version under
    ``out_root`` (see :mod:`wardline.sources.versions`) and published together
    once every write succeeded, so readers never see a half-built set. Each
    table is read back from its written files before the next one uses it.
    Failures are reported, not raised, unless ``strict``; a strict build that
    fails is written but not published. ``retire`` also removes what this process
    wrote for earlier versions, so that one version of each table stays stored.
    """
    spark = raw.sparkSession
    draft = versions.Draft(spark, out_root)
    written = write_marts(draft, raw)
    written["check_report"] = draft.write("check_report", check_report(written, as_of))
    if strict:
        raise_on_failures(written["check_report"])
    draft.publish()
    if retire:
        versions.retire_versions(spark, out_root)
    return written


# ---------------------------------------------------------------------------
# Quarantine replay


def replay_quarantine(quarantine: DataFrame, keep: tuple[str, ...] = ("source_filename",)) -> DataFrame:
    """Re-validate quarantined lines after repairing day-first event times.

    An ``event_ts`` of the form 'DD/MM/YYYY hh:mm' is read as that UTC minute;
    everything else is coerced as at conversion. Output: ``keep``, ``raw_line``,
    the eight coerced fields, ``valid`` and ``reasons``.
    """
    lines = quarantine.select(*keep, F.col("raw_line").alias("line"))
    validated = validate_lines(
        lines,
        keep=keep,
        parsers={
            "event_ts": F.coalesce(parse_event_time(F.col("event_ts")), parse_day_first_minute(F.col("event_ts")))
        },
    )
    return validated.select(*keep, "raw_line", *EVENT_FIELDS, "valid", "reasons")


def quarantined(spark: SparkSession, quarantine_root: str, replay_ledger: str) -> DataFrame:
    """Lines still in quarantine: those that conversion wrote there and no replay has recovered.

    ``line_id`` names each line by its file and number.
    """
    rows = spark.read.parquet(quarantine_root)
    rows = rows.withColumn("line_id", F.concat_ws("#", "file_path", "line_no"))
    return unprocessed(rows, read_ledger(spark, replay_ledger), "line_id")


def apply_replay(replayed: DataFrame, clean_root: str, replay_ledger: str, run_date: str) -> int:
    """Append recovered lines as clean rows and record them; return their number.

    ``replayed`` comes from :func:`quarantined` by :func:`replay_quarantine`
    with ``line_id`` kept. Quarantine itself isn't rewritten: a line leaves it by
    being recorded, so replaying twice adds nothing and bad lines stay.
    """
    count = 0
    for run_id, date, lines in open_runs(replayed.where("valid"), "line_id", replay_ledger, run_date):
        parts = date_parts(ntz_literal(f"{date} 00:00:00"))
        clean = lines.select(*EVENT_FIELDS, *[parts[p].alias(p) for p in DATE_PARTS])
        write_run(clean, clean_root, f"replay-{run_id}", DATE_PARTS)
        commit_ledger(lines.select("line_id"), replay_ledger, run_id, "line_id")
        count += lines.count()
    return count


__all__ = [
    "ConversionRun",
    "LoadRun",
    "apply_replay",
    "batch_guards",
    "build_ed_marts",
    "clean_rows",
    "convert_landing_files",
    "ed_marts",
    "load_converted_files",
    "lookup_keys",
    "materialize",
    "new_paths",
    "pending_converted",
    "pending_landing",
    "quarantine_rows",
    "quarantined",
    "register_views",
    "replay_quarantine",
    "stamp_lineage",
    "write_marts",
]
