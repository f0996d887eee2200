"""Remove patients from everything that is stored, as a data-protection request demands.

A patient's id may stand in any text of a row, malformed lines included. Rows that name
no patient are theirs, too, if they belong to an attendance of a row that does. Only the
buckets that hold such rows are written anew; then the marts' rows on these patients and
their attendances are rebuilt, and all files of earlier versions are removed. Ledgers stay, so that no erased file is loaded again.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.operators.changes import row_changes
from wardline.operators.validate import parse_event_json
from wardline.plans import jobs
from wardline.plans.analytics import MISSING_ID_TEXT
from wardline.plans.incremental import rebuilt_parts
from wardline.sources.versions import Draft, published_tables, retire_versions

#: The stored tables that hold events, and the keys by which they are dealt into buckets.
EVENT_TABLES = {
    "ed_raw": ["event_id"],
    "converted_events": ["event_id"],
    "landing_lines": ["file_path"],
    "quarantine_rows": ["source_filename"],
}
MARTS = ["dim_patient", "fact_ed_events", "fact_ed_attendances"]


def store_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Publish the event tables and the marts built from them under ``root``."""
    draft = Draft(spark, root)
    for name, keys in EVENT_TABLES.items():
        draft.write(name, tables[name], keys)
    marts = jobs.ed_marts(draft.read("ed_raw"))
    for name in MARTS:
        draft.write(name, marts[name], jobs.MART_KEYS[name])
    draft.publish()


def _rebuild(draft: Draft, ids: DataFrame) -> None:
    """Bring the marts up to date after raw rows of the events ``ids`` were removed."""
    parts = rebuilt_parts({name: draft.read(name) for name in MARTS}, draft.read("ed_raw"), ids)
    changes = {name: row_changes(lost, new) for name, (lost, new) in parts.items()}
    for name in MARTS:
        draft.update(name, changes[name])
        draft.settle(name)


def _names(patients: Sequence[str], texts: Sequence[Column]) -> Column:
    """Whether one of the texts has one of the ids, in any case, not within a longer word or number."""
    ids = "|".join(re.escape(p) for p in patients)
    pattern = rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{ids})(?![\p{{L}}\p{{N}}])"
    return F.coalesce(F.exists(F.array(*texts), lambda text: text.rlike(pattern)), F.lit(False))


def _missing(text: Column) -> Column:
    return text.isNull() | text.isin(MISSING_ID_TEXT)


def _marked(rows: DataFrame, patients: Sequence[str]) -> DataFrame:
    """Rows as one struct ``row``, whether they name a patient, and the attendance of those that name none."""
    texts = [F.col(f"`{f.name}`") for f in rows.schema.fields if isinstance(f.dataType, T.StringType)]
    patient, attendance = "patient_id", "attendance_id"
    if "line" in rows.columns:  # landed lines have their fields, perhaps escaped, in the text
        fields, _ = parse_event_json("line")
        rows = rows.withColumn("_fields", fields)
        texts += [F.col("_fields")[f.name] for f in rows.schema["_fields"].dataType.fields]
        patient, attendance = "_fields.patient_id", "_fields.attendance_id"
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != "_fields"])
    return rows.select(
        row.alias("row"),
        _names(patients, texts).alias("named"),
        _missing(F.col(patient)).alias("nameless"),
        F.when(~_missing(F.col(attendance)), F.col(attendance)).alias("attendance"),
    )


def erase_patients(spark: SparkSession, root: str, patients: Sequence[str]) -> DataFrame:
    """Remove all rows of ``patients`` from the tables under ``root`` and rebuild their part of the marts.

    Returns ``relation``, ``rows_left`` and ``rows_removed`` for each table and mart.
    Exactly the patients' rows go, copies included; erasing again removes nothing.
    Files that another process wrote are no longer read but must be removed by it.
    """
    if not all(patients) or not patients:
        raise ValueError("name the patients to erase; an empty id would match every row")
    draft = Draft(spark, root, published_tables(spark, root))
    before = _counts(draft)
    marked = {name: _marked(draft.read(name), patients) for name in EVENT_TABLES}
    theirs = None
    for rows in marked.values():
        found = rows.where("named and attendance is not null").select("attendance")
        theirs = found if theirs is None else theirs.unionByName(found)
    theirs = theirs.distinct().checkpoint()
    touched = []
    for name, rows in marked.items():
        nameless = rows.where("nameless and not named").join(theirs, "attendance", "left_semi").select("row")
        gone = rows.where("named").select("row").unionByName(nameless).select("row.*")
        if name == "ed_raw":
            ids = jobs.lookup_keys(gone.select("event_id"))
        touched += draft.update(name, row_changes(gone, gone.limit(0)))
        draft.settle(name)
    if touched:
        _rebuild(draft, ids)
        draft.publish()
        retire_versions(spark, root)
    after = _counts(draft)
    return spark.createDataFrame(
        [(name, after[name], before[name] - after[name]) for name in after], "relation string, rows_left bigint, rows_removed bigint"
    )


def _counts(draft: Draft) -> dict[str, int]:
    return {name: draft.read(name).count() for name in [*EVENT_TABLES, *MARTS]}
