"""Merging new events into existing marts without rebuilding them.

A new delivery can change the staged row of its ``event_id``; that can move the
event to another attendance or patient, and a changed patient history can
change the version key of every fact of that patient. So a merge:

1. takes the new staged row of each delivered id as the latest of its old
   staged row and the new deliveries (``max`` is associative, so the raw
   history is never rescanned);
2. marks as touched every patient of the old and the new rows, with ``t0``,
   the earliest event time among them;
3. recomputes a touched patient's versions from ``t0`` on, re-ends the last
   version before ``t0``, and recomputes its event facts from ``t0 - 1 ms`` on;
4. recomputes every attendance holding an old or new row, or arriving at or
   after ``t0 - 1 ms`` for a touched patient;
5. keeps every other row as it was.

Only what really differs is written: recomputed rows are compared with those they
replace, and a new version of the marts adds small files with the differences to the
old files (see :mod:`wardline.sources.versions`).
Readers see either the old tables or the new ones, never a mix. Merging the same
rows twice gives the same tables.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.timestamps import OPEN_END, ntz_literal
from wardline.operators.changes import row_changes
from wardline.operators.latest import latest_per_key
from wardline.plans import models
from wardline.plans.jobs import MART_KEYS, MART_TABLES, lookup_keys, materialize, write_marts
from wardline.schemas import DIM_PATIENT_FIELDS, STAGED_FIELDS
from wardline.sources import versions


#: Merges write a table anew once the rows that they added or replaced are this part of it.
LAYERED_SHARE = 0.5


class Merged(NamedTuple):
    """A table after a merge: the rows it keeps, those it loses, and those that come instead."""

    kept: DataFrame
    lost: DataFrame
    new: DataFrame


def _semi(df: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    k = keys.select(F.col(col).alias("_k")).distinct()
    return df.join(k, df[col].eqNullSafe(k["_k"]), "left_semi")


def _anti(df: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    k = keys.select(F.col(col).alias("_k")).distinct()
    return df.join(k, df[col].eqNullSafe(k["_k"]), "left_anti")


def merge_events(marts: dict[str, DataFrame], new_raw: DataFrame) -> dict[str, DataFrame]:
    """The four marts after merging ``new_raw`` (raw-layout rows) into ``marts``."""
    return {name: part.kept.unionByName(part.new) for name, part in merge_parts(marts, new_raw).items()}


def merge_parts(marts: dict[str, DataFrame], new_raw: DataFrame) -> dict[str, Merged]:
    """What merging ``new_raw`` into the four ``marts`` keeps, takes away and adds.

    Work is bounded per patient by ``t0``, the earliest event time among the
    old and new staged rows of the delivered ids: rows before ``t0`` keep
    their order and predecessors, so the versions they open stay as they are,
    and only the last of those versions can change its end. Versions from
    ``t0`` on are recomputed from the patient's rows at or after ``t0`` plus
    the one row just before it; event facts from ``t0 - 1 ms`` on and the
    attendances arriving from then on (or holding a delivered event) are
    recomputed. A backdated correction therefore costs the history after its
    event time, not the patient's whole history.
    """
    staged, dim = marts["stg_ed_events"], marts["dim_patient"]
    events, attendances = marts["fact_ed_events"], marts["fact_ed_attendances"]

    delivered = models.normalize_events(new_raw)
    ids = lookup_keys(delivered.select("event_id"))
    old_rows = materialize(_semi(staged, ids, "event_id"))
    new_rows = materialize(
        latest_per_key(old_rows.unionByName(delivered), ["event_id"], ["recorded_ts", "event_ts"], STAGED_FIELDS)
    )
    staged_kept = _anti(staged, ids, "event_id")
    staged_new = staged_kept.unionByName(new_rows)

    # Per touched patient, the earliest event time whose neighbourhood changed.
    bounds = lookup_keys(
        old_rows.select("patient_key", "event_ts")
        .unionByName(new_rows.select("patient_key", "event_ts"))
        .groupBy("patient_key")
        .agg(F.min("event_ts").alias("_t0"))
    )
    with_t0 = _with_bound(staged_new, bounds)
    region = with_t0.where(F.col("event_ts") >= F.col("_t0")).drop("_t0")
    before = with_t0.where(F.col("event_ts") < F.col("_t0"))
    context = before.groupBy("patient_key").agg(
        F.max(F.struct("event_ts", "recorded_ts", "event_id", "patient_name")).alias("_c")
    ).select("patient_key", "_c.*")
    rebuilt = models.dim_patient(
        region.select(*context.columns).unionByName(context)
    )
    rebuilt = materialize(
        _with_bound(rebuilt, bounds).where(F.col("from_dttm") >= F.col("_t0")).drop("_t0")
    )

    old_versions = _with_bound(dim, bounds)
    untouched_dim = old_versions.where(F.col("_t0").isNull()).drop("_t0")
    kept = old_versions.where(F.col("_t0").isNotNull() & (F.col("from_dttm") < F.col("_t0"))).drop("_t0")
    changed_dim = _reclose_last(kept, rebuilt).unionByName(rebuilt)
    dim_new = untouched_dim.unionByName(changed_dim)

    # Event facts from t0 - 1 ms on, against the versions that can be in force there.
    gap = F.expr("INTERVAL '0.001' SECOND")
    probes = _with_bound(region.unionByName(before.drop("_t0")), bounds).where(
        F.col("event_ts") >= F.col("_t0") - gap
    ).drop("_t0")
    candidates = _with_bound(dim_new, bounds).where(
        F.col("_t0").isNotNull()
        & (F.coalesce(F.col("to_dttm"), ntz_literal(OPEN_END)) >= F.col("_t0") - gap)
    ).drop("_t0")
    bounded_events = _with_bound(events, bounds)
    later = F.coalesce(F.col("event_ts") >= F.col("_t0") - gap, F.lit(False))
    earlier_events = bounded_events.where(~later).drop("_t0")

    # Attendances holding a delivered event, or of a touched patient arriving from t0 - 1 ms on.
    late_arrivals = _with_bound(attendances, bounds).where(
        F.col("_t0").isNotNull() & (F.col("arrival_ts") >= F.col("_t0") - gap)
    ).select("attendance_id")
    visits = lookup_keys(
        old_rows.select("attendance_id")
        .unionByName(new_rows.select("attendance_id"))
        .unionByName(late_arrivals)
    )
    staged_visits = _semi(staged_new, visits, "attendance_id")
    visit_patients = lookup_keys(staged_visits.select("patient_key"))
    # An arrival is an event time of its attendance, so versions ending before the
    # earliest event of the recomputed attendances can never be matched.
    earliest = staged_visits.agg(F.min("event_ts")).first()[0]
    versions = _semi(dim_new, visit_patients, "patient_key")
    if earliest is not None:
        versions = versions.where(F.coalesce(F.col("to_dttm"), ntz_literal(OPEN_END)) >= ntz_literal(str(earliest)))
    recomputed = models.fact_ed_attendances(staged_visits, versions)

    return {
        "stg_ed_events": Merged(staged_kept, old_rows, new_rows),
        "dim_patient": Merged(untouched_dim, old_versions.where(F.col("_t0").isNotNull()).drop("_t0"), changed_dim),
        "fact_ed_events": Merged(
            _anti(earlier_events, ids, "event_id"),
            # A delivered event's old time is not before t0; only those without a time need be looked up.
            bounded_events.where(later).drop("_t0").unionByName(
                _semi(earlier_events.where(F.col("event_ts").isNull()), ids, "event_id")
            ),
            models.fact_ed_events(probes, candidates),
        ),
        "fact_ed_attendances": Merged(
            _anti(attendances, visits, "attendance_id"), _semi(attendances, visits, "attendance_id"), recomputed
        ),
    }


def rebuilt_parts(marts: dict[str, DataFrame], raw: DataFrame, ids: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """The rows that the dimension and both facts lose, and those that come instead, once raw rows were removed.

    ``ids`` has the ``event_id`` of the removed rows and ``raw`` the rows left. All patients and
    attendances of these events are computed anew as a whole, events without a time included;
    no other row depends on them.
    """
    dim, events, attendances = marts["dim_patient"], marts["fact_ed_events"], marts["fact_ed_attendances"]

    def staged(wanted: DataFrame) -> DataFrame:
        return materialize(models.stg_ed_events(_semi(raw, wanted, "event_id")))

    owners = ["patient_key", "attendance_id"]
    touched = materialize(_semi(events, ids, "event_id").select(*owners).unionByName(staged(ids).select(*owners)))
    patients = lookup_keys(touched.select("patient_key"))
    visits = lookup_keys(
        touched.select("attendance_id").unionByName(_semi(attendances, patients, "patient_key").select("attendance_id"))
    )
    theirs = _semi(events, patients, "patient_key").unionByName(_semi(events, visits, "attendance_id"))
    rows = staged(lookup_keys(theirs.select("event_id")))
    patient_rows, visit_rows = _semi(rows, patients, "patient_key"), _semi(rows, visits, "attendance_id")
    versions_now = materialize(models.dim_patient(patient_rows))
    other_versions = _semi(_anti(dim, patients, "patient_key"), lookup_keys(visit_rows.select("patient_key")), "patient_key")
    return {
        "dim_patient": (_semi(dim, patients, "patient_key"), versions_now),
        "fact_ed_events": (_semi(events, patients, "patient_key"), models.fact_ed_events(patient_rows, versions_now)),
        "fact_ed_attendances": (
            _semi(attendances, visits, "attendance_id"),
            models.fact_ed_attendances(visit_rows, versions_now.unionByName(other_versions)),
        ),
    }


def _with_bound(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """``df`` with ``_t0`` of its patient (null for untouched patients)."""
    b = bounds.select(F.col("patient_key").alias("_pk"), "_t0")
    return df.join(b, df["patient_key"].eqNullSafe(b["_pk"]), "left").drop("_pk")


def _reclose_last(kept: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Kept versions with the last one per patient ending 1 ms before the first rebuilt one."""
    open_end = ntz_literal(OPEN_END)
    last = kept.groupBy("patient_key").agg(
        F.max(F.struct("from_dttm", F.coalesce("to_dttm", open_end).alias("_end"))).alias("_last")
    )
    first_new = rebuilt.groupBy("patient_key").agg(F.min("from_dttm").alias("_next"))
    marked = kept.join(last, "patient_key", "left").join(first_new, "patient_key", "left")
    is_last = (F.col("from_dttm") == F.col("_last.from_dttm")) & (
        F.coalesce("to_dttm", open_end) == F.col("_last._end")
    )
    new_end = F.col("_next") - F.expr("INTERVAL '0.001' SECOND")
    return marked.withColumn("to_dttm", F.when(is_last, new_end).otherwise(F.col("to_dttm"))).select(
        *DIM_PATIENT_FIELDS
    )


def current_version(spark: SparkSession, root: str) -> int | None:
    """Highest published mart version under ``root``, or None if none was published."""
    return versions.current_version(spark, root)


def read_marts(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """The four marts of ``version`` (default: the current one)."""
    return versions.read_version(spark, root, MART_TABLES, version)


def publish_marts(spark: SparkSession, root: str, marts: dict[str, DataFrame]) -> int:
    """Write a complete new version of the marts and publish it; returns the version."""
    draft = versions.Draft(spark, root)
    for t in MART_TABLES:
        draft.write(t, marts[t], MART_KEYS[t])
    return draft.publish()


def build_and_publish(spark: SparkSession, root: str, raw: DataFrame) -> int:
    """Build the marts from ``raw`` and publish them as a new version; returns the version."""
    draft = versions.Draft(spark, root)
    write_marts(draft, raw)
    return draft.publish()


def merge_and_publish(spark: SparkSession, root: str, new_raw: DataFrame, retire: bool = False, settle: bool = True) -> int:
    """Merge ``new_raw`` into the current marts under ``root`` and publish the result.

    Only changed rows are written, until they are a large part of a table. ``retire``
    also removes what this process wrote for earlier versions and the new one doesn't
    use; with ``settle`` that includes every single row that was replaced.
    """
    draft = versions.Draft(spark, root, versions.published_tables(spark, root))
    parts = merge_parts({t: draft.read(t) for t in MART_TABLES}, new_raw)
    changes = {t: row_changes(part.lost, part.new) for t, part in parts.items()}
    for t in MART_TABLES:
        draft.update(t, changes[t])
    for t in MART_TABLES:
        draft.settle(t, 0 if retire and settle else LAYERED_SHARE)
    version = draft.publish()
    if retire:
        versions.retire_versions(spark, root)
    return version
