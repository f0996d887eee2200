"""Streams that keep derived tables current as events arrive.

* :func:`mart_refresher` - a per-micro-batch hook that merges the batch into
  the published marts (see :mod:`wardline.plans.incremental`), so late,
  backdated and out-of-order events revise earlier attendances and patient
  versions as they stream in.
* :func:`start_dedup` - a streaming aggregation that keeps, per ``event_id``,
  the latest recorded delivery in Spark's state store, without a watermark:
  a redelivery arriving any time later still collapses onto its event.
* :func:`milestone_refresher` - a per-micro-batch hook that recomputes the
  four milestone times of every attendance the batch touched and appends them
  as updates, so a later recorded event replaces an earlier one even when its
  event time is older.

Update logs hold one ``run`` partition per update, named so that later
updates sort later; the current table is the latest update per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardline.operators.latest import latest_per_key
from wardline.operators.validate import validate_lines
from wardline.plans import models
from wardline.plans.incremental import merge_and_publish
from wardline.plans.jobs import lookup_keys, materialize
from wardline.schemas import STAGED_FIELDS
from wardline.sources.sinks import RUN, read_or_empty, write_run
from wardline.streaming.ingest import pending_lines

_DELIVERY_ORDER = ["recorded_ts", "event_ts"]
PRESENT = "_present"
STAGED_SCHEMA = T.StructType(
    [
        T.StructField(c, T.TimestampNTZType() if c.endswith("_ts") else T.StringType())
        for c in STAGED_FIELDS
    ]
)
MILESTONE_SCHEMA = T.StructType(
    [T.StructField("attendance_id", T.StringType())]
    + [T.StructField(f"{m}_ts", T.TimestampNTZType()) for m in ("arrival", "triage", "review", "discharge")]
    + [T.StructField(PRESENT, T.BooleanType())]
)


def _with_run(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(RUN, T.StringType())])


def mart_refresher(marts_root: str) -> Callable[[DataFrame, str], None]:
    """A hook for :func:`wardline.streaming.ingest.start_ingest` that merges each batch."""

    def refresh(new_raw: DataFrame, run_name: str) -> None:
        merge_and_publish(new_raw.sparkSession, marts_root, new_raw, retire=True, settle=False)

    return refresh


# ---------------------------------------------------------------------------
# Per-event state


def start_dedup(
    lines: DataFrame, convert_ledger: DataFrame, updates_root: str, checkpoint: str
) -> StreamingQuery:
    """Stream the latest delivery per ``event_id`` of valid landed lines into ``updates_root``.

    The aggregation runs in update mode with no watermark: its state holds one
    row per event id seen, and each micro-batch emits the ids whose latest
    delivery changed. A re-executed micro-batch overwrites its own partition.
    """
    valid = validate_lines(pending_lines(lines, convert_ledger)).where("valid")
    staged = models.normalize_events(valid)
    rest = [c for c in STAGED_FIELDS if c not in ("event_id", *_DELIVERY_ORDER)]
    latest = staged.groupBy("event_id").agg(
        F.max(F.struct(*[F.col(c) for c in _DELIVERY_ORDER + rest])).alias("_best")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_run(batch.select("event_id", "_best.*").select(*STAGED_FIELDS), updates_root, f"batch-{batch_id:09d}")

    return (
        latest.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )


def staged_with_updates(history: DataFrame, updates_root: str) -> DataFrame:
    """Staged events over raw ``history`` plus every streamed update (latest delivery wins)."""
    spark = history.sparkSession
    updates = read_or_empty(spark, updates_root, STAGED_SCHEMA).select(*STAGED_FIELDS)
    both = models.normalize_events(history).unionByName(updates)
    return latest_per_key(both, ["event_id"], _DELIVERY_ORDER, STAGED_FIELDS)


# ---------------------------------------------------------------------------
# Milestones per attendance


def current_rows(
    spark: SparkSession,
    root: str,
    keys: Sequence[str],
    schema: T.StructType,
    only: DataFrame | None = None,
    without: str | None = None,
) -> DataFrame:
    """The latest update per key across the ``run`` partitions of an update log.

    ``schema`` is the log's row layout (without ``run``); ``only`` (a frame of
    key values) restricts the work to those keys before anything is aggregated;
    ``without`` names a run to leave out.
    """
    df = read_or_empty(spark, root, _with_run(schema))
    if without is not None:
        df = df.where(F.col(RUN) != without)
    if only is not None:
        df = df.join(only.select(*keys).distinct(), list(keys), "left_semi")
    cols = [c for c in df.columns if c != RUN]
    rest = [c for c in cols if c not in keys]
    ranked = df.groupBy(*keys).agg(F.max(F.struct(RUN, *rest)).alias("_r"))
    return ranked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*cols)


def seed_milestones(staged: DataFrame, staged_root: str, milestones_root: str) -> None:
    """Write the starting state: staged events and their milestone times."""
    write_run(staged.select(*STAGED_FIELDS), staged_root, "base")
    write_run(models.milestone_pivot(staged).withColumn(PRESENT, F.lit(True)), milestones_root, "base")


def current_milestones(spark: SparkSession, milestones_root: str) -> DataFrame:
    """Milestone times per attendance as of the latest update."""
    rows = current_rows(spark, milestones_root, ["attendance_id"], MILESTONE_SCHEMA)
    return rows.where(PRESENT).drop(PRESENT)


def milestone_refresher(staged_root: str, milestones_root: str) -> Callable[[DataFrame, str], None]:
    """A per-batch hook that updates staged events and the milestones they affect.

    The new staged row of each delivered id is the latest of its previous
    staged row and the new deliveries. Every attendance of a previous or new
    row is recomputed from the staged events and appended as an update; an
    attendance left without events is appended as removed.
    """

    def refresh(new_raw: DataFrame, run_name: str) -> None:
        spark = new_raw.sparkSession
        delivered = models.normalize_events(new_raw)
        ids = lookup_keys(delivered.select("event_id"))
        # Materialized now: the log is about to gain this batch's rows. After a
        # stop it may already hold them, which doesn't make them earlier ones.
        before = materialize(
            current_rows(spark, staged_root, ["event_id"], STAGED_SCHEMA, only=ids, without=run_name)
        )
        after = materialize(
            latest_per_key(before.unionByName(delivered), ["event_id"], _DELIVERY_ORDER, STAGED_FIELDS)
        )
        write_run(after, staged_root, run_name)
        visits = lookup_keys(before.select("attendance_id").unionByName(after.select("attendance_id")))
        log = read_or_empty(spark, staged_root, _with_run(STAGED_SCHEMA))
        candidates = lookup_keys(log.join(visits, "attendance_id", "left_semi").select("event_id"))
        touched = current_rows(spark, staged_root, ["event_id"], STAGED_SCHEMA, only=candidates).join(
            visits, "attendance_id", "left_semi"
        )
        pivot = models.milestone_pivot(touched).withColumn(PRESENT, F.lit(True))
        updates = visits.join(pivot, "attendance_id", "left").withColumn(
            PRESENT, F.coalesce(F.col(PRESENT), F.lit(False))
        )
        write_run(updates, milestones_root, run_name)

    return refresh
