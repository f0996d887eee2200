"""Streaming ingest: landed lines flow through validation straight into the raw table.

The stream reads landed files with a checkpointed file source, so each file is
taken once and a restart resumes where the last committed micro-batch ended.
Every micro-batch is written by ``foreachBatch`` under a ``run`` partition
named by the fingerprint of its files, with dynamic partition overwrite: if a
micro-batch is re-executed after a failure, it replaces its own output rather
than appending a second copy. Rejected lines go to quarantine the same way.
There is no watermark, so no line is ever dropped for arriving late.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.functions.timestamps import ntz_literal
from wardline.operators.ledger import run_fingerprint
from wardline.operators.validate import validate_lines
from wardline.plans.jobs import quarantine_rows
from wardline.schemas import EVENT_FIELDS, RAW_FIELDS
from wardline.sources.sinks import commit_ledger, write_run

BatchHook = Callable[[DataFrame, str], None]


def _utc_now_text() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def pending_lines(lines: DataFrame, convert_ledger: DataFrame) -> DataFrame:
    """Lines of files not yet in the ledger (a stream-static anti join)."""
    done = convert_ledger.select(F.col("filepath").alias("file_path"))
    return lines.join(done, "file_path", "left_anti")


def raw_rows(validated: DataFrame, ingestion_ts: str) -> DataFrame:
    """Valid lines as raw rows: the landed file is the source and the batch time the load time."""
    return validated.where("valid").select(
        *EVENT_FIELDS,
        F.col("file_path").alias("source_filename"),
        ntz_literal(ingestion_ts).alias("ingestion_ts"),
    ).select(*RAW_FIELDS)


def make_batch_writer(
    raw_root: str,
    quarantine_root: str,
    ledger_root: str,
    run_date: str | None = None,
    on_batch: BatchHook | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: write raw and quarantine, call ``on_batch``, then the ledger."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            run_id = run_fingerprint(batch, "file_path")
            if run_id is None:
                return
            # Ordered by batch so update logs sort in arrival order; a re-executed
            # batch has the same files, hence the same name, and overwrites itself.
            name = f"stream-{batch_id:09d}-{run_id}"
            now = _utc_now_text()
            day = run_date or now[:10]
            rows = raw_rows(batch, now)
            write_run(rows, raw_root, name)
            write_run(quarantine_rows(batch, day), quarantine_root, name, ["year", "month", "day"])
            if on_batch is not None:
                written = batch.sparkSession.read.parquet(raw_root).where(F.col("run") == name)
                on_batch(written.select(*RAW_FIELDS), name)
            # Last: a restart skips the files in the ledger, so all their work must be done.
            commit_ledger(batch.select("file_path"), ledger_root, name)
        finally:
            batch.unpersist()

    return write_batch


def start_ingest(
    lines: DataFrame,
    convert_ledger: DataFrame,
    raw_root: str,
    quarantine_root: str,
    ledger_root: str,
    checkpoint: str,
    run_date: str | None = None,
    on_batch: BatchHook | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the ingest stream over a streaming DataFrame of landed lines.

    ``lines`` has ``file_path, line_no, line`` (see
    :func:`wardline.sources.landing.stream_landing`). ``on_batch`` receives the
    raw rows each micro-batch appended, after they are durable, for example
    to refresh the marts. ``output_mode`` is "update" when the hook emits
    per-key updates (the query itself keeps no state, so both modes pass every
    line through once).
    """
    validated = validate_lines(pending_lines(lines, convert_ledger))
    writer = (
        validated.writeStream.foreachBatch(
            make_batch_writer(raw_root, quarantine_root, ledger_root, run_date, on_batch)
        )
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_ingest(*args, **kwargs) -> None:
    """Run :func:`start_ingest` until every file available now is processed."""
    query = start_ingest(*args, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
