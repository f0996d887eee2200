"""Batch conversion and loading of whatever has arrived, found by Spark's file source.

The source remembers in its checkpoint which files it has handed out, and deals
them to the tasks itself, so no list of paths is made here and a run looks at no
file twice. A run that stopped gets its files again at the next start, and the
ledger and the run's own name keep it from adding them twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.plans.jobs import CONVERTED_SCHEMA, convert_landing_files, load_converted_files
from wardline.sources.landing import stream_landing
from wardline.sources.sinks import read_ledger


def _take(arrivals: DataFrame, checkpoint: str, handle: Callable[[DataFrame], None]) -> None:
    """Hand everything that has arrived by now to ``handle``, in one or more batches."""
    query = (
        arrivals.writeStream.foreachBatch(lambda batch, _: handle(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def convert_arrivals(
    spark: SparkSession,
    landing_root: str,
    clean_root: str,
    quarantine_root: str,
    ledger_root: str,
    checkpoint: str,
    run_date: str,
    max_files: int | None = None,
) -> None:
    """Convert the files that landed since the last run (see :func:`wardline.plans.jobs.convert_landing_files`).

    ``max_files`` limits the files of one batch, not those of the run.
    """

    def convert(lines: DataFrame) -> None:
        convert_landing_files(lines, read_ledger(lines.sparkSession, ledger_root), clean_root, quarantine_root, ledger_root, run_date)

    _take(stream_landing(spark, landing_root, max_files), checkpoint, convert)


def load_arrivals(
    spark: SparkSession, clean_root: str, raw_root: str, ledger_root: str, checkpoint: str, ingestion_ts: str | None = None
) -> None:
    """Append the files converted since the last run to the raw table.

    ``clean_root`` must exist, so convert at least one file first.
    """
    columns = T.StructType([f for f in CONVERTED_SCHEMA.fields if f.name != "converted_file"])
    files = spark.readStream.schema(columns).parquet(clean_root).withColumn("converted_file", F.col("_metadata.file_path"))

    def load(rows: DataFrame) -> None:
        load_converted_files(rows, read_ledger(rows.sparkSession, ledger_root), raw_root, ledger_root, ingestion_ts)

    _take(files, checkpoint, load)
