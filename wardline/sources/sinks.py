"""Writers and readers for converted Parquet, quarantine, ledgers and the raw table.

Every write is idempotent per run: rows go under a ``run`` partition named by
the run's file fingerprint and are written with dynamic partition overwrite,
so a run repeated after a crash replaces its own partial output instead of
doubling it. Readers drop the run column again so tables keep their schema.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.operators.ledger import run_fingerprint
from wardline.schemas import LEDGER_SCHEMA, RAW_FIELDS, RAW_SCHEMA

RUN = "run"


def write_run(
    df: DataFrame, root: str, run_id: str, partitions: Sequence[str] = (), fmt: str = "parquet"
) -> None:
    """Write ``df`` under ``root/<partitions>/run=<run_id>``, replacing that run's earlier output."""
    (
        df.withColumn(RUN, F.lit(run_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, RUN)
        .format(fmt)
        .save(root)
    )


def read_or_empty(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder, or an empty frame of ``schema`` if nothing was written yet."""
    try:
        return spark.read.parquet(root)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema)
        raise


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every path recorded in a ledger folder, each once."""
    return read_or_empty(spark, root, LEDGER_SCHEMA).select("filepath").distinct()


def commit_ledger(files: DataFrame, root: str, run_id: str, path_col: str = "file_path") -> None:
    """Record ``files`` as finished by ``run_id``; repeating the commit changes nothing."""
    write_run(files.select(F.col(path_col).alias("filepath")).distinct(), root, run_id)


def open_runs(pending: DataFrame, path_col: str, ledger_root: str, date: str = "") -> Iterator[tuple[str, str, DataFrame]]:
    """The runs to do for ``pending`` rows: name, date and rows of each.

    A run notes its files beside the ledger before it writes anything. Files
    noted but still pending belong to a run that was stopped: it is done again
    first, with its own name, date and files, so it replaces its partial output
    even if more files have landed since. All other rows form one new run.
    ``pending`` must hold every row of all files that the ledger lacks.
    """
    notes_root = ledger_root.rstrip("/") + "_started"
    notes = read_or_empty(pending.sparkSession, notes_root, "filepath string, date string, run string").select(
        F.col("filepath").alias(path_col), "date", RUN
    )
    # One row for each stopped run.
    stopped = pending.select(path_col).distinct().join(notes, path_col).select(RUN, "date").distinct().collect()
    for run, date_then in sorted(tuple(row) for row in stopped):
        yield run, date_then, pending.join(notes.where(F.col(RUN) == run).select(path_col), path_col, "left_semi")
    rest = pending.join(notes.select(path_col), path_col, "left_anti") if stopped else pending
    new = run_fingerprint(rest, path_col)
    if new is not None:
        files = rest.select(F.col(path_col).alias("filepath"), F.lit(date).alias("date")).distinct()
        write_run(files, notes_root, new)
        yield new, date, rest


def read_converted(spark: SparkSession, root: str) -> DataFrame:
    """Converted rows with the file each came from as ``converted_file``."""
    df = spark.read.parquet(root)
    return df.withColumn("converted_file", F.col("_metadata.file_path"))


def read_converted_day(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Converted rows of one conversion date ('YYYY-MM-DD'), reading only its folders.

    The filter is on the ``year=/month=/day=`` partition columns, so Spark
    prunes the listing to that date before any file is opened.
    """
    year, month, dd = day.split("-")
    df = read_converted(spark, root)
    return df.where((F.col("year") == int(year)) & (F.col("month") == int(month)) & (F.col("day") == int(dd)))


def read_raw(spark: SparkSession, *roots: str) -> DataFrame:
    """The raw table: the ten raw columns of every folder in ``roots``, unioned by name."""
    parts = [read_or_empty(spark, r, RAW_SCHEMA).select(*RAW_FIELDS) for r in roots]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_batches(*batches: DataFrame) -> DataFrame:
    """Stack delivery batches by column name, keeping duplicates and null-filling missing columns."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole table (a full rebuild)."""
    df.write.mode("overwrite").parquet(path)


def write_json_lines(df: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Append UTF-8 JSON lines under the given date folders; null fields are written as null."""
    (
        df.write.mode("append")
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .partitionBy(*partitions)
        .json(path)
    )
