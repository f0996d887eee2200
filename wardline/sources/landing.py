"""Reading landed JSON-lines files as numbered lines.

Landing files are small (the delivery buffer flushes at 1 MB), so by default
each is read whole and split into lines, which gives exact 1-based line
numbers with no shuffle; the same reader works as a batch or a streaming
source. For files too large to hold as one value, :func:`read_landing_split`
reads lines split by split and numbers them from per-split line counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.schemas import LANDING_LINE_SCHEMA


def _explode_lines(files: DataFrame) -> DataFrame:
    # A trailing newline ends the last line; it does not start an empty one. A
    # blank line inside a file is kept (and later quarantined as malformed);
    # an empty file has no lines.
    body = F.regexp_replace("value", r"\r?\n\z", "")
    parts = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(
        F.split(body, r"\r?\n")
    )
    lines = files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_ts"),
        F.posexplode(parts).alias("pos", "line"),
    )
    return lines.select(
        "file_path",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "landed_ts",
        "line",
    )


def read_landing(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Batch read of landing files: ``file_path, line_no, landed_ts, line``.

    ``path`` is a folder (every file under it) or a list of file paths.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    files = reader.text(path if isinstance(path, str) else list(path), wholetext=True)
    return _explode_lines(files).select(*LANDING_LINE_SCHEMA.fieldNames())


def read_landing_split(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Batch read of landing files of any size, with exact 1-based line numbers.

    Spark splits large files; each line belongs to the split it starts in and
    splits keep line order. A line's number is its position within its split
    plus the line counts of the file's earlier splits. The position window is
    partitioned by (file, split), so no task holds more than one split.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    rows = reader.text(path if isinstance(path, str) else list(path)).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_ts"),
        F.monotonically_increasing_id().alias("_order"),
        F.col("value").alias("line"),
    )
    in_block = F.row_number().over(Window.partitionBy("file_path", "_block").orderBy("_order"))
    counts = rows.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = counts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    numbered = rows.withColumn("_pos", in_block).join(earlier, ["file_path", "_block"])
    return numbered.select(
        "file_path",
        (F.col("_before") + F.col("_pos")).cast("bigint").alias("line_no"),
        "landed_ts",
        "line",
    )


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root`` with its modification time and size, contents not read.

    Only the listing's metadata columns are selected, so the binary-file
    source never opens the files.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        # As readers name the file, with blanks and other signs encoded.
        F.col("_metadata.file_path").alias("file_path"),
        F.col("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_ts"),
        F.col("length").alias("size"),
    )


def stream_landing(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of files as they land under ``path``, oldest first."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _explode_lines(reader.text(path, wholetext=True)).select(*LANDING_LINE_SCHEMA.fieldNames())


def stream_line_table(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a Parquet folder that already holds numbered landing lines."""
    reader = spark.readStream.schema(LANDING_LINE_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
