"""Keep the raw table in few large files, though every load adds small ones.

The table is stored by load month, as a table of :mod:`wardline.sources.versions`.
Merging writes the rows of crowded months anew and publishes the new files in one
step: readers see the old or the new ones, and a run that stops before that step has
changed nothing. Replaced files are removed afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.schemas import RAW_FIELDS, RAW_SCHEMA
from wardline.sources.folders import folder_size
from wardline.sources.versions import BUCKET, Draft, published_tables, read_buckets, read_version, retire_versions

RAW = "ed_raw"
FILE_BYTES = 128 << 20


def _month_number() -> Column:
    """Months since year 0; 0 for rows without a load time."""
    return F.coalesce(F.year("ingestion_ts") * 12 + F.month("ingestion_ts") - 1, F.lit(0))


def store_loads(spark: SparkSession, root: str, raw: DataFrame) -> None:
    """Store raw rows as loading leaves them: each load (``ingestion_ts``) in files of its own."""
    loads = raw.select(*RAW_FIELDS).withColumn(BUCKET, _month_number()).withColumn("_load", F.col("ingestion_ts").cast("string"))
    draft = Draft(spark, root)
    draft.place(RAW, loads, apart="_load")
    draft.publish()


def crowded_months(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES) -> dict[int, int]:
    """Months stored in more files than their size asks for, and how many that is."""
    table = published_tables(spark, root)[RAW]
    crowded = {}
    for month in table.folders:  # a few for each year
        files, size = folder_size(spark, *table.paths(root, RAW, [month]))
        wanted = max(1, -(-size // file_bytes))
        if files > wanted:
            crowded[month] = wanted
    return crowded


def compact(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge the files of crowded months and remove the replaced ones; returns how often months were written.

    Rows stay as they are, repeated ones included. Where merging makes a month so much
    smaller that it needs fewer files still, it is merged again. A table without crowded
    months is left alone.
    """
    written = 0
    while crowded := crowded_months(spark, root, file_bytes):
        tables = published_tables(spark, root)
        rows = read_buckets(spark, root, RAW, list(crowded))
        # Files are numbered through, month after month, and each is written by a task of its own.
        first, total = {}, 0
        for month, files in crowded.items():
            first[month], total = total, total + files
        numbers = F.create_map(*[F.lit(v) for m in crowded for v in (m, first[m])])
        counts = F.create_map(*[F.lit(v) for m in crowded for v in (m, crowded[m])])
        dealt = rows.withColumn(BUCKET, _month_number()).withColumn(
            "_file", (numbers[F.col(BUCKET)] + F.pmod(F.xxhash64(*RAW_FIELDS), counts[F.col(BUCKET)])).cast("int")
        )
        draft = Draft(spark, root, tables)
        draft.place(RAW, dealt.repartitionById(total, F.col("_file")).drop("_file"))
        draft.publish()
        written += len(crowded)
    if written:
        retire_versions(spark, root)
    return written


def read_stored(spark: SparkSession, root: str) -> DataFrame:
    """The raw rows of the current version."""
    return read_version(spark, root, [RAW])[RAW]


def stored_months(spark: SparkSession, root: str) -> DataFrame:
    """Rows, loads and files of each load month, counted over every stored file, used or not."""
    every = spark.read.schema(RAW_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/{RAW}")
    by_load = every.groupBy(
        F.date_format("ingestion_ts", "yyyy").alias("year"), F.date_format("ingestion_ts", "MM").alias("month"),
        "ingestion_ts", F.col("_metadata.file_path").alias("file"),
    ).agg(F.count(F.lit(1)).alias("row_count"))
    return by_load.groupBy("year", "month").agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct("ingestion_ts").alias("load_runs"),
        F.count_distinct("file").alias("data_files"),
    )
