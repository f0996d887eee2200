"""Writing very many small files, as frequent small loads do.

Spark's own writer makes a folder for every value whose rows are to lie apart, and on
local disks it starts several processes for each file, to set permissions. Here each task
writes its files itself, through Arrow, next to each other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


def write_apart(rows: DataFrame, folder: str, bucket: str, apart: str) -> None:
    """Write the rows of each value of ``apart`` to a file of their own in ``<folder>/<bucket>=<n>``.

    ``bucket`` is a column that is the same for all rows of a value; neither column is stored.
    A task that is repeated writes the same files again, each of which takes the place of
    the one before in one step, so no row is doubled.
    """
    kept = [c for c in rows.columns if c not in (bucket, apart)]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        task, number = TaskContext.get().partitionId(), 0
        latest, writer, written, final = None, None, "", ""
        for batch in batches:
            values, buckets, at = batch.column(apart).to_pylist(), batch.column(bucket), 0
            for value, same in groupby(values):
                part = batch.slice(at, sum(1 for _ in same))
                if writer is None or value != latest:
                    if writer:
                        writer.close()
                        store.move(written, final)
                    place = f"{base}/{bucket}={buckets[at]}"
                    store.create_dir(place)
                    written, final = f"{place}/.{uuid.uuid4().hex}", f"{place}/part-{task:05}-{number:06}.zstd.parquet"
                    writer = pq.ParquetWriter(written, part.select(kept).schema, filesystem=store, compression="zstd")
                    latest, number = value, number + 1
                writer.write_batch(part.select(kept))
                at += len(part)
        if writer:
            writer.close()
            store.move(written, final)
        yield pa.RecordBatch.from_pydict({"files": pa.array([number], pa.int64())})

    # Equal values follow each other, so a task has one file open at a time.
    rows.repartition(apart).sortWithinPartitions(apart).mapInArrow(write, "files bigint").agg({"files": "sum"}).collect()
