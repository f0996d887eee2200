"""Digests of groups whose members may be too many for one task's memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def list_digests(rows: DataFrame) -> DataFrame:
    """``key`` and ``sha256`` of its ``value`` rows, ascending and joined by commas, in lower-case hex.

    Both are integers and never null. Sorted ranges are joined to text side by side;
    only the hashing itself, which can't be divided, goes through a key's texts in
    order, holding one at a time.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = batch["key"].to_numpy(), batch["value"]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, dtype=int)
            texts = values.cast(pa.string()).to_pylist()
            parts = [",".join(texts[a:b]) for a, b in zip(first, np.append(first[1:], len(keys)), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(first)), values.take(pa.array(first)), pa.array(parts)], names=["key", "value", "part"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for own, part in zip(batch["key"].to_pylist(), batch["part"].to_pylist(), strict=True):
                if own == key:
                    state.update(b",")
                else:
                    if key is not None:
                        done.append((key, state.hexdigest()))
                    key, state = own, hashlib.sha256()
                state.update(part.encode())
            yield _digests(done)
        if key is not None:
            yield _digests([(key, state.hexdigest())])

    sorted_rows = rows.select("key", "value").repartitionByRange("key", "value").sortWithinPartitions("key", "value")
    parts = sorted_rows.mapInArrow(join, "key bigint, value bigint, part string")
    return parts.repartition("key").sortWithinPartitions("key", "value").mapInArrow(digest, "key bigint, sha256 string")


def _digests(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    keys, digests = zip(*rows, strict=True) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, type=pa.int64()), pa.array(digests, type=pa.string())], names=["key", "sha256"])
