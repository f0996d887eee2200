"""Documents as token ids in binary files, with access by document key.

The files are made in key order, one shard for each partition:

* ``<name>.ids`` - the ids of all its documents one after another and nothing else, so
  that training can map it into memory: little-endian unsigned numbers of 16 bits, or
  of 32 where the tokenizer has more ids than that;
* ``<name>.index`` - numpy arrays: a minimal perfect hash of the keys, then for each
  key in the order of its number a fingerprint, its first document and the count of
  its documents, then where each document's ids begin.

``shards`` is a small Parquet table that names the files in order, with the bytes of
an id. A file has a new name at each attempt and counts only once that table lists it, so a lost
executor or a repeated task never leaves half a shard to a reader. Finding a key
takes the same time in a store of any size.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.perfect_hash import PerfectHash, from_bytes, to_bytes
from wardline.llm.word_bpe import tokenizer_file, word_encoder

BYTES_AT_ONCE = 4 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_dir: str | None = None,
) -> None:
    """Encode every text and write the ids to a new store in ``folder``, in ascending order of keys.

    ``folder`` is one that all workers share and must not hold a store yet. A
    document gets ``end_id`` as its last id; null and empty texts have only that.
    Rows with the same key are all kept, in the order of their texts, and a null
    key comes first. An empty table gives an empty store. Other columns are ignored.
    """
    path = tokenizer_file(tokenizer_dir)
    kind = docs.schema[id_col].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name = word_encoder(path), f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        hashes, checks, counts, last_key = [], [], [], None
        width = 2 if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 2**16 else 4
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root)
        with store.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                for part in _pieces(batch):
                    ids, lengths = encoder.encode(part["text"])
                    out.write(np.insert(ids, np.cumsum(lengths), end_id).astype(f"<u{width}").tobytes())
                    hashes.append(part["hash"].to_numpy())
                    checks.append(part["check"].to_numpy())
                    counts.append(lengths + 1)
                    last_key = part["id"][-1]
        if not hashes:
            store.delete_file(f"{root}/{name}.ids")
            return
        starts = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64)
        with store.open_output_stream(f"{root}/{name}.index") as out:
            out.write(to_bytes(_index(np.concatenate(hashes), np.concatenate(checks)) + [starts]))
        values = [[TaskContext.get().partitionId()], [name], [last_key.as_py()], [int(starts[-1])], [width]]
        types = [pa.int32(), pa.string(), last_key.type, pa.int64(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(v, type=t) for v, t in zip(values, types, strict=True)], names=["shard", "name", "last_key", "tokens", "width"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = _hashed(rows).repartitionByRange("id").sortWithinPartitions("id", "text")
    shards = ordered.mapInArrow(write, f"shard int, name string, last_key {kind}, tokens bigint, width int")
    shards.write.parquet(f"{folder}/shards")


def read_tokens(keys: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of the given keys: the key, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it in the whole store, and
    ``ids`` holds its own as little-endian unsigned 32-bit numbers. A key gets a row for each of its
    documents, also if it is asked for repeatedly, and none if it isn't stored.
    """
    # One row for each shard, of which there are as many as shuffle partitions.
    shards = keys.sparkSession.read.parquet(f"{folder}/shards").orderBy("shard").collect()
    starts = np.concatenate([[0], np.cumsum([s.tokens for s in shards])]).astype(np.int64)
    files, last = [(s.name, s.width) for s in shards], [s.last_key for s in shards]
    nulls = sum(key is None for key in last)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch["id"].to_pylist()
            shard = np.array([0 if key is None else bisect_left(last, key, lo=nulls) for key in asked], dtype=np.int64)
            for number in np.unique(shard[shard < len(files)]).tolist():
                mine = np.flatnonzero(shard == number)
                rows, begin, found = _shard(folder, *files[number]).find(batch["hash"].to_numpy()[mine], batch["check"].to_numpy()[mine])
                for piece, ids in found:
                    columns = [batch["id"].take(pa.array(mine[rows[piece]])), pa.array(starts[number] + begin[piece]), pa.array(ids, type=pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=[id_col, "start", "ids"])

    rows = _hashed(keys.select(F.col(id_col).alias("id")).distinct()).repartitionByRange("id").sortWithinPartitions("id")
    kind = keys.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(read, f"`{id_col}` {kind}, start bigint, ids binary")


def _hashed(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"hash": F.xxhash64("id"), "check": F.hash("id")})


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``BYTES_AT_ONCE`` bytes of text, or one row."""
    sizes = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(batch):
        before = sizes[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(sizes, before + BYTES_AT_ONCE, side="right")))
        yield batch.slice(first, end - first)
        first = end


def _index(hashes: np.ndarray, checks: np.ndarray) -> list[np.ndarray]:
    """The perfect hash of the keys, and each key's fingerprint, first document and count.

    Documents of one key follow each other. Different keys of one 64-bit hash
    would be too rare to expect even once in a shard of billions of documents;
    they stop the write rather than lose one.
    """
    first = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])]))
    keys = hashes[first].view(np.uint64)
    index = PerfectHash.of(keys)
    place = np.argsort(index.numbers(keys))
    copies = np.diff(np.append(first, len(hashes)))
    return [*index.arrays(), checks[first][place], first[place], copies[place]]


class Shard:
    """One shard's files: the index in memory, the ids read where they are asked for."""

    def __init__(self, folder: str, name: str, width: int):
        self.width = width
        self.store, root = FileSystem.from_uri(folder)
        self.path = f"{root}/{name}"
        with self.store.open_input_stream(f"{self.path}.index") as source:
            *index, self.checks, self.first, self.copies, self.starts = from_bytes(source.read())
        self.index = PerfectHash(*index)

    def find(self, hashes: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[slice, list[bytes]]]]:
        """For each document found: which key asked for it, where it begins, and its ids in pieces."""
        number = self.index.numbers(hashes.view(np.uint64))
        known = np.flatnonzero((number >= 0) & (self.checks[number] == checks))
        copies = self.copies[number[known]]
        nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        doc = np.repeat(self.first[number[known]], copies) + nth
        return np.repeat(known, copies), self.starts[doc], self._ids(doc)

    def _ids(self, docs: np.ndarray) -> Iterator[tuple[slice, list[bytes]]]:
        """Documents that follow each other are read together, up to some megabytes at once."""
        begin, end = self.starts[docs] * self.width, self.starts[docs + 1] * self.width
        first = 0
        with self.store.open_input_file(f"{self.path}.ids") as source:
            while first < len(docs):
                last = first + 1
                while last < len(docs) and begin[last] == end[last - 1] and end[last] - begin[first] <= BYTES_AT_ONCE:
                    last += 1
                data = np.frombuffer(source.read_at(int(end[last - 1] - begin[first]), int(begin[first])), f"<u{self.width}")
                cuts = (begin[first + 1 : last] - begin[first]) // self.width
                yield slice(first, last), [ids.tobytes() for ids in np.split(data.astype("<u4"), cuts)]
                first = last


@lru_cache(maxsize=2)
def _shard(folder: str, name: str, width: int) -> Shard:
    """A worker's latest shards stay open, as neighbouring keys lie in the same one."""
    return Shard(folder, name, width)
