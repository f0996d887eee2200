"""Pack tokenised documents into training sequences of a fixed capacity.

Harmonic packing: a document that fills between 1/(k+1) and 1/k of a sequence
belongs to class k, and a sequence of class k takes exactly k such documents.
What room they leave is filled from one document at a time that is cut for this,
and documents longer than a sequence are cut into full ones first, so every
sequence but the last of a partition is full while most documents stay whole.
The classes need no knowledge of each other or of other workers: every partition
packs its own documents in one pass, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.byte_bpe import rank_file, vocabulary

#: Texts taken and pieces given out at a time: other work may share the memory of the same Python worker.
ROWS_PER_BATCH = 1024
#: Packing keeps few tokens at a time, which leaves room to remember more words than encoding alone.
REMEMBERED_WORDS = 400_000


class Piece(NamedTuple):
    """Tokens ``start`` and following of a document that has ``doc_tokens`` in all."""

    doc: Any
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            self._replace(ids=self.ids[:length]),
            self._replace(start=self.start + length, ids=self.ids[length:]),
        )


def _size(pieces: Iterable[Piece]) -> int:
    return sum(len(piece.ids) for piece in pieces)


class HarmonicPacker:
    """Takes documents one by one and returns sequences as they fill up.

    It holds one unfinished sequence for each class and one document for
    filling, whatever the number of documents.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.classes: dict[int, list[Piece]] = defaultdict(list)
        self.filling: deque[Piece] = deque()
        self.short: list[list[Piece]] = []

    def add(self, doc: Any, ids: np.ndarray) -> Iterator[list[Piece]]:
        rest = Piece(doc, 0, ids, len(ids))
        while len(rest.ids) >= self.capacity:
            full, rest = rest.cut(self.capacity)
            yield [full]
        if not len(rest.ids):
            return
        rest = rest._replace(ids=rest.ids.copy())  # lets go of the rest of a long document
        if self.short or not self.filling:
            self.filling.append(rest)
        else:
            count = self.capacity // len(rest.ids)
            self.classes[count].append(rest)
            if len(self.classes[count]) == count:
                self.short.append(self.classes.pop(count))
        while self.short and self._fill(self.short[-1]):
            yield self.short.pop()

    def _fill(self, sequence: list[Piece]) -> bool:
        """Fill up a sequence from the filling document; false if that ran out before."""
        while (room := self.capacity - _size(sequence)) and self.filling:
            piece, rest = self.filling.popleft().cut(room)
            sequence.append(piece)
            if len(rest.ids):
                self.filling.appendleft(rest)
        return not room

    def finish(self) -> Iterator[list[Piece]]:
        """Sequences of all that is left; only the last can be short."""
        self.filling.extend(piece for left in (*self.short, *self.classes.values()) for piece in left)
        while self.filling:
            sequence: list[Piece] = []
            self._fill(sequence)
            yield sequence


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Columns: the id; ``start``, the document's tokens before the piece;
    ``length``; ``ids``, the piece's tokens as little-endian unsigned 32-bit
    numbers; ``doc_tokens``, with the end token ``end_id`` that every document
    gets; ``sequence_id`` and ``offset`` within the sequence. Null and empty
    texts are a lone end token. Repeated rows are packed once each, an empty
    table gives no rows, and other columns are ignored.
    """
    path = rank_file(tokenizer_dir)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = vocabulary(path, REMEMBERED_WORDS), HarmonicPacker(capacity)
        number = TaskContext.get().partitionId() << 40
        kind, rows = None, []

        def sequences() -> Iterator[list[Piece]]:
            nonlocal kind
            for batch in batches:
                kind = batch.column(0).type
                for part in (batch.slice(at, ROWS_PER_BATCH) for at in range(0, len(batch), ROWS_PER_BATCH)):
                    ids = words.encode([t or "" for t in part.column(1).to_pylist()])
                    for doc, tokens in zip(part.column(0).to_pylist(), ids, strict=True):
                        yield from packer.add(doc, np.append(tokens, np.int32(end_id)))
            yield from packer.finish()

        for sequence in sequences():
            offset = 0
            for piece in sequence:
                size = len(piece.ids)
                rows.append((piece.doc, piece.start, size, piece.ids.astype("<u4").tobytes(), piece.doc_tokens, number, offset))
                offset += size
            number += 1
            if len(rows) >= ROWS_PER_BATCH:
                yield _batch(rows, id_col, kind)
                rows = []
        if rows:
            yield _batch(rows, id_col, kind)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        pack,
        f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, start bigint, length bigint, ids binary, "
        "doc_tokens bigint, sequence_id bigint, offset bigint",
    )


def _batch(rows: list[tuple], name: str, kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    columns = [pa.array(values, type=t) for values, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=[name, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
