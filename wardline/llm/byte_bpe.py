"""Encode texts as byte-level BPE token ids, and decode them again.

Pieces come from :mod:`wardline.llm.pretokens`; each distinct piece is merged
once and remembered. Token offsets are kept beside the ids: with them any run
of tokens is decoded by copying bytes to known places.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wardline.llm.pretokens import split_texts

CHUNK_CHARS = 1 << 20
REMEMBERED = 300_000


def rank_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


#: Longer pieces are merged one by one: side by side, each merge looks at the whole piece.
LONG_PIECE = 512


class PairRanks:
    """The rank of the token that two adjacent tokens join to."""

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1
        pairs = {
            ranks[left] * self.none + ranks[right]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (left := token[:i]) in ranks and (right := token[i:]) in ranks
        }
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[key] for key in self.keys.tolist()], dtype=np.int64)

    @cached_property
    def pairs(self) -> dict[int, int]:
        """The same for single lookups, made when the first long piece comes."""
        return dict(zip(self.keys.tolist(), self.ranks.tolist(), strict=True))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.none + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], self.none)


def merge_pieces(pieces: list[bytes], byte_ids: np.ndarray, pair_ranks: PairRanks) -> list[bytes]:
    """The token ids of each piece, as bytes of 32-bit numbers.

    All pieces are merged side by side: each round joins, in every piece that
    still has a known pair, the pair of lowest rank, the leftmost of equals.
    """
    sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
    first = np.cumsum(sizes) - sizes
    ids = byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    end, begin = np.repeat(first + sizes, sizes), np.repeat(first, sizes)
    # Tokens are linked, so that joining two moves no others.
    following, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids))
    alive = np.ones(len(ids), dtype=bool)

    def ranks_at(places: np.ndarray) -> np.ndarray:
        others = following[places]
        inside = others < end[places]
        return np.where(inside, pair_ranks(ids[places], ids[np.where(inside, others, places)]), pair_ranks.none)

    places, counts = np.arange(len(ids)), sizes
    ranks = ranks_at(places)
    while len(places):
        best = np.minimum.reduceat((ranks[places] << 32) | places, np.cumsum(counts) - counts)
        joins = (best >> 32) < pair_ranks.none
        at = best[joins] & 0xFFFFFFFF
        gone = following[at]
        ids[at], alive[gone] = best[joins] >> 32, False
        following[at] = following[gone]
        before[following[gone]] = at
        ranks[at] = ranks_at(at)
        earlier = before[at[at > begin[at]]]
        ranks[earlier] = ranks_at(earlier)
        places = places[np.repeat(joins, counts) & alive[places]]
        counts = counts[joins] - 1
    bounds = np.append(0, np.cumsum(np.add.reduceat(alive, first, dtype=np.int64)) * 4).tolist()
    merged = ids[alive].astype(np.int32).tobytes()
    return [merged[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


def merge_long_piece(piece: bytes, byte_ids: np.ndarray, pair_ranks: PairRanks) -> bytes:
    """As :func:`merge_pieces` for one piece of any length, in near-linear time.

    Known pairs wait in a heap by rank and place. A merge changes only the pairs on
    both sides; entries whose tokens have changed since are passed over.
    """
    ids = byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist()
    count, known, none = len(ids), pair_ranks.pairs.get, pair_ranks.none
    following, before = list(range(1, count + 1)), list(range(-1, count))
    waiting = [(rank, at) for at in range(count - 1) if (rank := known(ids[at] * none + ids[at + 1])) is not None]
    heapq.heapify(waiting)
    while waiting:
        rank, at = heapq.heappop(waiting)
        gone = following[at]
        if ids[at] < 0 or gone >= count or known(ids[at] * none + ids[gone]) != rank:
            continue
        ids[at], ids[gone], after = rank, -1, following[gone]
        following[at], before[after] = after, at
        for left, right in ((before[at], at), (at, after)):
            if left >= 0 and right < count and (joined := known(ids[left] * none + ids[right])) is not None:
                heapq.heappush(waiting, (joined, left))
    return np.array([i for i in ids if i >= 0], dtype=np.int32).tobytes()


class Vocabulary:
    """The ranks of a file, and every token's bytes laid end to end."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.remembered = remembered
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.pair_ranks = PairRanks(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.merged: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.latest: tuple[pa.Array, pa.Array] | None = None
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.begins = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self.laid = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for part in in_chunks(texts):
            split = split_texts(part)
            self._remember(set(chain.from_iterable(split)))
            for pieces in split:
                yield np.frombuffer(b"".join(map(self.merged.__getitem__, pieces)), dtype=np.int32)

    def _remember(self, pieces: set[str]) -> None:
        """Merge pieces not remembered. Of about ``remembered`` in all, the half not used for longest is forgotten at a time."""
        if len(self.merged) > self.remembered // 2:
            self.merged, self.older = {}, self.merged
        new = [piece for piece in pieces if piece not in self.merged]
        if self.older:
            self.merged.update((piece, self.older[piece]) for piece in new if piece in self.older)
            new = [piece for piece in new if piece not in self.older]
        if new:
            raw = {piece: piece.encode("utf-8", "replace") for piece in new}
            short = [piece for piece in new if len(raw[piece]) <= LONG_PIECE]
            if short:
                self.merged.update(zip(short, merge_pieces([raw[p] for p in short], self.byte_ids, self.pair_ranks), strict=True))
            self.merged.update((p, merge_long_piece(raw[p], self.byte_ids, self.pair_ranks)) for p in new if len(raw[p]) > LONG_PIECE)

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte of the text at which each token begins."""
        ends = np.cumsum(self.lengths[ids])
        return (ends - self.lengths[ids]).astype(np.int32)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of a run of tokens, copied to where their offsets say."""
        if not len(ids):
            return b""
        lengths, first = self.lengths[ids], int(offsets[0])
        places = np.arange(int(offsets[-1]) - first + int(lengths[-1]))
        shift = np.repeat(self.begins[ids] - (offsets - first), lengths)
        return self.laid[places + shift].tobytes()


@lru_cache(maxsize=2)
def vocabulary(path: str, remembered: int = REMEMBERED) -> Vocabulary:
    """Read once by each Python worker, which remembers about so many merged pieces."""
    return Vocabulary(path, remembered)


def in_chunks(texts: list[str]) -> Iterator[list[str]]:
    """Runs of whole texts of about ``CHUNK_CHARS``, which bounds the arrays made from them."""
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.astype(np.int32)))


def encoded(text: str, path: str) -> Column:
    """Column function: a struct of ``ids`` and ``offsets`` for each text; null counts as empty."""

    def encode(texts: pa.Array) -> pa.Array:
        words = vocabulary(path)
        # Where a query uses the tokens several times, Spark asks for each batch as often in a row.
        if words.latest is None or not words.latest[0].equals(texts):
            words.latest = None
            ids = list(words.encode([t or "" for t in texts.to_pylist()]))
            offsets = _lists([words.offsets(i) for i in ids])
            words.latest = texts, pa.StructArray.from_arrays([_lists(ids), offsets], names=["ids", "offsets"])
        return words.latest[1]

    return _arrow(encode, "struct<ids:array<int>,offsets:array<int>>")(text)


def decoded(tokens: Column | str, path: str) -> Column:
    """Column function: the bytes of each struct of ``ids`` and ``offsets``, or of any run of them."""

    def decode(tokens: pa.Array) -> pa.Array:
        words = vocabulary(path)
        rows = zip(*(_views(tokens.field(i)) for i in range(2)), strict=True)
        return pa.array([words.decode(ids, offsets) for ids, offsets in rows], type=pa.binary())

    return _arrow(decode, "binary")(tokens)


def _views(lists: pa.ListArray) -> Iterator[np.ndarray]:
    values, bounds = lists.values.to_numpy(), lists.offsets.to_pylist()
    return (values[a:b] for a, b in zip(bounds, bounds[1:], strict=False))


def _arrow(function: Callable[[pa.Array], pa.Array], returns: str) -> Callable:
    function.__annotations__ = dict.fromkeys([*function.__code__.co_varnames[:1], "return"], pa.Array)
    return arrow_udf(function, returnType=returns)


def encode_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None
) -> DataFrame:
    """One row per input row: its id and ``tokens``, a struct of ``ids`` and byte ``offsets``.

    Ids are those of the plain text: strings that look like special tokens are
    encoded as text. Null and empty texts have no tokens. Repeated rows stay
    repeated, an empty table gives no rows, and other columns are ignored.
    """
    return docs.select(F.col(id_col), encoded(text_col, rank_file(tokenizer_dir)).alias("tokens"))


def decode_documents(
    tokens: DataFrame, id_col: str = "doc_id", tokenizer_dir: str | None = None
) -> DataFrame:
    """The inverse of :func:`encode_documents`: each row's id and its text as ``raw`` UTF-8 bytes."""
    return tokens.select(F.col(id_col), decoded("tokens", rank_file(tokenizer_dir)).alias("raw"))
