"""Group documents whose sets of five-word runs are at least 0.8 alike.

Equal texts are put together first. The others get a DartMinHash signature; equal
bands of it put similar texts into common buckets. In each bucket all members are
compared with a leader, the member that shares buckets with most others: copies of
one text resemble it more than each other, and that text meets most company. Work
grows with the members of a bucket, not with its pairs. Every candidate link is
verified on the whole texts, and links join documents to classes.

Two members may resemble each other but not the leader. The members of buckets that
still hold several classes are therefore searched for every remaining pair. Texts that
are alike must share one of their rarest runs, so only texts that do are compared;
that spares texts with a long template in common most comparisons, and loses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import floor, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wardline.llm.byte_bpe import in_chunks
from wardline.llm.components import connected_components
from wardline.llm.dart_minhash import mix, signatures
from wardline.llm.texts import unused_name
from wardline.session import free_disk

WORDS = 5
BANDS, ROWS = 25, 5
#: Runs are counted in so many slots; runs that share one only seem more frequent.
SLOTS = 1 << 20
#: How much larger texts of one size class are than those of the class before.
STEP = 1.05
#: Enough for the frequent words; the Python worker keeps them after this work is done.
REMEMBERED = 100_000


class WordHashes(dict):
    """64-bit hashes of words; starts afresh past ``REMEMBERED`` words."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        return value


_hashes = WordHashes()


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and the number of the text of each.

    Words are lower-cased and parted by white space. A text of fewer words has one run.
    """
    split = [text.lower().split() for text in texts]
    sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    words = np.fromiter(map(_hashes.__getitem__, chain.from_iterable(split)), dtype=np.uint64, count=sizes.sum())
    runs = np.maximum(sizes - WORDS + 1, np.minimum(sizes, 1))
    owners = np.repeat(np.arange(len(texts)), runs)
    first = np.repeat(np.cumsum(sizes) - sizes, runs) + np.arange(len(owners)) - np.repeat(np.cumsum(runs) - runs, runs)
    padded = np.append(words, np.zeros(WORDS, dtype=np.uint64))
    found = np.zeros(len(owners), dtype=np.uint64)
    for i in range(WORDS):
        inside = i < sizes[owners]
        found = mix(found + np.where(inside, padded[first + i], np.uint64(0)) + np.uint64(i))
    return found, owners


def similarity(one: str, other: str) -> float:
    """Jaccard similarity of two texts' sets of five-word runs; 1 if neither has words."""
    runs, owners = shingles([one, other])
    a, b = np.unique(runs[owners == 0]), np.unique(runs[owners == 1])
    common = len(np.intersect1d(a, b, assume_unique=True))
    every = len(a) + len(b) - common
    return common / every if every else 1.0


def sketched(text_col: str) -> Column:
    """Column function: ``copy``, a key that equal texts share, and ``bands``; null counts as empty."""

    def sketch(texts: pa.Array) -> pa.Array:
        values = [t or "" for t in texts.to_pylist()]
        keys = [xxhash.xxh3_128_digest(t.encode("utf-8", "replace")) for t in values]
        bands = [_bands(part) for part in in_chunks(values)]
        flat = np.concatenate(bands).ravel() if bands else np.empty(0, dtype=np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * BANDS), pa.array(flat))
        return pa.StructArray.from_arrays([pa.array(keys, type=pa.binary()), lists], names=["copy", "bands"])

    sketch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(sketch, returnType="struct<copy:binary,bands:array<bigint>>")(text_col)


def _bands(texts: list[str]) -> np.ndarray:
    """One number for each band of each text's signature."""
    runs, owners = shingles(texts)
    rows = signatures(runs, owners, len(texts), BANDS * ROWS).reshape(len(texts), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(ROWS):
        keys = mix(keys + rows[:, :, i])
    return keys.astype(np.int64)


def alike(one: str, other: str, threshold: float) -> Column:
    """Column function: whether two text columns are at least ``threshold`` alike."""

    def compare(ones: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(ones, others, strict=True)
        return pa.array([similarity(a.as_py() or "", b.as_py() or "") >= threshold for a, b in pairs], type=pa.bool_())

    compare.__annotations__ = {"ones": pa.Array, "others": pa.Array, "return": pa.Array}
    return arrow_udf(compare, returnType="boolean")(one, other)


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``bucket``, ``id`` and ``size`` for the members of buckets that hold more than one text.

    ``texts`` has ``id`` and ``bands``. Counts are written out before they are
    joined back, so that the join can split large buckets.
    """
    members = texts.select("id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").checkpoint()
    return members.join(sizes, "bucket").checkpoint()


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of each bucket's leader with its other members."""
    company = members.groupBy("id").agg(F.sum("size").alias("company"))
    leaders = (
        members.join(company, "id")
        .groupBy("bucket")
        .agg(F.max(F.struct("company", F.negative("id").alias("id"))).alias("leader"))
        .select("bucket", F.negative("leader.id").alias("a"))
        .checkpoint()
    )
    return members.join(leaders, "bucket").select("a", F.col("id").alias("b")).where("a != b").distinct()


def slot_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all ``text`` fall into each slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for part in in_chunks([t or "" for t in batch.column(0).to_pylist()]):
                total += np.bincount((shingles(part)[0] % SLOTS).astype(np.int64), minlength=SLOTS)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], names=["slot", "n"])

    found = texts.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, dtype=np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def rare_keys(runs: np.ndarray, counts: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys and sides of a text's rarest runs; a text at least ``threshold`` alike has one on the opposite side.

    ``runs`` are distinct. Texts of a and b runs that are alike have at least
    (a + b) * threshold / (1 + threshold) in common. In an order that holds for all
    texts, the first common run has all others behind it, so it can't come late.
    How late depends on the other's size, so there are keys for each pair of size
    classes, whose sides are -1 and 1, or both 0 within one class.
    """
    size = len(runs)
    if not size:
        return runs, runs.astype(np.int8)
    often = counts[(runs % SLOTS).astype(np.int64)]
    order = np.lexsort((runs, often))
    runs, often = runs[order], often[order]
    own = floor(log(size, STEP))
    keys, sides = [], []
    for other in range(floor(log(size * threshold, STEP) - 1e-9), floor(log(size / threshold, STEP) + 1e-9) + 1):
        common = (size + STEP**other) * threshold / (1 + threshold)
        places = max(floor(size - common * (1 - 1e-9)) + 1, 0)
        # A run that was counted once is in no other text.
        rare = runs[:places][often[:places] > 1]
        keys.append(mix(rare + np.uint64((min(own, other) + 100) * 10_000 + max(own, other) + 100)))
        sides.append(np.full(len(rare), np.sign(own - other), dtype=np.int8))
    return np.concatenate(keys), np.concatenate(sides)


def keyed(text_col: str, counts: np.ndarray, threshold: float) -> Column:
    """Column function: the :func:`rare_keys` of each text."""

    def find(texts: pa.Array) -> pa.Array:
        found = []
        for part in in_chunks([t or "" for t in texts.to_pylist()]):
            runs, owners = shingles(part)
            for own in np.split(runs, np.searchsorted(owners, np.arange(1, len(part)))):
                found.append(rare_keys(np.unique(own), counts, threshold))
        ends = np.cumsum([0, *(len(keys) for keys, _ in found)], dtype=np.int32)
        flat = [np.concatenate(part) for part in zip(*found, strict=True)] or [np.empty(0), np.empty(0)]
        fields = [pa.array(flat[0].astype(np.int64)), pa.array(flat[1].astype(np.int8))]
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, names=["key", "side"]))

    find.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(find, returnType="array<struct<key:bigint,side:tinyint>>")(text_col)


def outsider_pairs(texts: DataFrame, members: DataFrame, classes: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs (``a``, ``b``) of different classes that may be alike, from buckets of several classes.

    ``texts`` has ``id`` and ``text``, ``members`` their shared buckets, and
    ``classes`` has ``node`` and ``component``. No pair that is alike is missing.
    """
    known = members.join(classes, members["id"] == classes["node"], "left").select(
        "id", "bucket", F.coalesce("component", "id").alias("class")
    )
    mixed = known.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    mixed = mixed.where("low != high").select("bucket").checkpoint()
    searched = known.join(mixed, "bucket", "left_semi").select("id", "class").distinct().checkpoint()
    whole = texts.select("id", "text").join(searched, "id").checkpoint()
    keys = whole.select("id", "class", F.inline(keyed("text", slot_counts(whole), threshold))).checkpoint()
    del known, mixed, searched, whole
    free_disk(texts.sparkSession)
    # Members of a key's largest class needn't meet each other, only the outsiders.
    largest = (
        keys.groupBy("key", "class").agg(F.count("*").alias("size"), F.min("side").alias("low"), F.max("side").alias("high"))
        .groupBy("key").agg(
            F.max(F.struct("size", "class")).alias("largest"), F.count("*").alias("classes"),
            F.min("low").alias("low"), F.max("high").alias("high"),
        )
        .where("classes > 1 and low = -high").select("key", F.col("largest.class").alias("largest"))
        .checkpoint()
    )
    shared = keys.join(largest, "key").checkpoint()
    outsiders = shared.where("class != largest").select(
        "key", F.negative("side").cast("tinyint").alias("side"), F.col("id").alias("a"), F.col("class").alias("other")
    )
    once = (F.col("class") == F.col("largest")) | (F.col("a") < F.col("id"))
    return outsiders.join(shared, ["key", "side"]).where((F.col("class") != F.col("other")) & once).select("a", F.col("id").alias("b")).distinct()


def verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` whose texts are alike; ``texts`` has ``id`` and ``text``."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
    whole = texts.join(wanted, "id", "left_semi")
    return (
        pairs.join(whole.toDF("a", "text_a"), "a")
        .join(whole.toDF("b", "text_b"), "b")
        .where(alike("text_a", "text_b", threshold))
        .select("a", "b")
    )


def duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8
) -> DataFrame:
    """One row per input row: its id and ``class_id``, the smallest id of its class.

    Ids are integers. Null and empty texts count as copies of each other.
    Repeated rows stay repeated, a row without an id has the class of its text's
    smallest id, an empty table gives no rows, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = texts.select("id", sketched("text").alias("sketch")).select("id", "sketch.*").checkpoint()
    copies = (
        sketches.groupBy("copy").agg(F.min("id").alias("first"), F.first("bands").alias("bands")).checkpoint()
    )
    firsts = copies.where("first is not null").select(F.col("first").alias("id"), "bands")
    shared = shared_buckets(firsts)
    pairs = candidate_pairs(shared).checkpoint()
    free_disk(docs.sparkSession)
    classes = connected_components(verified(pairs, texts, threshold)).checkpoint()
    free_disk(docs.sparkSession)
    pairs = outsider_pairs(texts, shared, classes, threshold).checkpoint()
    del shared
    free_disk(docs.sparkSession)
    classes = connected_components(classes.toDF("a", "b").union(verified(pairs, texts, threshold))).checkpoint()
    del pairs
    free_disk(docs.sparkSession)
    members = sketches.select("id", "copy").join(copies.select("copy", "first"), "copy")
    return members.join(classes, members["first"] == classes["node"], "left").select(
        F.col("id").alias(id_col), F.coalesce("component", "first").alias("class_id")
    )


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """One document of each class, the one with the smallest id, with all its columns.

    Ids may be null, which come last, or repeated: rows are told apart by a number of their own.
    """
    number = unused_name(docs, "_row")
    rows = docs.withColumn(number, F.monotonically_increasing_id()).checkpoint()
    classes = duplicate_classes(rows, number, text_col, threshold)
    order = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.col(number).alias("row"))
    first = rows.select(number, id_col).join(classes, number).groupBy("class_id").agg(F.min(order).alias("first"))
    kept = first.select(F.col("first.row").alias(number)).checkpoint()
    return rows.join(kept, number, "left_semi").drop(number)
