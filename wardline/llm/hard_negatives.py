"""Hard negatives: vectors of other labels that score almost as high as the best of an anchor's own.

Every vector is stored with its angles to a few reference directions. On a sphere
two sides of a triangle bound the third, so the angles of an anchor and of a
vector bound the angle between them, and with both norms their score. Only where
the resulting window reaches the scores that are sought are integers multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REFERENCES = 16
#: Vectors from which the reference directions are chosen. They change the speed only.
SAMPLE = 512
#: The most vectors, and the most anchors, in one group; anchors compared at once.
BLOCK, ANCHORS, AT_ONCE = 16384, 16384, 64
#: More than rounding can change an angle.
SLACK = 1e-6


def directions(sample: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors far from each other: each is the sample vector farthest from those before it."""
    norms = np.linalg.norm(sample, axis=1)
    units = sample[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(1, max(sample.shape[1], 1))
    chosen = units[:1]
    while len(chosen) < min(count, len(units)):
        chosen = np.vstack([chosen, units[np.argmin((units @ chosen.T).max(axis=1))]])
    return chosen


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle of each vector to each reference; for a null vector any will do."""
    norms = np.linalg.norm(vectors, axis=1)
    return np.arccos(np.clip(vectors @ references.T / np.where(norms > 0, norms, 1)[:, None], -1, 1))


class Rows:
    """Vectors of one length with their ids, labels, norms and angles, one row for each id."""

    def __init__(self, table: pa.Table):
        order = np.lexsort([table["tie"].to_numpy(), table["id"].to_numpy()])
        ids = table["id"].to_numpy()[order]
        kept = order[np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))] if len(order) else order
        self.ids, self.labels = (table[name].to_numpy()[kept] for name in ("id", "label"))
        self.vectors, self.angles = (_matrix(table[name], len(order))[kept] for name in ("vector", "angles"))
        self.norms = np.linalg.norm(self.vectors.astype(np.float64), axis=1)
        self.kept = kept

    def windows(self, others: Rows, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that each of the rows in ``part`` can have with each of ``others``."""
        apart = np.zeros((len(self.ids[part]), len(others.ids)))
        around = np.full(apart.shape, np.pi)
        for own, other in zip(self.angles[part].T, others.angles.T, strict=True):
            np.maximum(apart, np.abs(own[:, None] - other), out=apart)
            both = own[:, None] + other
            np.minimum(around, np.minimum(both, 2 * np.pi - both), out=around)
        scale = np.outer(self.norms[part], others.norms)
        room = scale * SLACK + 1e-3
        return scale * np.cos(np.minimum(around + SLACK, np.pi)) - room, scale * np.cos(np.maximum(apart - SLACK, 0)) + room


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in column.chunks] or [np.empty(0)])
    return flat.reshape(rows, len(flat) // max(rows, 1))


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """The places of the highest scores, ties by smaller id."""
    return np.lexsort([ids, -scores])[:count]


def best_positives(anchors: Rows, block: Rows, count: int) -> Iterator[tuple[int, int, int]]:
    """For each anchor the block's best rows of its own label: its id, theirs and the score."""
    for first in range(0, len(anchors.ids), AT_ONCE):
        part = slice(first, first + AT_ONCE)
        _, highest = anchors.windows(block, part)
        for anchor, high in enumerate(highest, start=first):
            allowed = np.flatnonzero((block.labels == anchors.labels[anchor]) & (block.ids != anchors.ids[anchor]))
            if len(allowed) > count:
                # The most promising rows set a bar; the others matter only if they may reach it.
                likely = allowed[np.argpartition(-high[allowed], count - 1)[:count]]
                allowed = allowed[high[allowed] >= (block.vectors[likely] @ anchors.vectors[anchor]).min()]
            scores = block.vectors[allowed] @ anchors.vectors[anchor]
            for row in _best(scores, block.ids[allowed], count):
                yield int(anchors.ids[anchor]), int(block.ids[allowed[row]]), int(scores[row])


def best_negatives(
    anchors: Rows, positives: list[list[dict]], block: Rows, count: int, percent: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """For each anchor and positive the block's best rows of other labels within the positive's range."""
    for first in range(0, len(anchors.ids), AT_ONCE):
        part = slice(first, first + AT_ONCE)
        for anchor, (low, high) in enumerate(zip(*anchors.windows(block, part), strict=True), start=first):
            wanted = [p for p in positives[anchor] if p["score"] >= 0]  # below zero the range is empty
            if not wanted:
                continue
            most, least = max(p["score"] for p in wanted), min(p["score"] for p in wanted) * percent / 100
            near = np.flatnonzero((block.labels != anchors.labels[anchor]) & (low <= most) & (high >= least))
            scores = block.vectors[near] @ anchors.vectors[anchor]
            order = _best(scores, block.ids[near], len(near))
            near, scores = near[order], scores[order]
            for positive in wanted:
                start = np.searchsorted(-scores, -positive["score"])
                for row in range(start, min(start + count, len(near))):
                    if 100 * scores[row] >= percent * positive["score"]:
                        yield int(anchors.ids[anchor]), positive["id"], int(block.ids[near[row]]), positive["score"], int(scores[row])


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Each anchor's best vectors of other labels that come close to one of its positives.

    Both tables have ``id``, ``label`` and ``vector``, all integers. An anchor's
    positives are the best other vectors of its label by inner product. For each
    of them come the highest ``negatives`` vectors of other labels that score at
    most as much as the positive and at least ``percent`` of it: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Ties go to the smaller id, and fewer rows come where there
    are fewer.

    Rows with a null id, label or vector, or a null within it, take no part. Of
    rows that share an id one counts, always the same. Only vectors of one length
    are compared. Scores must stay below 2**53. Empty tables give no rows.
    """
    whole = F.forall("vector", lambda x: x.isNotNull())
    vectors, anchors = (rows.where("id is not null and label is not null").where(whole).select("id", "label", "vector") for rows in (vectors, anchors))
    sample = [r.vector for r in vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()]
    width = max(map(len, sample), default=0)
    references = directions(np.array([v + [0] * (width - len(v)) for v in sample], dtype=np.float64).reshape(len(sample), width))
    vectors, anchors = (_with_angles(rows, references).checkpoint() for rows in (vectors, anchors))

    least = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks, parts = max(-(-vectors.count() // BLOCK), least), max(-(-anchors.count() // ANCHORS), 1)

    def searched(asked: DataFrame, search: Callable[[Rows, pa.Table, Rows], Iterator[tuple]], schema: str) -> DataFrame:
        """What ``search`` finds for each group of anchors in each block of vectors."""
        names = [column.split()[0] for column in schema.split(", ")]

        def compare(anchor_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            rows = list(search(Rows(anchor_table), anchor_table, Rows(vector_table))) if len(anchor_table) and len(vector_table) else []
            return pa.table([pa.array(c, type=pa.int64()) for c in (zip(*rows, strict=True) if rows else [()] * len(names))], names=names)

        compare.__annotations__ = {"anchor_table": pa.Table, "vector_table": pa.Table, "return": pa.Table}
        keys = ["length", "part", "block"]
        return (
            _dealt(asked, "part", parts, "block", blocks).groupBy(*keys)
            .cogroup(_dealt(vectors, "block", blocks, "part", parts).groupBy(*keys))
            .applyInArrow(compare, schema)
        )

    def ranked(rows: DataFrame, keys: list[str], score: str, own: str, count: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), own))
        return rows.withColumn("rank", place).where(F.col("rank") <= count)

    found = searched(anchors, lambda own, _, block: best_positives(own, block, positives), "anchor_id bigint, id bigint, score bigint")
    best = ranked(found, ["anchor_id"], "score", "id", positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("positives")
    )
    found = searched(
        anchors.join(best, "id").checkpoint(),
        lambda own, table, block: best_negatives(own, table["positives"].take(pa.array(own.kept)).to_pylist(), block, negatives, percent),
        "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint",
    )
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _dealt(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
    """Each row in a group of its own kind, once for every group of the other kind."""
    return rows.withColumns({
        "length": F.size("vector"), "tie": F.xxhash64("label", "vector"),
        own: F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int"),
        other: F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))),
    })


def _with_angles(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """Add the angles to the references, which are cut or filled up to a vector's length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, found = batch["vector"], np.zeros((len(batch), len(references)))
            lengths = vectors.value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                mine = np.flatnonzero(lengths == length)
                fitted = np.zeros((len(references), length))
                fitted[:, : references.shape[1]] = references[:, :length]
                norms = np.linalg.norm(fitted, axis=1)
                values = vectors.take(pa.array(mine)).flatten().to_numpy().reshape(len(mine), length).astype(np.float64)
                # A reference of which nothing is left bounds nothing: right angles allow every score.
                found[mine] = np.where(norms > 0, angles(values, fitted / np.where(norms > 0, norms, 1)[:, None]), np.pi / 2)
            stored = pa.FixedSizeListArray.from_arrays(found.ravel(), len(references)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, stored], names=[*batch.schema.names, "angles"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(add, f"{kinds}, angles array<double>")
