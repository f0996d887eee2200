"""Exact top-k search by inner product, reading sorted lists only as far as needed.

Vectors are dealt into blocks. A block sorts its vectors by each component and
reads all lists from their best end at the same pace, for all queries at once.
What has been read gives every vector a lower and an upper bound of its score.
Once a query's k-th best lower bound beats the upper bounds of most vectors, only
the few others are scored in full. The best of all blocks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
#: The most queries that one copy of a vector serves, and those compared with a block at once.
QUERIES, AT_ONCE = 16384, 512


def best_in_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query the rows of its k best vectors and their equals, and perhaps some more.

    ``own`` holds each query's id; that vector takes no part. Bounds are exact
    as long as scores stay below 2**53.
    """
    count, others = len(vectors), np.not_equal.outer(own, ids)
    if count <= 2 * k:
        return [np.flatnonzero(row) for row in others]
    order = np.argsort(vectors, axis=0)
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(count)[:, None], axis=0)
    ordered = np.take_along_axis(vectors, order, axis=0)
    gain, loss = np.maximum(queries, 0), np.minimum(queries, 0)
    worst = gain * ordered[0] + loss * ordered[-1]
    found: list[np.ndarray] = [np.empty(0, dtype=int)] * len(queries)
    active, depth = np.arange(len(queries)), max(count // 8, 1)
    while len(active):
        depth = min(depth, count)
        # High values are read first for positive query components, low ones for negative.
        high, low = rank >= count - depth, rank < depth
        up, down = gain[active], loss[active]
        known = up @ (vectors * high).T + down @ (vectors * low).T
        # Unread components are no better than the last ones read, and no worse than the worst.
        best = known + (up * ordered[count - depth]) @ (~high).T + (down * ordered[depth - 1]) @ (~low).T
        sure = known + np.where(up > 0, worst[active], 0) @ (~high).T + np.where(down < 0, worst[active], 0) @ (~low).T
        sure[~others[active]] = -np.inf
        bar = np.partition(sure, count - k, axis=1)[:, count - k]
        open_ = (best >= bar[:, None]) & others[active]
        done = (open_.sum(axis=1) <= max(8 * k, count // 16)) | (depth == count)
        for query, row in zip(active[done], open_[done], strict=True):
            found[query] = np.flatnonzero(row)
        active, depth = active[~done], depth * 2
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's k best vectors.

    Both tables have ``id`` and ``vector``, an array of integers without nulls;
    only vectors of a query's length are compared with it. Ties go to the smaller
    id, a query's own id is left out, and a query gets fewer rows if there are
    fewer vectors. Rows without an id take no part, and of rows that share one the
    smallest vector counts, once. Empty tables give no rows.
    """
    vectors, queries = (
        rows.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector")) for rows in (vectors, queries)
    )
    blocks = -(-max(vectors.count(), 1) // BLOCK)
    parts = -(-max(queries.count(), 1) // QUERIES)

    def dealt(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Each row in a block of its own kind, once for every block of the other kind."""
        return rows.select(
            "id", "vector", F.size("vector").alias("length"),
            F.pmod(F.xxhash64("id", "vector"), F.lit(own_count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other),
        )

    def search(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        own, wanted = _matrix(query_rows)
        ids, block = _matrix(vector_rows)
        rows: list[tuple] = []
        for start in range(0, len(own) if len(ids) else 0, AT_ONCE):
            some = slice(start, start + AT_ONCE)
            for query, vector, near in zip(own[some], wanted[some], best_in_block(block, ids, wanted[some], own[some], k), strict=True):
                scores = block[near].astype(np.int64) @ vector.astype(np.int64)
                first = np.lexsort((ids[near], -scores))[:k]
                rows += zip([query] * len(first), ids[near][first], scores[first], strict=True)
        columns = zip(*rows, strict=True) if rows else [(), (), ()]
        return pa.table([pa.array(c, type=pa.int64()) for c in columns], names=["query_id", "id", "score"])

    search.__annotations__ = {"query_rows": pa.Table, "vector_rows": pa.Table, "return": pa.Table}
    keys = ["length", "part", "block"]
    found = (
        dealt(queries, "part", parts, "block", blocks).groupBy(*keys)
        .cogroup(dealt(vectors, "block", blocks, "part", parts).groupBy(*keys))
        .applyInArrow(search, "query_id bigint, id bigint, score bigint")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a group, in which all vectors are equally long."""
    ids = rows["id"].to_numpy()
    values = rows["vector"].combine_chunks()
    flat = values.flatten() if isinstance(values, pa.ListArray) else pa.concat_arrays([c.flatten() for c in values.chunks])
    return ids, flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1 if len(flat) else 0)
