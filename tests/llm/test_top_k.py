"""The search against scoring every pair."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm import plain
from wardline.llm import queries, top_k


def test_best_vectors_are_exact(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK", 150)
    rng = random.Random(2)
    vectors = {i: [rng.gauss(0, 0.3) for _ in range(12)] for i in range(700)}
    vectors |= {i: vectors[50] for i in (51, 52, 53, 54, 55, 56)}  # ties
    vectors |= {100: None, 101: [None] * 12, 102: [float("nan")] * 12, 103: [float("inf")] * 12}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>")
    rows.withColumn("embedding", F.col("embedding").cast("array<float>")).write.parquet(f"{tmp_path}/embeddings.parquet")
    single = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect()}
    got = queries.nearest_vectors(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in got} == plain.nearest(single, 50, 5) and len(got) == 13 * 5


def test_repeated_and_missing_ids(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [3, 1]), (2, [3, 1]), (3, [0, 1]), (None, [9, 9]), (4, None)]
    table = spark.createDataFrame(rows, "id bigint, vector array<bigint>")
    got = sorted(map(tuple, top_k.top_k(table, table, k=2).collect()))
    assert got == [(1, 1, 2, 5), (1, 2, 3, 2), (2, 1, 1, 5), (2, 2, 3, 1), (3, 1, 1, 2), (3, 2, 2, 1)]
    assert top_k.top_k(table.limit(0), table, k=2).count() == top_k.top_k(table, table.limit(0), k=2).count() == 0
