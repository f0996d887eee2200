"""Hard negatives against scoring every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wardline.llm import hard_negatives
from wardline.llm.hard_negatives import mine_negatives

SCHEMA = "id bigint, label int, vector array<bigint>, angles string"


def plain(rows: dict, anchors: list[int], percent: int = 80) -> set[tuple]:
    def score(a: int, b: int) -> int:
        return sum(x * y for x, y in zip(rows[a][1], rows[b][1], strict=True))

    found = set()
    for anchor in anchors:
        others = [i for i in rows if i != anchor and len(rows[i][1]) == len(rows[anchor][1])]
        order = sorted(others, key=lambda i: (-score(anchor, i), i))
        for positive in [i for i in order if rows[i][0] == rows[anchor][0]][:5]:
            most = score(anchor, positive)
            near = [i for i in order if rows[i][0] != rows[anchor][0] and percent * most <= 100 * score(anchor, i) <= 100 * most][:5]
            found |= {(anchor, positive, rank, i, most, score(anchor, i)) for rank, i in enumerate(near, 1)}
    return found


def clustered(rng: random.Random, count: int) -> dict:
    """Vectors in tight groups, so that windows leave most pairs out, with equal ones among them."""
    centres = [[rng.gauss(0, 60) for _ in range(8)] for _ in range(12)]
    rows = {i: (rng.randrange(4), [round(x + rng.gauss(0, 4)) for x in rng.choice(centres)]) for i in range(count)}
    return rows | {i: (i % 3, rows[7][1]) for i in range(count, count + 12)}


def test_mined_negatives_are_exact(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 50)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    rows = clustered(random.Random(3), 600)
    rows |= {2000: (1, [0] * 8), 2001: (2, [0] * 8), 2002: (1, [3, 4]), 2003: (1, [3, 5]), 2004: (0, [3, 4]), 2005: (2, []), 2006: (2, [])}
    anchors = [*range(0, 600, 9), 604, 2000, 2002, 2005]
    table = spark.createDataFrame([(i, *row, "x") for i, row in rows.items()], SCHEMA).repartition(7)
    got = [tuple(r) for r in mine_negatives(table, table.where(table.id.isin(anchors))).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, anchors)


def test_repeated_rows_count_once_and_rows_with_nulls_not_at_all(spark):
    rows = clustered(random.Random(5), 60)
    odd = [(None, 1, rows[0][1], ""), (900, None, rows[0][1], ""), (901, 1, None, ""), (902, 1, [None, *rows[0][1][1:]], "")]
    table = spark.createDataFrame([(i, *row, None) for i, row in rows.items()] * 3 + odd, SCHEMA)
    got = [tuple(r) for r in mine_negatives(table, table.where("id % 10 = 0 or id is null or id >= 900")).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, [i for i in rows if i % 10 == 0])


def test_empty_tables(spark):
    empty, one = (spark.createDataFrame(rows, SCHEMA) for rows in ([], [(1, 1, [1, 2], "")]))
    assert [mine_negatives(*pair).count() for pair in ((empty, empty), (one, empty), (empty, one), (one, one))] == [0] * 4


@pytest.mark.parametrize("width", [1, 3, 64])
def test_windows_hold_every_score(width):
    rng = np.random.default_rng(width)
    vectors = np.floor(rng.normal(0, 40, (80, width))).astype(np.int64)
    vectors[10:20] = vectors[0] + rng.integers(-1, 2, (10, width))
    rows = hard_negatives.Rows.__new__(hard_negatives.Rows)
    rows.ids, rows.vectors = np.arange(80), vectors
    rows.norms = np.linalg.norm(vectors, axis=1)
    rows.angles = hard_negatives.angles(vectors.astype(float), hard_negatives.directions(vectors[:30].astype(float)))
    low, high = rows.windows(rows, slice(0, 80))
    assert ((low <= vectors @ vectors.T) & (vectors @ vectors.T <= high)).all()
