"""Segmented scans equal a brute-force scan, however a hot key is split."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from wardline.operators.sequence import SEGMENT, next_value, previous_value, segment, segment_busy
from wardline.operators.temporal import as_of_join, scd2


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    for i in range(600):
        key = "hot" if rng.random() < 0.6 else f"k{rng.randint(0, 8)}"
        value = rng.choice([None, "a", "b", "c"])
        rows.append((key, rng.randint(0, 300), i, value))
    return rows


def _brute(rows, forward: bool, ignore_nulls: bool):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, group in by_key.items():
        group.sort(key=lambda r: (r[1], r[2]))
        seq = group if forward else list(reversed(group))
        last, seen = None, False
        for r in seq:
            out[r[2]] = last if seen else None
            if ignore_nulls:
                if r[3] is not None:
                    last, seen = r[3], True
            else:
                last, seen = r[3], True
    return out


@pytest.mark.parametrize("segments", [None, 1, 5, 13])
@pytest.mark.parametrize("forward", [True, False])
@pytest.mark.parametrize("ignore_nulls", [True, False])
def test_scan_matches_brute_force(spark, segments, forward, ignore_nulls):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "k string, t int, id int, v string")
    seg = segment(df, ["k"], ["t", "id"], segments)
    scan = previous_value if forward else next_value
    out = scan(seg, ["k"], ["t", "id"], F.col("v"), "got", ignore_nulls)
    got = {r.id: r.got for r in out.collect()}
    assert got == _brute(rows, forward, ignore_nulls)


def test_scd2_and_as_of_join_do_not_depend_on_segmentation(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "k string, t int, id int, v string").select(
        "k", "v", F.timestamp_seconds(F.col("t") * 60).cast("timestamp_ntz").alias("ts"), "id"
    )
    plain = scd2(df, "k", "v", "ts", ["id"])
    split = scd2(df, "k", "v", "ts", ["id"], segments=7)
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, split.collect()), key=str)
    facts = df.select("id", "k", "ts")
    a = as_of_join(facts, plain, "k", "ts", ["patient_sk"])
    b = as_of_join(facts, plain, "k", "ts", ["patient_sk"], segments=9)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert a.count() == facts.count()


@pytest.mark.parametrize("segments", [None, 1, 13])
@pytest.mark.parametrize("forward", [True, False])
def test_busy_keys_alone_are_cut(spark, segments, forward):
    rows = [*_rows(7), ("hot", None, 600, "a"), (None, 5, 601, "b"), (None, 6, 602, None)]
    df = spark.createDataFrame(rows, "k string, t int, id int, v string")
    seg = segment_busy(df, ["k"], "t", segments)
    scan = previous_value if forward else next_value
    got = {r.id: r.got for r in scan(seg, ["k"], ["t", "id"], F.col("v"), "got").collect()}
    assert got == _brute([(k, -1 if t is None else t, i, v) for k, t, i, v in rows], forward, True)


def test_busy_key_is_spread_and_others_stay_whole(spark):
    df = spark.range(40_000).select(F.when(F.col("id") % 4 == 0, -1).otherwise(F.col("id")).alias("k"), F.col("id").alias("t"))
    parts = segment_busy(df, ["k"], "t", 20).groupBy("k", SEGMENT).count()
    assert parts.where("k = -1").agg(F.max("count")).first()[0] <= 2_500
    assert parts.where(F.col(SEGMENT).isNull()).count() > 25_000


def test_cutting_busy_keys_moves_no_rows(spark):
    df = spark.range(1000).repartition(5).select(
        F.pmod("id", F.lit(3)).alias("k"), F.col("id").alias("t"), F.spark_partition_id().alias("place")
    )
    cut = segment_busy(df, ["k"], "t", 4)
    assert cut.where(F.col("place") != F.spark_partition_id()).count() == 0
    assert cut.select(SEGMENT).distinct().count() > 1
