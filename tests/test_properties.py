"""The marts do not depend on row order, partitioning or extra copies of raw rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir, normalize
from wardline.plans import jobs
from wardline.sources.tables import read_table

TABLES = ["stg_ed_events", "dim_patient", "fact_ed_events", "fact_ed_attendances"]


def test_marts_ignore_order_split_and_copies(spark):
    raw = read_table(spark, data_dir("sf0.001"), "ed_raw")
    base = jobs.ed_marts(raw)
    copies = raw.where(F.xxhash64("event_id") % 3 == 0)
    shuffled = raw.unionByName(copies).repartition(7).sortWithinPartitions(F.rand(seed=5))
    other = jobs.ed_marts(shuffled)
    for t in TABLES:
        assert normalize(other[t].collect()) == normalize(base[t].collect()), t


def test_number_of_segments_changes_nothing(spark):
    raw = read_table(spark, data_dir("sf0.001"), "ed_raw")
    base = jobs.ed_marts(raw)
    width = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "61")
    try:
        split = jobs.ed_marts(raw)
        for t in TABLES:
            assert normalize(split[t].collect()) == normalize(base[t].collect()), t
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
