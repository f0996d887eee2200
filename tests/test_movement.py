"""How much data builds, merges and streams move and store."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from wardline.operators.changes import apply_changes, row_changes
from wardline.plans.jobs import lookup_keys
from wardline.session import new_work_dir
from wardline.sources.folders import folder_size
from wardline.sources.versions import Draft
from wardline.streaming.refresh import current_rows


def _plan(df) -> str:
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.fixture
def no_guesses(spark):
    """Spark doesn't broadcast by its own estimate, as with tables too large for that."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_digests_are_stored_in_less_than_their_length(spark):
    root = new_work_dir(spark, "test")
    draft = Draft(spark, root)
    draft.write("t", spark.range(100_000).select(F.md5(F.col("id").cast("string")).alias("id")), ["id"])
    assert folder_size(spark, f"{root}/t")[1] < 0.75 * 32 * 100_000


def test_changed_rows_are_dealt_and_compared_in_one_shuffle(spark):
    old = spark.range(100).select("id", F.lit("a").alias("v"))
    gone, new = old.where("id < 10"), old.where("id < 5").withColumn("v", F.lit("b"))
    merged = apply_changes(old, row_changes(gone, new).checkpoint(), ["id"], 4).repartition(4, "id")
    assert len(re.findall("Exchange hashpartitioning", _plan(merged))) == 1
    assert merged.groupBy("v").count().orderBy("v").collect() == [("a", 90), ("b", 5)]


def test_few_keys_are_looked_up_without_shuffling_the_log(spark, no_guesses):
    root = new_work_dir(spark, "test")
    log = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v"), F.lit("base").alias("run"))
    log.write.partitionBy("run").parquet(root)
    few = lookup_keys(log.select("k").where("v < 3"))
    found = current_rows(spark, root, ["k"], log.drop("run").schema, only=few)
    assert "BroadcastHashJoin" in _plan(found) and "SortMergeJoin" not in _plan(found)
    assert found.count() == 3
    assert "SortMergeJoin" in _plan(log.join(lookup_keys(log.select("k"), few=10), "k", "left_semi"))
