"""The generic check operators on small frames made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardline.operators.quality import (
    duplicate_keys,
    empty_relations,
    finish_report,
    null_counts,
    report_rows,
    violations,
)


def test_null_counts_treat_text_none_as_a_value(spark):
    df = spark.createDataFrame([("a", None), (None, "None"), ("nan", "x")], "k string, v string")
    rows = {(r.column_name, r.severity, r.null_count) for r in null_counts(df, "t", ["k", "v"], {"v": "warn"}).collect()}
    assert rows == {("k", "error", 1), ("v", "warn", 1)}


def test_duplicate_keys_ignore_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert [(r.key_value, r.occurrences) for r in duplicate_keys(df, "t", "k").collect()] == [("a", 2)]


def test_empty_relations_and_report_status(spark):
    full = spark.createDataFrame([(1,)], "x int")
    empty = full.where("x > 1")
    assert [r.relation for r in empty_relations({"full": full, "empty": empty}).collect()] == ["empty"]
    report = finish_report([
        report_rows("c1", "full", None, "error", violations(full, F.col("x") > 5)),
        report_rows("c2", "full", "x", "warn", violations(full, F.col("x") == 1)),
        report_rows("c3", "full", "x", "error", violations(full, F.lit(None).cast("boolean"))),
    ])
    assert {(r.check_name, r.failures, r.status) for r in report.collect()} == {
        ("c1", 0, "pass"), ("c2", 1, "warn"), ("c3", 0, "pass")}
