"""Physical plans stay JVM-side, avoid pair-wise joins and push work into scans."""

from __future__ import annotations

from tests.conftest import data_dir
from wardline.plans import queries as q

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_use_no_python_and_no_pairwise_joins(spark):
    root = data_dir("sf0.001")
    for query in (q.fact_ed_attendances, q.fact_ed_events, q.check_report, q.error_log, q.incremental_merge):
        text = plan_text(query(spark, root))
        for op in FORBIDDEN:
            assert op not in text, (query.__name__, op)


def test_staging_aggregates_partially_before_the_shuffle(spark):
    text = plan_text(q.stg_ed_events(spark, data_dir("sf0.001")))
    assert text.count("SortAggregate") + text.count("HashAggregate") >= 2
    assert "Window" not in text


def test_scans_read_only_needed_columns(spark):
    df = q.load_file_inventory(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<converted_file:string>" in text


def test_partition_filter_reaches_the_scan(spark):
    df = q.scan_parquet_partition(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(year), IsNotNull(month), IsNotNull(day), EqualTo(year," in text
