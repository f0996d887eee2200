"""Data-quality checks that return their violations instead of raising.

Each check is a DataFrame: empty when the check passes. Counting checks use
one aggregate pass per relation (``count_if`` per column) rather than one scan
per column, and key checks aggregate partially before shuffling, so a hot key
costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("relation", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def null_counts(
    df: DataFrame, relation: str, columns: Sequence[str], severities: Mapping[str, str] | None = None
) -> DataFrame:
    """One row per column: ``relation, column_name, severity, null_count`` from a single scan."""
    severities = severities or {}
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = [
        F.struct(
            F.lit(relation).alias("relation"),
            F.lit(c).alias("column_name"),
            F.lit(severities.get(c, "error")).alias("severity"),
            F.col(c).cast("bigint").alias("null_count"),
        )
        for c in columns
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def duplicate_keys(df: DataFrame, relation: str, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(relation).alias("relation"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("key_value"),
            "occurrences",
        )
    )


def row_count(df: DataFrame, relation: str) -> DataFrame:
    """One row: ``relation, row_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(relation).alias("relation"), "row_count"
    )


def empty_relations(relations: Mapping[str, DataFrame]) -> DataFrame:
    """One row per relation that has no rows, with ``row_count`` 0."""
    counts = [row_count(df, name) for name, df in relations.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.where(F.col("row_count") == 0)


def violations(df: DataFrame, condition: Column) -> DataFrame:
    """Rows for which ``condition`` is true; a null condition passes."""
    return df.where(F.coalesce(condition, F.lit(False)))


def status(failures: Column, severity: Column) -> Column:
    """'pass' when there are no failures, else 'warn' or 'fail' by severity."""
    return F.when(failures == 0, "pass").when(severity == "warn", "warn").otherwise("fail")


def report_rows(
    check_name: str, relation: str, column_name: str | None, severity: str, failures: DataFrame
) -> DataFrame:
    """A one-row report entry whose ``failures`` is the row count of ``failures``."""
    n = failures.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
    return n.select(
        F.lit(check_name).alias("check_name"),
        F.lit(relation).alias("relation"),
        F.lit(column_name).cast("string").alias("column_name"),
        F.lit(severity).alias("severity"),
        "failures",
    )


def finish_report(entries: Sequence[DataFrame]) -> DataFrame:
    """Union report entries and add ``status``."""
    out = entries[0]
    for e in entries[1:]:
        out = out.unionByName(e)
    return out.withColumn("status", status(F.col("failures"), F.col("severity"))).select(
        *REPORT_SCHEMA.fieldNames()
    )


def raise_on_failures(report: DataFrame) -> None:
    """Raise if any check with error severity failed (strict mode).

    ``report`` has one row per check, so collecting its failures is bounded.
    """
    failed = report.where(F.col("status") == "fail").select("check_name", "relation", "column_name")
    rows = failed.collect()
    if rows:
        names = ", ".join(f"{r.check_name}({r.relation}.{r.column_name})" for r in rows)
        raise ValueError(f"data checks failed: {names}")


def empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REPORT_SCHEMA)
