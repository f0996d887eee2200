"""What changed between two states of a table, and how to follow it.

Rows are compared as a whole and counted: a change is a row with the number of its
``copies`` that came (above zero) or went (below). Nulls equal each other, repeated
rows are kept apart from single ones, and nothing is joined, so a busy key costs no
more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"


def _summed(counted: DataFrame) -> DataFrame:
    columns = [c for c in counted.columns if c != COPIES]
    return counted.groupBy(*columns).agg(F.sum(COPIES).alias(COPIES)).where(F.col(COPIES) != 0)


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of which ``after`` has more or fewer copies than ``before``."""
    went = before.withColumn(COPIES, F.lit(-1).cast("bigint"))
    return _summed(went.unionByName(after.withColumn(COPIES, F.lit(1).cast("bigint"))))


def apply_changes(rows: DataFrame, changes: DataFrame, keys: Sequence[str] = (), parts: int = 1) -> DataFrame:
    """``rows`` after ``changes``, which must come from :func:`row_changes` on the same columns.

    With ``keys`` the result is dealt into ``parts`` partitions by them. Equal rows have equal
    keys, so rows are compared where they then lie, and one shuffle does for both.
    """
    both = rows.withColumn(COPIES, F.lit(1).cast("bigint")).unionByName(changes)
    left = _summed(both.repartition(parts, *keys) if keys else both).where(F.col(COPIES) > 0)
    return left.withColumn(COPIES, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(COPIES)))).drop(COPIES)


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each key whose row differs: ``change`` and the columns of ``after``.

    ``change`` is 'insert', 'update' or 'delete'; a deleted key has its old row.
    Keys must be unique in each state; null keys equal each other.
    """
    rest = [c for c in after.columns if c not in keys]
    sides = F.max(F.when(F.col(COPIES) > 0, F.struct(*rest))), F.max(F.when(F.col(COPIES) < 0, F.struct(*rest)))
    changed = row_changes(before, after).groupBy(*keys).agg(sides[0].alias("_new"), sides[1].alias("_old"))
    change = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    latest = F.coalesce("_new", "_old")
    return changed.select(change.alias("change"), *[F.col(c) if c in keys else latest[c].alias(c) for c in after.columns])
