"""Latest-row selection and long-to-wide milestone roll-ups.

Both are expressed as a single grouped ``max`` over a struct whose fields are
the ordering columns followed by the payload. Spark compares structs field by
field with nulls lowest, so the maximum is "greatest first key, then the next,
nulls losing". Unlike a ranking window this aggregates partially on the map
side: a key delivered a billion times leaves each map task as one row, so a
hot key never lands whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per ``keys``: the greatest by ``order``, then by the other columns.

    ``order`` columns are compared descending with nulls last. Remaining ties go
    to the greater values of the other output columns, taken in output order,
    so the winner never depends on row order or file split, and rows equal in
    every column collapse to one.
    """
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in list(order) + rest])
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(
        *[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in columns]
    )


def latest_of_types(
    df: DataFrame,
    key: str,
    type_col: str,
    targets: Mapping[str, str | Sequence[str]],
    order: Sequence[str],
    value: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per ``key`` with, per target, ``value`` of its latest row by ``order``.

    ``targets`` maps an output prefix to the event type (or types) it reads.
    The result has ``<prefix>`` holding the winning ``value`` and, for every
    column in ``carry``, ``<prefix>_<column>`` from the same winning row. Keys
    without a matching row get nulls; all keys of ``df`` appear.
    """
    aggs = []
    for name, types in targets.items():
        wanted = [types] if isinstance(types, str) else list(types)
        match = F.col(type_col).isin(wanted) if len(wanted) > 1 else F.col(type_col) == wanted[0]
        ranked = F.struct(*[F.col(c) for c in order], F.col(value).alias("_value"),
                          *[F.col(c).alias(f"_carry_{c}") for c in carry])
        aggs.append(F.max(F.when(match, ranked)).alias(f"_{name}"))
    rolled = df.groupBy(key).agg(*aggs)
    out: list[Column] = [F.col(key)]
    for name in targets:
        out.append(F.col(f"_{name}._value").alias(name))
        out.extend(F.col(f"_{name}._carry_{c}").alias(f"{name}_{c}") for c in carry)
    return rolled.select(*out)
