"""Order-dependent scans (previous and next values) that stay balanced under skew.

A window partitioned by a key puts every row of that key in one task. When one
patient holds a tenth of all events, that task alone would have to sort and
scan a tenth of the data. These scans instead range-partition the rows on
``(keys, order)`` so a hot key is cut into many contiguous segments, compute the
scan inside each segment with an ordinary window, and fill the first rows of
each segment from a small per-segment summary (one row per key and segment).

The segment number must be identical for every consumer of the segmented
rows, so :func:`segment` materializes them with a reliable checkpoint into the
session's shared checkpoint directory; recomputing a lost partition then
re-reads the checkpoint rather than re-sampling new range bounds. Rows are
always cut this way, whatever their number, so plans are the same at every size.

Where the order begins with a time or number, :func:`segment_busy` does with one
shuffle less: it cuts only the keys that hold many rows and leaves the others whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import checkpoint_root

SEGMENT = "_segment"
# The scanned key as one struct column: a struct is never null, and struct
# equality treats null fields as equal, so joins on it are null-safe.
_KEY = "_scan_key"


def _order(order: Sequence[str], forward: bool = True) -> list[Column]:
    return [F.col(c).asc_nulls_first() if forward else F.col(c).desc_nulls_last() for c in order]


def segment(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], segments: int | None = None
) -> DataFrame:
    """Tag rows with the number of the contiguous ``(keys, order)`` range they fall in.

    Each segment holds about ``1/segments`` of the rows however the keys are
    distributed; there are ``spark.sql.shuffle.partitions`` of them by default.
    """
    spark = df.sparkSession
    n = segments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    tagged = df.repartitionByRange(n, *_order(list(keys) + list(order))).withColumn(
        SEGMENT, F.spark_partition_id()
    )
    return tagged.checkpoint(eager=True)


def segment_busy(df: DataFrame, keys: Sequence[str], by: str, segments: int | None = None) -> DataFrame:
    """Tag the rows of busy keys with the stretch of ``by`` they fall in; other keys stay whole.

    ``by``, a time or number, is the first column of the order to scan in. A key with more
    than ``1/segments`` of the rows (by default the number of shuffle partitions) is cut into
    stretches of about that size, and the few keys sharing its hash with it. Rows aren't moved
    for that: the scan that follows shuffles them once. Whole keys have a null segment.
    """
    spark = df.sparkSession
    n = segments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    rows = df.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(16 * n))).checkpoint()
    # No more numbers than there are groups of keys, 16 for each segment.
    counts = dict(tuple(r) for r in rows.groupBy("_group").count().collect())
    total = sum(counts.values())
    crowded = {g: total // c for g, c in counts.items() if c * n > total}
    if not crowded:
        return rows.withColumn(SEGMENT, F.lit(None).cast("int")).drop("_group")
    every = F.create_map(*[F.lit(v) for pair in crowded.items() for v in pair])[F.col("_group")]
    cuts = (
        rows.where(F.col("_group").isin(list(crowded)))
        .groupBy("_group")
        .agg(F.percentile_approx(by, [i / n for i in range(1, n + 1)]).alias("_cuts"))
        .select("_group", F.filter("_cuts", lambda _, i: (i + 1) % every == 0).alias("_cuts"))
        .checkpoint()
    )
    stretch = F.size(F.filter("_cuts", lambda cut: cut < F.col(by)))
    tagged = rows.join(F.broadcast(cuts), "_group", "left")
    return tagged.withColumn(SEGMENT, F.when(F.col("_cuts").isNotNull(), stretch)).drop("_group", "_cuts")


def _join_carry(df: DataFrame, carry: DataFrame) -> DataFrame:
    # Plain equality on the struct-wrapped key is null-safe and matches the
    # window's partitioning, so the large side is not shuffled again.
    cond = (df[_KEY] == carry[f"_c{_KEY}"]) & (df[SEGMENT] == carry[f"_c{SEGMENT}"])
    return df.join(carry, cond, "left").drop(f"_c{_KEY}", f"_c{SEGMENT}")


def previous_value(
    segmented: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    ignore_nulls: bool = True,
) -> DataFrame:
    """Add ``name``: ``value`` of the nearest earlier row of the same key.

    With ``ignore_nulls`` the nearest earlier row whose value is not null is
    used; without it the immediately preceding row is used, null or not. The
    first row of a key gets null. ``segmented`` must come from :func:`segment`
    with the same ``keys`` and ``order``, or from :func:`segment_busy`.
    """
    return _scan(segmented, keys, order, value, name, ignore_nulls, forward=True)


def next_value(
    segmented: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    ignore_nulls: bool = True,
) -> DataFrame:
    """Add ``name``: ``value`` of the nearest later row of the same key (see previous_value)."""
    return _scan(segmented, keys, order, value, name, ignore_nulls, forward=False)


def _scan(
    segmented: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    ignore_nulls: bool,
    forward: bool,
) -> DataFrame:
    keys = list(keys)
    # Wrap the value so "no row" (null struct) differs from "a row whose value is null".
    boxed = F.struct(value.alias("v"))
    if ignore_nulls:
        boxed = F.when(value.isNotNull(), boxed)
    # A later row is an earlier one in reversed order. Frames that begin at the
    # first row grow by one row at a time, so both directions take linear time.
    df = segmented.withColumn("_box", boxed).withColumn(_KEY, F.struct(*keys))
    earlier = (Window.unboundedPreceding, -1)
    within = Window.partitionBy(_KEY, SEGMENT).orderBy(*_order(order, forward)).rowsBetween(*earlier)
    df = df.withColumn("_near", F.last("_box", ignorenulls=True).over(within))

    # One row per (key, segment): the last boxed value inside it, or the first for later rows.
    # Keys that lie whole in one segment take nothing from others.
    outermost = F.max_by if forward else F.min_by
    edge = outermost("_box", F.when(F.col("_box").isNotNull(), F.struct(*order)))
    summary = (
        segmented.where(F.col(SEGMENT).isNotNull())
        .withColumn("_box", boxed)
        .withColumn(_KEY, F.struct(*keys))
        .groupBy(_KEY, SEGMENT)
        .agg(edge.alias("_edge"))
    )
    across = Window.partitionBy(_KEY).orderBy(*_order([SEGMENT], forward)).rowsBetween(*earlier)
    carry_in = F.last("_edge", ignorenulls=True).over(across)
    carry = summary.select(
        F.col(_KEY).alias(f"_c{_KEY}"),
        F.col(SEGMENT).alias(f"_c{SEGMENT}"),
        carry_in.alias("_carry"),
    )
    out = _join_carry(df, carry)
    return out.withColumn(name, F.coalesce("_near", "_carry").getField("v")).drop(
        "_box", "_near", "_carry", _KEY
    )


# How a running total aggregates values, and how it joins two partial results.
SUM = (F.sum, lambda a, b: a + b)
XOR = (F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def running_totals(
    segmented: DataFrame, keys: Sequence[str], order: Sequence[str], totals: Mapping[str, tuple[tuple, Column]]
) -> DataFrame:
    """Add, for each name in ``totals``, the total of a value over the same key's rows up to this one.

    Each entry is ``(SUM, value)`` or ``(XOR, value)``, its values never null.
    ``segmented`` must come from :func:`segment` with the same ``keys``, and
    ``order`` must agree with the order it was given.
    """
    df = segmented.withColumn(_KEY, F.struct(*keys))
    within = Window.partitionBy(_KEY, SEGMENT).orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, 0)
    across = Window.partitionBy(_KEY).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(_KEY, SEGMENT).agg(*[how[0](value).alias(name) for name, (how, value) in totals.items()])
    carry = sums.select(
        F.col(_KEY).alias(f"_c{_KEY}"),
        F.col(SEGMENT).alias(f"_c{SEGMENT}"),
        *[how[0](name).over(across).alias(f"_before_{name}") for name, (how, _) in totals.items()],
    )
    df = df.withColumns({name: how[0](value).over(within) for name, (how, value) in totals.items()})
    joined = _join_carry(df, carry)
    return joined.withColumns(
        {name: how[1](F.col(name), F.coalesce(f"_before_{name}", F.lit(0))) for name, (how, _) in totals.items()}
    ).drop(_KEY, *[f"_before_{name}" for name in totals])
