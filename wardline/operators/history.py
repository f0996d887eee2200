"""What a table of latest rows looked like after every load, without rebuilding it for each.

Time is a whole number here: the number of a load, from 1, or of a day. Rows only
ever arrive, so the winner of a key changes only when a better row does, and what is
known of a key is at most one row for each load, however many rows it has.

A winner may later count for another group, as when a correction moves an event. Its
old group then has to fall back to what it would have without it. Such stays with an
end are kept as blocks of 1, 2, 4, ... loads, a few for each stay, and the state of a
group at a load is the best of the blocks that hold this load: an equi-join instead of
a comparison of every stay with every load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.latest import latest_per_key

SINCE, UNTIL = "_since", "_until"


def winners_over_time(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """Every row that was the latest of its key for some time, with its ``_since`` and ``_until``.

    ``rows`` have ``columns`` and the time ``_since`` at which they arrived; winners
    are those of :func:`~wardline.operators.latest.latest_per_key`. ``_until`` is when
    a later winner of the key has other values in ``groups``, null if none has: until
    then the row counts for its group, beside the better ones that replace it there.
    """
    best = latest_per_key(rows, [*keys, SINCE], order, [*columns, SINCE])
    ranked = F.struct(*order, *[c for c in columns if c not in keys and c not in order])
    by_time = Window.partitionBy(*keys).orderBy(SINCE)
    later = Window.partitionBy(*keys).orderBy(F.desc(SINCE)).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.max(ranked).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    won = best.withColumn("_before", earlier).where(F.col("_before").isNull() | (ranked > F.col("_before")))
    group = F.struct(*groups)
    moved = won.withColumn("_moved", ~group.eqNullSafe(F.lag(group).over(by_time)))
    return moved.withColumn(UNTIL, F.min(F.when(F.col("_moved"), F.col(SINCE))).over(later)).drop("_before", "_moved")


def _halved(time: Column, times: Column) -> Column:
    return F.call_function("shiftright", time, times)


def _levels(time: Column) -> Column:
    return F.sequence(F.lit(0), F.length(F.bin(time)) - 1)


def _block(level: Column, number: Column) -> Column:
    return F.struct(level.alias("level"), number.alias("number"))


def blocks_between(since: Column, until: Column) -> Column:
    """The fewest blocks that together hold the times from ``since`` to before ``until``.

    Block ``number`` of a ``level`` holds the 2^level times from number * 2^level on. Times are above 0.
    """

    def at(level: Column) -> Column:
        first, end = -_halved(-since, level), _halved(until, level)
        return F.array(
            F.when((first < end) & (first % 2 == 1), _block(level, first)),
            F.when((first < end) & (end % 2 == 1), _block(level, end - 1)),
        )

    return F.array_compact(F.flatten(F.transform(_levels(until), at)))


def blocks_with(time: Column) -> Column:
    """All blocks that hold ``time``, one of each level."""
    return F.transform(_levels(time), lambda level: _block(level, _halved(time, level)))


def states_over_time(stays: DataFrame, key: str, best: Mapping[str, Column]) -> DataFrame:
    """The state of each ``key`` at every time at which it may have changed.

    ``stays`` have ``_since`` and ``_until`` (see :func:`winners_over_time`). Each column
    in ``best`` is the greatest value among the key's stays at that ``time``, and
    ``present`` tells whether there are any. Null keys are one key.
    """
    names = ["present", *best]
    stays = stays.select(F.struct(key).alias("_key"), SINCE, UNTIL, F.lit(True).alias("present"), *[v.alias(k) for k, v in best.items()])
    greatest = [F.max(c).alias(c) for c in names]

    # Stays without an end: the best so far. Ends of the others are times to look at, too.
    ended = F.col(UNTIL).isNotNull()
    times = F.when(ended, F.array(SINCE, UNTIL)).otherwise(F.array(SINCE))
    points = stays.select("_key", F.explode(times).alias("time"), *[F.when(~ended, F.col(c)).alias(c) for c in names])
    so_far = Window.partitionBy("_key").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    lasting = points.groupBy("_key", "time").agg(*greatest).select("_key", "time", *[F.max(c).over(so_far).alias(c) for c in names])

    passing = stays.where(ended)
    blocks = passing.withColumn("_block", F.explode(blocks_between(F.col(SINCE), F.col(UNTIL))))
    blocks = blocks.groupBy("_key", "_block").agg(*greatest)
    asked = lasting.join(passing.select("_key").distinct(), "_key", "left_semi")
    asked = asked.select("_key", "time", F.explode(blocks_with(F.col("time"))).alias("_block"))
    passed = asked.join(blocks, ["_key", "_block"]).drop("_block")

    states = lasting.unionByName(passed).groupBy("_key", "time").agg(*greatest)
    return states.select(F.col(f"_key.{key}").alias(key), "time", F.coalesce("present", F.lit(False)).alias("present"), *best)


def versions(states: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Unbroken series of equal ``values``: the key, ``valid_from``, ``valid_to`` and the values.

    ``states`` have ``time`` and ``present`` (see :func:`states_over_time`). Nulls equal each
    other; while a key isn't present it has no version. ``valid_to`` is null for the current one.
    """
    by_time = Window.partitionBy(key).orderBy("time")
    state = F.struct("present", *values)
    changed = states.withColumn("_same", state.eqNullSafe(F.lag(state).over(by_time))).where(~F.col("_same"))
    ended = changed.withColumn("valid_to", F.lead("time").over(by_time))
    return ended.where("present").select(key, F.col("time").alias("valid_from"), "valid_to", *values)
