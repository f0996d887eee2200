"""Subtree totals of trees of any shape in few rounds of joins, by parallel tree contraction.

Working up level by level would take as many rounds as the tree is deep. Here
each round first compresses chains of nodes that have one child left, by letting
every node skip to where its next one points, which halves the way each time. Then
it rakes off the leaves, and adds their totals to their parents. Nodes that were
skipped get their totals once the end of their chain has its own. Every round at
least halves the leaves, so the rounds grow with the logarithm of the tree's size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def subtree_totals(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """``node`` and, under their names, the totals of ``values`` over the node and all below it.

    ``tree`` has ``node``, a distinct integer, ``parent``, which is null for a
    root, and the values, which are integers. An empty tree gives no rows. Other
    columns are ignored. Every node's parent must be a node, and cycles never end.
    """
    nodes = tree.select("node", "parent", *values)
    # The children left to do, and their numbers combined by exclusive or: of a
    # single child that is its number, whatever other children there were.
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("left"), F.bit_xor("node").alias("next")
    )
    open_ = nodes.join(children, "node", "left").fillna(0, ["left", "next"]).checkpoint()
    finished = []
    while not open_.isEmpty():
        raked = _rake(_compress(open_, values), values)
        finished.append(raked.where("done").select("node", *values))
        open_ = _without(raked, values)
    return reduce(DataFrame.union, finished) if finished else nodes.select("node", *values)


def _compress(open_: DataFrame, values: Sequence[str]) -> DataFrame:
    """Let every node with one child left point to the end of its chain and hold the total up to there."""
    resting, moving = [open_.where("left <> 1")], open_.where("left = 1")
    settled: list[DataFrame] = []
    while True:
        links = reduce(DataFrame.union, [moving, *settled]).select(
            F.col("node").alias("next"), F.col("next").alias("_next"), *[F.col(v).alias(f"_{v}") for v in values]
        )
        jumped = moving.join(links, "next", "left").select(
            "node", "parent", *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values], "left",
            F.coalesce("_next", "next").alias("next"), F.col("_next").isNotNull().alias("_moved"),
        ).checkpoint()
        settled.append(jumped.where("not _moved").drop("_moved"))
        moving = jumped.where("_moved").drop("_moved")
        if moving.isEmpty():
            return reduce(DataFrame.union, [*resting, *settled])


def _rake(open_: DataFrame, values: Sequence[str]) -> DataFrame:
    """Mark as ``done``, with their totals, the leaves and the chains that end in one."""
    leaves = open_.where("left = 0").select(F.col("node").alias("next"), F.lit(True).alias("_end"), *[F.col(v).alias(f"_{v}") for v in values])
    chains = open_.where("left = 1").join(leaves, "next", "left").select(
        "node", "parent", *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values], "left", "next",
        F.col("_end").isNotNull().alias("done"),
    )
    return chains.union(open_.where("left <> 1").withColumn("done", F.col("left") == 0)).checkpoint()


def _without(raked: DataFrame, values: Sequence[str]) -> DataFrame:
    """The nodes still to do, with what was raked off below them added to their own values."""
    below = raked.where("done and parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("_left"), F.bit_xor("node").alias("_next"), *[F.sum(v).alias(f"_{v}") for v in values]
    )
    zero = F.lit(0)
    return raked.where("not done").join(below, "node", "left").select(
        "node", "parent", *[(F.col(v) + F.coalesce(f"_{v}", zero)).alias(v) for v in values],
        (F.col("left") - F.coalesce("_left", zero)).alias("left"),
        F.col("next").bitwiseXOR(F.coalesce("_next", zero)).alias("next"),
    ).checkpoint()
