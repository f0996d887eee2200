"""A trie of conversations: what they share from their first turn on.

Training on a shared beginning once instead of once for each conversation saves
its tokens. The trie tells where conversations part and how much each part saves.

A node is found by a fingerprint of all turns up to it, 128 bits that are combined
turn by turn, so that a conversation of any length is dealt out over many tasks.
Totals over all that follows a node come from parallel tree contraction.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.tree_contraction import subtree_totals
from wardline.operators.sequence import SUM, XOR, running_totals, segment

# How many words a text has, taken as its tokens.
WORD = r"[^\x20\x09-\x0D]+"
_PLACE = ["depth", "print1", "print2"]


class Trie(NamedTuple):
    """``nodes``, and ``ends`` with the ``node`` at which each conversation ``conv`` ends."""

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id") -> Trie:
    """The trie of all conversations in ``turns``, with ``turn``, ``role`` and ``text``.

    Columns of ``nodes``: ``node``, its number; ``parent``, null for the root;
    ``depth``, its turns; ``conv`` and ``parent_conv``, the smallest conversations
    through it and its parent; ``n_convs`` through it; ``n_children``;
    ``n_leaves``, the different ways that conversations go on to their last end;
    and ``saved_tokens``, the words that the node and all below it needn't repeat.

    Turns are taken by ``turn``, nulls first; those with the same number follow
    each other in an order that depends on their content alone. Null roles and texts
    are empty. Repeated rows are turns of their own. ``conversations`` may name
    more conversations, which have no turns and end at the root. A null
    conversation is one like others. Without conversations there are no nodes.
    """
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    rows = turns.select(
        F.col(conv_col).alias("conv"), "turn", F.xxhash64(F.lit(1), *said).alias("hash1"), F.xxhash64(F.lit(2), *said).alias("hash2"),
        F.regexp_count(said[1], F.lit(WORD)).cast("bigint").alias("words"),
    )
    dealt = segment(rows, ["conv"], ["turn", "hash1", "hash2"])
    placed = running_totals(dealt, ["conv"], ["turn", "hash1", "hash2"], {"depth": (SUM, F.lit(1))})
    # With its place in it, the same turn counts differently everywhere.
    placed = placed.withColumns({"hash1": F.xxhash64("hash1", "depth"), "hash2": F.xxhash64("hash2", "depth")})
    steps = running_totals(placed, ["conv"], ["depth"], {"print1": (XOR, F.col("hash1")), "print2": (XOR, F.col("hash2"))}).checkpoint()

    everyone = rows.select("conv")
    if conversations is not None:
        everyone = everyone.union(conversations.select(conv_col))
    everyone = everyone.distinct()
    zero = F.lit(0).cast("bigint")
    root = everyone.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[zero.alias(c) for c in _PLACE], "conv", "n_convs", zero.alias("words"), *[F.lit(None).cast("bigint").alias(c) for c in ("up1", "up2")]
    )
    groups = steps.groupBy(*_PLACE).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.max(F.col("print1").bitwiseXOR(F.col("hash1"))).alias("up1"), F.max(F.col("print2").bitwiseXOR(F.col("hash2"))).alias("up2"),
    )
    # Numbers follow the order of the stored rows, so they stay the same from here on.
    nodes = groups.union(root).checkpoint().withColumn("node", F.monotonically_increasing_id())
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("print1").alias("up1"), F.col("print2").alias("up2"),
        F.col("node").alias("parent"), F.col("conv").alias("parent_conv"),
    )
    tree = nodes.join(parents, ["depth", "up1", "up2"], "left").withColumn("own", (F.col("n_convs") - 1) * F.col("words")).checkpoint()
    children = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = tree.join(children, "node", "left").fillna(0, ["n_children"]).checkpoint()
    totals = subtree_totals(
        tree.select("node", "parent", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), F.col("own").alias("saved_tokens")),
        ["n_leaves", "saved_tokens"],
    )
    found = tree.join(totals, "node").select(
        "node", "parent", "depth", "conv", "parent_conv", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )
    last = steps.groupBy(F.struct("conv").alias("c")).agg(F.max(F.struct(*_PLACE)).alias("end"))
    last = everyone.select(F.struct("conv").alias("c")).join(last, "c", "left").select(
        "c.conv", *[F.coalesce(f"end.{c}", zero).alias(c) for c in _PLACE]
    )
    return Trie(found, last.join(nodes.select(*_PLACE, "node"), _PLACE).select("conv", "node"))
