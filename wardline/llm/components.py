"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import free_disk


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest member, for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest one, then its smaller neighbours and itself to
    it. Each step keeps components whole, never adds links and makes paths
    shorter, so a few rounds are enough. Results of each step are written out,
    which keeps plans short and lets joins deal out busy nodes. Nodes are
    integers; links to oneself make a component of one.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        large = _star(edges.union(edges.select("b", "a")), F.col("v") > F.col("u"))
        edges = _star(large, None)
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
        del large
        free_disk(links.sparkSession)
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    ).groupBy("node").agg(F.min("component").alias("component"))


def _star(pairs: DataFrame, kept) -> DataFrame:
    """Link the neighbours v of every node u to the smallest of them and u."""
    pairs = pairs.toDF("u", "v")
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
    linked = pairs if kept is None else pairs.where(kept)
    linked = linked.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if kept is None:
        linked = linked.union(smallest.select("u", "m"))
    return linked.where("a >= b").distinct().checkpoint()
