"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Name every linked node after the smallest node it can reach.

    Takes links as two long columns `a`, `b` in any order and number; returns
    (node, root), one row per node that is linked to another and isn't itself
    the smallest.  Alternating large-star and small-star steps pull each node
    to the smallest neighbour until nothing moves; each round is written to the
    checkpoint folder, so a lost executor costs one round at most.
    """
    edges = (
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ).checkpoint()
    seen = None
    while (now := _signature(edges)) != seen:
        seen = now
        ends = edges.union(edges.select("b", "a")).toDF("node", "other")
        least = ends.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = ends.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.union(lowest).distinct().checkpoint()
    return edges.toDF("node", "root")


def _signature(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges, and for others only by a rare accident."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first())
