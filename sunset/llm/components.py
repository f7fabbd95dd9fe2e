"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sunset.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """The component of every node: ``node`` and ``component``, its smallest node.

    ``links`` has two columns of one orderable type, ``a`` and ``b``, in any order,
    with repeats allowed.  Each round points every node's neighbours at the
    smallest node it knows, first for the larger neighbours, then for the smaller
    ones, so paths shrink by half or better (the large-star and small-star steps).
    The rounds end when every node points at its root.  A node with very many
    links is reduced by partial aggregation, and the join back to it can be split.
    """
    edges = stage(_turned(links.where("a <> b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        # large star: a node's larger neighbours get the smallest node around it
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        large = both.join(least, "high").where("low > high").select(F.col("low").alias("a"), F.col("root").alias("b"))
        large = _turned(large.where("a <> b")).distinct()
        # small star: a node and its smaller neighbours get the smallest of them
        least = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(least, "high").select(F.explode(F.array("high", "low")).alias("a"), F.col("root").alias("b"))
        after = stage(_turned(small.where("a <> b")).distinct(), "links")
        if _state(after) == _state(edges):
            return after.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                after.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        edges = after


def _turned(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))


def _state(edges: DataFrame) -> tuple:
    """A digest that is equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.xxhash64("low", "high").bitwiseAND(0xFFFFFFFF))).first())
