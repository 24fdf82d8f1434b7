"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b); a component is its smallest node.

    Alternating large-star and small-star steps: each node's neighbours are
    hung onto the smallest node that it sees, until nothing moves. A step is an
    aggregation and a join, so a node with very many edges is never gathered in
    one place, and the number of steps grows with the logarithm of the graph.
    Edges with a null end or two equal ends are ignored.
    """
    checkpoint_root(edges.sparkSession)
    stars = _checked(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                  F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("least").alias("b"))
        stars = _checked(small.where("a <> b").distinct())
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                          F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())


def _checked(frame: DataFrame) -> DataFrame:
    return frame.checkpoint()
