"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.session import materialise_counted


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (node, component) per node that has an edge; component is the smallest node reachable.

    ``edges`` has two comparable columns, a and b.  Large-star and small-star
    steps alternate until nothing changes, which takes about log(nodes) rounds.
    Every round is stored, so the plan stays short and lost executors cost one
    round at most.  A node's neighbours are only ever reduced to their
    minimum, never gathered.
    """
    edges = edges.select("a", "b").where(F.col("a") != F.col("b"))
    edges, _ = materialise_counted(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # Each larger neighbour of a node is tied to the least node around it.
        large = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        # Then each smaller neighbour, and the node itself.
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges, _ = materialise_counted(small.where("a != b").distinct(), "star_edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
