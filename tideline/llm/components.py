"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.work import WorkTables


def connected_components(edges: DataFrame, work: WorkTables) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) that isn't its own component's smallest node.

    Alternates large-star and small-star steps: every node hands its neighbours on to the smallest of them,
    until each component is a star around its smallest node. A node's neighbours are never gathered; only
    their minimum is.
    """
    smallest = lambda df: df.groupBy("a").agg(F.min("b").alias("least"))
    edges = work.save(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        centres = edges.select(F.col("b").alias("a")).distinct()
        if edges.join(centres, "a", "left_semi").isEmpty() and edges.groupBy("a").count().where("count > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = work.save(both.where("b > a").join(smallest(both), "a")
                          .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = smallest(large)
        edges = work.save(large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                          .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
