"""Connected components of large graphs, by alternating large-star and small-star steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node ``a`` has one edge only, to a node ``b`` that has none of its own."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("n_up"), F.lit(0).alias("n_down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("n_up"), F.lit(1).alias("n_down")))
    nodes = ends.groupBy("node").agg(F.sum("n_up").alias("n_up"), F.sum("n_down").alias("n_down"))
    return not nodes.where("n_up > 1 or (n_up > 0 and n_down > 0)").agg(F.count("*")).first()[0]


def connected_components(edges: DataFrame, keep: Callable[[DataFrame, str], DataFrame], name: str = "components") -> DataFrame:
    """``node, component`` for every node that an edge ``a, b`` joins to another one.

    ``component`` is the smallest node that can be reached. Each round first links the
    larger neighbours of every node to the smallest neighbour, then the smaller ones, until
    each component is one star; rounds grow with the logarithm of the graph. ``keep`` stores each
    round. Edges with a null end, loops and repeated edges change nothing.
    """
    stars = edges.where("a is not null and b is not null and a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    step = 0
    while True:
        stars = keep(stars, f"{name}-{step}")
        if _are_stars(stars):
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        step += 1
        near = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        stars = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))).distinct()
