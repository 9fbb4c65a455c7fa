"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.sources.sinks import ensure_checkpoint_dir


def _point_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    Either its larger neighbours move, or the node itself and its smaller ones.
    """
    if larger_only:
        near = edges.union(edges.select("b", "a"))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    moved = near.join(smallest, "a")
    if larger_only:
        links = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        links = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(smallest.select("a", F.col("root").alias("b")))
    return links.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): ``root`` is the smallest node that it can reach.

    Large-star and small-star steps alternate until every node is linked to its root alone. Their
    number grows with the logarithm of the graph's size. Loops and repeated edges are harmless, and
    nodes that have only loops are left out. Each round is checkpointed, so a lost executor costs
    one round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, seen = edges.distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.toDF("node", "root")
        seen = state
        edges = _point_to_smallest(_point_to_smallest(edges, larger_only=True), larger_only=False).checkpoint()
