"""Connected components of an edge table, by alternating star contractions.

Each round first links every node's larger neighbours to its least neighbour,
then does the same for its smaller ones.  Paths shorten by about half per
round, so a chain of hundreds of links settles in a few rounds.  A node's
least neighbour comes from an aggregation that combines before the shuffle,
and every round is checkpointed, so a hub with very many links is no single
task's work and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from snapgrade.config import shared_dir


def _larger_neighbours(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of those neighbours; edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for each node that has a link; the label is the least node of its component.

    ``edges`` has the columns ``a`` and ``b``, of one orderable type.  Edges from
    a node to itself and repeated edges change nothing; edges with a null end
    are left out.  No edges give no rows.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
        seen = state
        edges = _smaller_neighbours(_larger_neighbours(edges)).checkpoint()
