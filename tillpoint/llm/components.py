"""Connected components of a graph that no single machine holds.

Alternating star steps: every node hands its larger neighbours to its smallest
neighbour, then its smaller ones, until each component is one star around its
smallest node. A node with very many neighbours is only ever aggregated or
joined, never gathered. Edges are checkpointed after every round, so a lost
executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint import session


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows as a reliable checkpoint in the folder that all executors share."""
    session.shared_root(df.sparkSession)
    return df.checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Edges point from the larger to the smaller node."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(least.select("a", F.col("root").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (two columns of one orderable type) to its component's smallest node.

    Returns ``node`` and ``root``. Direction, repeated edges and loops don't
    matter; edges with a null end are ignored. No edges give no rows.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull())
    edges = cut_lineage(edges.where("a != b").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == seen or not state[0]:
            break
        seen, edges = state, cut_lineage(_small_star(_large_star(edges)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
