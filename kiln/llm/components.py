"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import cut_lineage


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest of its ``a`` and all neighbours of ``a``."""
    least = edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    return edges.join(least, F.col("a") == F.col("of")).select("a", "b", F.least("a", "least").alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b`` (longs): the smallest node it can reach.

    Alternates between linking larger neighbours and smaller neighbours of every node to its
    smallest neighbour until each component is a star. The number of passes grows with
    the logarithm of the longest path; each is a grouped minimum and a join, so a node with very many
    edges is aggregated in parts. Every pass is written to the checkpoint folder.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _least_neighbour(large)
        edges = cut_lineage(small.select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a <> b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
