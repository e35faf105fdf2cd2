"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterline.session import reliable_checkpoint


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def _point_at_smallest(neighbours: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and the node itself."""
    smallest = neighbours.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    joined = neighbours.join(smallest, "a")
    if larger_only:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            smallest.select("a", F.col("low").alias("b"))
        )
    return moved.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b: long): the smallest id it can reach.

    Neighbours are linked to the smallest node near them, first the larger
    ones and then all smaller ones, until every component is a star around its
    smallest node; that takes a number of rounds logarithmic in the size of
    a component.  Edges between equal or null ids are ignored.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    edges = reliable_checkpoint(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        edges = _point_at_smallest(_both_ways(edges), larger_only=True)
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = reliable_checkpoint(_point_at_smallest(edges, larger_only=False))
        digest = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if digest == state:
            break
        state = digest
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
