"""Connected components of a graph of links, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``node, component`` for every node in ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest node that can be reached. Each step points every node's
    neighbours at the smallest of them, first those above the node and then those below, so
    chains shorten by half and a hub's links become a star; the number of steps grows with the
    logarithm of the longest chain. Steps are written to the checkpoint folder.
    """
    edges = links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")
    )
    edges = materialize(edges.distinct())
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = materialize(_point_at_smallest(_point_at_smallest(edges, above=True), above=False))
    nodes = edges.select("node", F.col("to").alias("component"))
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component"))
    return nodes.union(roots.distinct())


def _point_at_smallest(edges: DataFrame, above: bool) -> DataFrame:
    """Replace each node's links to larger (``above``) or smaller neighbours by links to the
    smallest neighbour."""
    both = edges
    if above:
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = both.groupBy(F.col("node").alias("hub")).agg(
        F.least(F.min("to"), F.first("node")).alias("smallest")
    )
    joined = both.join(smallest, both["node"] == smallest["hub"])
    if above:
        moved = joined.where("to > node").select(F.col("to").alias("node"), "smallest")
    else:
        own = smallest.select(F.col("hub").alias("node"), "smallest")
        moved = joined.select(F.col("to").alias("node"), "smallest").union(own)
    moved = moved.where("node != smallest").distinct()
    return moved.select("node", F.col("smallest").alias("to"))


def _state(edges: DataFrame) -> tuple:
    """What two sets of links have in common only if they are equal."""
    mixed = F.xxhash64("node", "to").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed)).first())
