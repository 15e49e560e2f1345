"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import shared_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has a link: columns ``node`` and ``component`` (its smallest node).

    ``edges`` has columns ``a`` and ``b`` of one sortable type, in either
    direction and with repeats; links to itself or to null are ignored.

    In each round every node points to its smallest neighbour if that is
    smaller, the pointers are followed to their ends, and the ends become the
    nodes of a smaller graph.  At least half of the linked nodes go per round.
    """
    edges = shared_table(_distinct_edges(edges.select("a", "b")), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        pointers = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to"))
        pointers = _follow(shared_table(pointers, "pointers"))
        if labels is None:
            labels = pointers.withColumnRenamed("to", "component")
        else:
            moved = pointers.select(F.col("node").alias("component"), "to")
            labels = labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        labels = shared_table(labels, "labels")
        for side in ("a", "b"):
            edges = edges.join(pointers.select(F.col("node").alias(side), F.col("to").alias(f"{side}_to")), side, "left")
        edges = edges.select(F.coalesce("a_to", "a").alias("a"), F.coalesce("b_to", "b").alias("b"))
        edges = shared_table(_distinct_edges(edges), "edges")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Each link once, the smaller node first."""
    return edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _follow(pointers: DataFrame) -> DataFrame:
    """Follow pointers (each to a smaller node) to their ends, doubling the distance every time."""
    while True:
        ahead = pointers.where("node != to").select(F.col("node").alias("to"), F.col("to").alias("next"))
        longer = pointers.join(ahead, "to", "left").select("node", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved"))
        longer = shared_table(longer, "pointers")
        if longer.where("moved").isEmpty():
            return longer.select("node", "to")
        pointers = longer.select("node", "to")
