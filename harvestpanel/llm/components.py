"""Connected components of a graph stored as rows of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestpanel.llm.storage import joined, settled


def _moves(edges: DataFrame) -> DataFrame:
    """at and to: every node goes to its least neighbour, and on to where that one goes."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("at"), F.least("a", "least").alias("via"))
    return joined(first, first.select(F.col("at").alias("via"), F.col("via").alias("to")), "via").select("at", "to")


def components(edges: DataFrame) -> DataFrame:
    """node and root, the least node of its component, for every node of edges (a, b).

    Each round moves every node to a lesser one of its component and draws the edges
    anew between the places moved to.  Fewer nodes move each time, so the ways are put
    together from the last round back to the first.  The result is settled, so that the
    plans of later steps don't hold the joins of all rounds.
    """
    edges = settled(edges.select("a", "b").where("a <> b").distinct())
    rounds = []
    while not edges.isEmpty():
        moves = settled(_moves(edges))
        left, right = (moves.select(F.col("at").alias(x), F.col("to").alias(f"{x}_to")) for x in ("a", "b"))
        moved = joined(joined(edges, left, "a"), right, "b").select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
        edges = settled(moved.where("a <> b").distinct())
        rounds.append(moves)
    roots = edges.select(F.col("a").alias("to"), F.col("b").alias("root"))
    for moves in reversed(rounds):
        roots = joined(moves, roots, "to", "left").select(F.col("at").alias("to"), F.coalesce("root", "to").alias("root"))
    return settled(roots.withColumnRenamed("to", "node"))
