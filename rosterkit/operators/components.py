"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.session import remove_staged, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    ``edges`` has columns ``a`` and ``b``. In each round every node moves to the
    smallest of itself and its neighbours and from there on to where that node moves,
    up to the end, and edges follow; edges within one node vanish. Ends are found by
    doubling steps, so a chain of n links takes about log n of them, not n rounds.
    Rounds are written out, so lost executors cost no more than the current one. Nodes
    without edges are not in the result.
    """
    edges = stage(edges.where("a != b").distinct(), "edges")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = stage(nodes.select("node", F.col("node").alias("component")), "components")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        moves = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        moves = _to_the_end(stage(moves, "moves"))
        next_labels = stage(
            labels.join(moves, labels["component"] == moves["a"], "left").select(
                "node", F.coalesce("to", "component").alias("component")
            ),
            "components",
        )
        next_edges = stage(
            edges.join(moves, "a")
            .select(F.col("to").alias("from_a"), "b")
            .join(moves.withColumnRenamed("a", "b"), "b")
            .select(F.least("from_a", "to").alias("a"), F.greatest("from_a", "to").alias("b"))
            .where("a != b")
            .distinct(),
            "edges",
        )
        remove_staged(edges, labels, moves)
        edges, labels = next_edges, next_labels
    remove_staged(edges)
    return labels


def _to_the_end(moves: DataFrame) -> DataFrame:
    """Moves ``a`` to ``to`` joined to longer ones, until none can be continued."""
    while True:
        after = moves.where("to != a").select(F.col("a").alias("to"), F.col("to").alias("end"))
        if moves.where("to != a").join(after, "to", "left_semi").isEmpty():
            return moves
        longer = stage(moves.join(after, "to", "left").select("a", F.coalesce("end", "to").alias("to")), "moves")
        remove_staged(moves)
        moves = longer
