"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_components(links: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every node linked to another one with a ``label`` that its component shares.

    ``links`` has the columns ``a`` and ``b`` of one type; ``stored`` writes a
    table and reads it back.

    In each round every node merges into the first node around it, in an order drawn
    anew for the round, and links within a merged node disappear.  At least a quarter
    of the nodes is expected to go each time, whatever the shape, so all rounds together
    handle only a few times the links of the first.  What was chosen is
    stored before it is joined, so Spark can split the join of a node that very many
    links share.
    """
    def distinct(df: DataFrame) -> DataFrame:
        return stored(df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    edges, moves = distinct(links), []
    while not edges.isEmpty() or not moves:
        def drawn(node: str, turn: int = len(moves)) -> F.Column:
            return F.xxhash64(F.lit(turn), node)

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min_by("b", drawn("b")).alias("n"))
        moves.append(stored(first.select(F.col("a").alias("node"), F.when(drawn("n") < drawn("a"), F.col("n"))
                                         .otherwise(F.col("a")).alias("label"))))
        for end in ("a", "b"):
            to = moves[-1].select(F.col("node").alias(end), F.col("label").alias("_to"))
            edges = edges.join(to, end).drop(end).withColumnRenamed("_to", end)
        edges = distinct(edges)
    labels = moves.pop()
    while moves:
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("_last"))
        labels = moves.pop().join(later, "label", "left").select("node", F.coalesce("_last", "label").alias("label"))
    return labels


def connected_components(links: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every node with its component: ``node`` and ``component`` (the smallest node in it).

    ``links`` has the columns ``a`` and ``b`` of one orderable type; links from
    a node to itself make it known, rows with a null are ignored.  ``stored``
    writes a table and reads it back.
    """
    known = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = stored(known.select(F.col("a").alias("node")).union(known.select("b")).distinct())
    labels = stored(linked_components(known, stored))
    names = stored(labels.groupBy("label").agg(F.min("node").alias("component")))
    roots = labels.join(names, "label").select("node", "component")
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
