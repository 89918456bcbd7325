"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (columns ``a`` and ``b``); equal within a component.

    In each round every node joins the neighbour that comes first, and the edges are rewritten between the merged
    nodes.  The first round goes by the nodes' own order, which settles stars around a smallest node; later ones
    draw an order anew and leave a fraction of the edges, so long chains need few rounds.  Rounds are checkpointed; the driver sees only whether edges are left, and no join is broadcast, since
    the driver would hold the tables of all rounds.
    """
    def ends(left: Column, right: Column) -> list[Column]:
        return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]

    merged = None
    edges = edges.filter("a != b").select(*ends(F.col("a"), F.col("b"))).distinct().checkpoint()
    turn = 0
    while merged is None or not edges.isEmpty():
        def drawn(node: str, turn: int = turn) -> Column:
            return F.struct((F.xxhash64(node, F.lit(turn)) if turn else F.lit(0)).alias("place"), F.col(node).alias("node"))

        both = edges.union(edges.select("b", "a"))
        step = (both.groupBy("a").agg(F.min(drawn("b")).alias("first"))
                .select(F.col("a").alias("node"), F.least("first", drawn("a"))["node"].alias("component")).checkpoint())
        edges = (edges.join(step.toDF("a", "new_a").hint("merge"), "a").join(step.toDF("b", "new_b").hint("merge"), "b").filter("new_a != new_b")
                 .select(*ends(F.col("new_a"), F.col("new_b"))).distinct().checkpoint())
        if merged is None:
            merged = step
        else:
            merged = (merged.join(step.toDF("component", "next").hint("merge"), "component", "left")
                      .select("node", F.coalesce("next", "component").alias("component")))
        turn += 1
    return merged
