"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immoflow.llm.common import broadcast_below, stored


def components(edges: DataFrame) -> DataFrame:
    """node -> root, the smallest node it is connected with. ``edges`` has whole numbers a and b.

    In every round each node moves to its first neighbour in an order that changes from round
    to round, and edges are redrawn between the places their ends moved to. Stars vanish at
    once and chains shrink by a constant share. A node with very many edges is combined
    before it is shuffled; nothing is gathered.
    """
    edges = stored(edges.select("a", "b").distinct(), "graph")
    moves = []
    while not moves or not edges.isEmpty():
        order = (lambda c: F.xxhash64(F.lit(len(moves)), c)) if moves else (lambda c: F.col(c))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(F.struct(order("b").alias("o"), F.col("b").alias("to"))).alias("n"))
        moves.append(stored(first.select(F.col("a").alias("node"), F.when(F.col("n.o") < order("a"), F.col("n.to")).otherwise(F.col("a")).alias("to")), "graph-moves"))
        step = broadcast_below(moves[-1], 24)
        edges = stored(edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("c")), "a")
                       .join(step.select(F.col("node").alias("b"), F.col("to").alias("d")), "b")
                       .where("c <> d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), "graph")
    at = moves[0]
    for step in moves[1:]:
        at = at.join(broadcast_below(step, 24).select(F.col("node").alias("to"), F.col("to").alias("next")), "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    at = stored(at, "graph-ends")
    roots = stored(at.groupBy("to").agg(F.min("node").alias("root")), "graph-roots")
    return at.join(broadcast_below(roots, 24), "to").select("node", "root")
