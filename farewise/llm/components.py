"""Connected components of a graph given by its edges, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewise.llm.storage import materialise

#: Odd constant whose multiples reorder the nodes from one round to the next.
_STRIDE = 0x5851F42D4C957F2D


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node in ``edges`` (a, b: long, not null).

    ``component`` is the smallest node reached. In each round every node joins
    the least of its neighbours, in an order that changes with the round, and
    the edges are redrawn between the nodes that are left. The graph shrinks
    by a constant factor each time, so the rounds grow with the logarithm of its
    size; a hub costs no more than other nodes, as minima are combined before
    the shuffle. Nothing is gathered on the driver.
    """
    both = edges.where("a <> b").select("a", "b").union(edges.where("a <> b").select("b", "a"))
    rest = materialise(both.toDF("a", "b").distinct(), "edges")
    labels = materialise(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                         .select("node", F.col("node").alias("at")), "labels")
    turn = 0
    while not rest.isEmpty():
        order = turn * _STRIDE % (1 << 63)
        least = F.least(F.min(F.col("b").bitwiseXOR(F.lit(order))), F.first("a").bitwiseXOR(F.lit(order)))
        moves = materialise(rest.groupBy("a").agg(least.bitwiseXOR(F.lit(order)).alias("to")), "moves")
        labels = materialise(labels.join(moves, labels["at"] == moves["a"], "left")
                             .select("node", F.coalesce("to", "at").alias("at")), "labels")
        moved = (rest.join(moves, "a").select(F.col("to").alias("from"), "b")
                 .join(moves.withColumnRenamed("a", "b"), "b").select(F.col("from").alias("a"), F.col("to").alias("b")))
        rest = materialise(moved.where("a <> b").distinct(), "edges")
        turn += 1
    smallest = materialise(labels.groupBy("at").agg(F.min("node").alias("component")), "components")
    return labels.join(smallest, "at").select("node", "component")
