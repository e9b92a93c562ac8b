"""Connected components of a graph given by its edges, with Spark joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.llm import tables


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step of the alternating star method: hang neighbours on the smallest node around.

    The large star does this for a node's larger neighbours, the small star for its smaller ones.
    """
    if large:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    hung = around.join(lowest, "a")
    if large:
        moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = hung.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            lowest.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge; a component is named by its smallest node.

    ``edges`` has long columns a and b. The number of rounds grows with the logarithm of the graph's size.
    """
    now = tables.stored(edges.where("a != b").select("a", "b").distinct())
    before = None
    while True:
        now = tables.stored(_star(_star(now, True), False))
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            break
        before = state
    roots = now.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
