"""Connected components of an edge list, by alternating star contractions.

Edges are kept as (node, smaller node). A large star links every larger
neighbour of a node to the smallest node the node knows; a small star does the
same for its smaller neighbours. Repeating the two turns each component into one
star around its smallest node. A chain halves with each pass, so passes grow
with the logarithm of the longest chain. The loop ends when a pass changes no
edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.session import cut_lineage, release


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return both.join(least, "node").filter(F.col("low") > F.col("node")).select(
        F.col("low").alias("node"), F.least("node", "least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(least, "node").filter(F.col("low") > F.col("least")).select(
        F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).dropDuplicates()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` of any orderable node type -> ``(node, component)``,
    where component is the smallest node of the node's component. Only nodes
    that appear in some edge between two different nodes are returned."""
    current = cut_lineage(edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("low")).dropDuplicates())
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        smaller = cut_lineage(_small_star(_large_star(current)))
        release(current)
        current = smaller
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("component")).dropDuplicates()
    return current.select("node", F.col("low").alias("component")).unionByName(roots)
