"""Connected components of a graph given as a table of edges, by star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.config import materialize, remove_path


def contracted(edges: DataFrame) -> DataFrame:
    """The same components with shorter paths, by a large-star and a small-star step.

    First each node links its larger neighbours to the least node around it; then each node
    links its smaller neighbours, and itself, to the least of them. Neither step adds edges.
    """
    both = edges.select("node", "other").union(edges.select(F.col("other"), F.col("node")))
    around = both.groupBy("node").agg(F.min("other").alias("low"))
    large = (edges.join(around.withColumnRenamed("node", "other"), "other")
             .select("node", F.least("other", "low").alias("other")).distinct())
    least = large.groupBy("node").agg(F.min("other").alias("low"))
    smaller = large.join(least, "node").where("other > low").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return smaller.union(least.select("node", F.col("low").alias("other"))).distinct()


def components(edges: DataFrame, job: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``node``, ``other``: long); the component
    is its least node. Nodes without an edge to another node have no row.

    Each pass links neighbours to the least node around; the number of passes grows with the
    logarithm of a chain's length. A pass's edges are written to the shared checkpoint folder.
    """
    spark = edges.sparkSession
    ordered = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    current, path = materialize(ordered.where("node > other").distinct(), job)
    while True:
        # done when every node has one edge and no edge's end has an edge itself
        counts = current.agg(F.count("*").alias("edges"), F.count_distinct("node").alias("nodes")).first()
        nodes = current.select(F.col("node").alias("other"))
        if counts.edges == counts.nodes and current.join(nodes, "other", "left_semi").isEmpty():
            return current.select("node", F.col("other").alias("component"))
        following, new_path = materialize(contracted(current), job)
        remove_path(spark, path)
        current, path = following, new_path
