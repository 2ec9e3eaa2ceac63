"""Transformations on edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct, non-null edge endpoints as ``node``."""
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("node")).dropna().distinct()
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single scan of ``edges``."""
    forward = F.struct("src", "dst")
    backward = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(
        F.inline(F.array(forward, backward)), *edges.drop("src", "dst").columns
    )


def with_self_loops(edges: DataFrame) -> DataFrame:
    """Add a self-loop to every node, flagged by the ``stays`` column.

    Self-loops pass a node's own state along with the messages to its neighbours. Each iteration
    then reads the state once, so iterations can be chained without doubling the query plan.
    """
    node = F.col("node")
    loops = get_nodes(edges).select(
        node.alias("src"), node.alias("dst"), F.lit(True).alias("stays")
    )
    return edges.withColumn("stays", F.lit(False)).unionByName(
        loops, allowMissingColumns=True
    )
