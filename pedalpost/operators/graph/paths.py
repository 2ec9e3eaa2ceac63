"""Multi-source weighted shortest paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpost.operators.graph.edges import with_self_loops
from pedalpost.operators.joins import lookup_join
from pedalpost.workspace import checkpoint_iteration, materialize

_STEPS_PER_CYCLE = 6


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``node, origin, cost`` for every node in edges ``src, dst, cost``.

    ``origins`` must have a ``node`` column, and costs must be positive integers. Ties go to the
    smallest origin, and unreachable nodes get nulls. ``edges`` is scanned twice.
    """
    links = materialize(with_self_loops(edges))
    initial_path = F.struct(
        F.lit(0).cast("bigint").alias("cost"), F.col("node").alias("origin")
    )
    paths = origins.select("node", initial_path, F.lit(True)).toDF(
        "src", "best", "improved"
    )
    while True:
        next_paths = paths
        for _ in range(_STEPS_PER_CYCLE):
            next_paths = _relax_edges(links, next_paths)
        paths = checkpoint_iteration(paths, next_paths)
        if paths.filter("improved").isEmpty():
            break
    nodes = links.filter("stays").select("src")
    return nodes.join(paths, "src", "left").select(
        F.col("src").alias("node"), "best.origin", "best.cost"
    )


def _relax_edges(links: DataFrame, paths: DataFrame) -> DataFrame:
    """Relax the outgoing edges of nodes whose best path improved in the previous step."""
    best, is_self_loop = F.col("best"), F.col("stays")
    cost = best["cost"] + F.zeroifnull("cost")
    candidate = F.struct(cost.alias("cost"), best["origin"].alias("origin"))
    improved = ~F.min(candidate).eqNullSafe(F.min(F.when(is_self_loop, best)))
    return (
        lookup_join(links, paths, ["src"])
        .filter(is_self_loop | F.col("improved"))
        .groupBy(F.col("dst").alias("src"))
        .agg(F.min(candidate).alias("best"), improved.alias("improved"))
    )
