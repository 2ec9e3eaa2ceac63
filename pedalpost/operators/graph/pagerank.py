"""Weighted PageRank, run to convergence.

Plain power iteration needs about a hundred steps on a network of loosely linked towns. Here each
cycle of steps is followed by an extrapolation: the linear combination of recent iterates that
minimises the residual. This reaches the same accuracy in about a third of the steps.
"""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpost.operators.graph.edges import with_self_loops
from pedalpost.operators.joins import lookup_join
from pedalpost.workspace import checkpoint_iteration, materialize

_STEPS_PER_CYCLE = 12
_ITERATE_COLUMNS = [f"score_{step}" for step in range(_STEPS_PER_CYCLE + 1)]


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_cycles: int = 200,
) -> DataFrame:
    """Return ``node, score`` from edges ``src, dst, weight``. The scores sum to 1.

    Dangling nodes (those with no outgoing edges) teleport uniformly. This scales all scores
    equally, so it is omitted from the iterations and restored by the final normalisation.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    edges = materialize(edges)
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    transition_prob = (F.col("weight") / F.col("outgoing")).alias("share")
    links = materialize(
        with_self_loops(
            lookup_join(edges, out_weights, ["src"]).select(
                "src", "dst", transition_prob
            )
        )
    )

    scores = links.filter("stays").select(
        F.col("src").alias("node"), F.lit(1.0).alias("score")
    )
    iterates = scores
    for _ in range(max_cycles):
        iterates = checkpoint_iteration(
            iterates, _run_power_iterations(links, scores, damping)
        )
        extrapolated, residual = _extrapolate(iterates)
        scores = iterates.select(
            F.col("src").alias("node"), extrapolated.alias("score")
        )
        if residual <= tolerance:
            total_score = scores.agg(F.sum("score")).first()[0]
            return scores.withColumn("score", F.col("score") / total_score)
    raise RuntimeError(f"PageRank did not converge in {max_cycles} cycles")


def _run_power_iterations(
    links: DataFrame, scores: DataFrame, damping: float
) -> DataFrame:
    """Run one cycle of power iterations, keeping each iterate in its own column."""
    history_aggs = [
        F.expr(f"max({name}) FILTER (WHERE stays) AS {name}")
        for name in _ITERATE_COLUMNS
    ]
    state = scores.toDF("src", _ITERATE_COLUMNS[0])
    for step, (prev_col, next_col) in enumerate(
        itertools.pairwise(_ITERATE_COLUMNS), start=1
    ):
        score = F.expr(f"zeroifnull(sum(share * {prev_col}))") * damping + (1 - damping)
        messages = lookup_join(links, state, ["src"]).groupBy(F.col("dst").alias("src"))
        state = messages.agg(*history_aggs[:step], score.alias(next_col))
    return state


def _extrapolate(iterates: DataFrame) -> tuple[Column, float]:
    """Return the minimum-residual combination of the iterates and its RMS residual."""
    deltas = [
        f"({next_col} - {prev_col})"
        for prev_col, next_col in itertools.pairwise(_ITERATE_COLUMNS)
    ]
    pairs = itertools.combinations_with_replacement(deltas, 2)
    means = iterates.selectExpr(
        *(f"zeroifnull(sum({a} * {b}) / count(*))" for a, b in pairs)
    )
    rows, columns = np.triu_indices(len(deltas))
    gram_matrix = np.zeros((len(deltas), len(deltas)))
    gram_matrix[rows, columns] = gram_matrix[columns, rows] = means.first()
    if not gram_matrix.diagonal().all():
        return F.col(_ITERATE_COLUMNS[-1]), 0.0

    # Successive deltas are nearly collinear, so add a small ridge term to avoid a singular matrix.
    gram_matrix += np.diag(gram_matrix.diagonal()) * 1e-13
    weights = np.linalg.solve(gram_matrix, np.ones(len(deltas)))
    weights /= weights.sum()
    extrapolated = sum(
        F.col(name) * float(weight)
        for name, weight in zip(_ITERATE_COLUMNS[1:], weights)
    )
    return extrapolated, float(np.sqrt(abs(weights @ gram_matrix @ weights)))
