"""Approximate cosine nearest neighbours using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the vectors by a sequence of locality-sensitive hashes and splits them into
equal-sized leaves, within which similarities are exact. An oversized bucket is split by further
hashes instead of being truncated, so every vector can be found and the cost is linear in the
number of vectors.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpost.operators.ordered import with_row_numbers
from pedalpost.operators.ranges import spread
from pedalpost.operators.ranking import top_n_per_group

_HASHES_PER_TREE = 6


def find_cosine_neighbours(
    vectors: DataFrame, k: int, num_trees: int = 16, leaf_size: int = 1024
) -> DataFrame:
    """Return ``name, place, other, similarity`` for up to ``k`` nearest neighbours per vector.

    Each row must have a unique ``name`` and a unit-length ``vector``. Only positive similarities
    are returned. The search is approximate: more trees or larger leaves improve recall.
    ``vectors`` is scanned more than once.
    """

    def hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = np.stack(batch["vector"])
            for tree in range(num_trees):
                yield batch[["name"]].assign(
                    tree=tree, code=list(_compute_lsh_codes(matrix, tree))
                )

    def find_nearest_in_leaf(leaf: pd.DataFrame) -> pd.DataFrame:
        leaf = leaf.sort_values("name")
        names = leaf["name"].to_numpy()
        matrix = np.stack(leaf["vector"]).astype(np.float64)
        # Round off floating-point error, which varies with a product's position in the matrix.
        cosines = (matrix @ matrix.T).round(7)
        np.fill_diagonal(cosines, 0)
        rows, neighbours = np.arange(len(names)), []
        for _ in range(k):
            best = cosines.argmax(axis=1)
            neighbours.append(
                leaf[["name"]].assign(other=names[best], similarity=cosines[rows, best])
            )
            cosines[rows, best] = 0
        return pd.concat(neighbours)

    codes = vectors.mapInPandas(hash_batches, "name string, tree int, code array<int>")
    ordered = with_row_numbers(codes, ["tree"], ["code", "name"], "number")
    leaves = ordered.select(
        "name", "tree", F.expr(f"(number - 1) div {leaf_size:d}").alias("leaf")
    )
    candidates = (
        spread(leaves.join(vectors, "name"), "tree", "leaf")
        .groupBy("tree", "leaf")
        .applyInPandas(
            find_nearest_in_leaf, "name string, other string, similarity double"
        )
        .where(F.col("similarity") > 0)
        .groupBy("name", "other")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_n_per_group(candidates, ["name"], [F.desc("similarity"), "other"], k)


def _compute_lsh_codes(matrix: np.ndarray, tree: int) -> np.ndarray:
    """Hash each vector by sampling signed dimensions in proportion to their squared values.

    All vectors in a tree share the same random values, so the collision probability of two
    vectors is roughly their weighted overlap.
    """
    rows = np.arange(len(matrix))
    squares = matrix**2
    hashes = []
    for noise in np.random.default_rng(tree).exponential(
        size=(_HASHES_PER_TREE, matrix.shape[1])
    ):
        sampled_dims = (squares / noise).argmax(axis=1)
        hashes.append(2 * sampled_dims + (matrix[rows, sampled_dims] > 0))
    return np.column_stack(hashes).astype(np.int32)
