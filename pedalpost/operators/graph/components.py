"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in a
logarithmic number of iterations even on a long chain. Neighbours are only aggregated, never
collected into a list, so a high-degree node costs no more per edge than any other node.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpost.operators.joins import lookup_join
from pedalpost.workspace import checkpoint_iteration, materialize

_BATCHES_PER_MERGE = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node with an edge to another node.

    Edges are treated as undirected, and a component's id is its smallest node id. Deduplicate
    the edges first if any may be heavily duplicated.
    """
    links = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    links = materialize(_merge_locally(links))
    while not _is_star_forest(links):
        links = checkpoint_iteration(links, _small_star(_large_star(links)))
    roots = links.select("low").distinct()
    return links.union(roots.select("low", "low")).toDF("node", "component")


def _merge_locally(links: DataFrame) -> DataFrame:
    """Reduce each chunk of edges to stars with a local union-find, saving distributed iterations.

    Neighbours tend to have nearby ids, so a range partition often contains whole components.
    """

    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(batches, _BATCHES_PER_MERGE):
            endpoints = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            nodes, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
            indices = indices.reshape(2, -1)
            root = np.arange(len(nodes))
            while (indices[0] != indices[1]).any():
                np.minimum.at(root, indices.max(axis=0), indices.min(axis=0))
                while (root[root] != root).any():
                    root = root[root]
                indices = root[indices]
            leaves = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes[leaves], nodes[root[leaves]]], schema=chunk[0].schema
            )

    return links.repartitionByRange("low", "high").mapInArrow(to_stars, links.schema)


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its lowest neighbour."""
    min_neighbours = _lowest_neighbours(links).withColumnRenamed("high", "low")
    joined = lookup_join(links, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's other lower neighbours to its lowest neighbour."""
    low, lowest = F.col("low"), F.col("lowest")
    high = F.when(low == lowest, F.col("high")).otherwise(low)
    joined = lookup_join(links, _lowest_neighbours(links), ["high"])
    return joined.select(high.alias("high"), lowest.alias("low")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    violates_star = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
