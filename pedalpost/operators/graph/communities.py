"""Modularity-based community detection using a parallel Louvain method with refinement.

Nodes are hash-partitioned into blocks of bounded size, and each task applies local moves to its
block until convergence. The communities are then contracted into the nodes of a coarse graph and
optimised the same way, after which the original nodes are repartitioned and refined again. This
repeats while either phase improves modularity. Alternating matters: each block finds only a
fragment of a community, and the coarse graph merges whole fragments rather than single nodes.

A hyperedge (the ``crowd`` column) represents a clique. It is stored as a membership list, and its
contribution is computed from per-community counts, so its pairwise edges are never materialised.
"""

import itertools
import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpost.operators.graph.components import connected_components
from pedalpost.operators.graph.edges import symmetrize_edges
from pedalpost.operators.graph.local_moves import optimize_block
from pedalpost.operators.joins import lookup_join, with_group_size
from pedalpost.operators.ordered import with_row_numbers
from pedalpost.workspace import checkpoint_iteration, materialize, release_materialized


class _Graph(NamedTuple):
    """Nodes ``node, degree``, arcs ``src, dst, weight`` and members ``crowd, node, weight``."""

    nodes: DataFrame
    arcs: DataFrame
    members: DataFrame
    total_weight: int


def communities(
    edges: DataFrame,
    hyperedges: DataFrame | None = None,
    min_gain: float = 0.0005,
    block_links: int = 250_000,
) -> DataFrame:
    """Return ``node, community`` from undirected edges ``src, dst, weight``, each given once.

    ``hyperedges`` has distinct ``crowd, node`` rows; each hyperedge adds 1 to the weight between
    every pair of its nodes. Every community is connected and labelled with its smallest node.
    Iteration stops when neither node moves nor community merges improve modularity by ``min_gain``.
    """
    if hyperedges is None:
        hyperedges = edges.select(
            F.lit(0).alias("crowd"), F.col("src").alias("node")
        ).limit(0)
    node_index, graph = _build_indexed_graph(edges, hyperedges)
    num_blocks = _count_blocks(graph, block_links)
    labels = _singleton_communities(graph)
    score = -math.inf
    for iteration in itertools.count():
        labels, refined_score = _refine_communities(
            graph, labels, score, num_blocks, iteration
        )
        converged = num_blocks == 1 or refined_score < score + min_gain
        score = refined_score
        coarse = _contract_graph(graph, labels)
        num_coarse_blocks = _count_blocks(coarse, block_links)
        coarse_labels, coarse_score = _refine_communities(
            coarse, _singleton_communities(coarse), score, num_coarse_blocks, iteration
        )
        if coarse_score >= score + min_gain:
            relabelled = lookup_join(
                labels, coarse_labels.toDF("community", "merged"), ["community"]
            )
            labels = checkpoint_iteration(
                labels, relabelled.select("node", F.col("merged").alias("community"))
            )
            converged, score = False, coarse_score
        release_materialized(coarse_labels, coarse.nodes, coarse.arcs, coarse.members)
        if converged:
            break

    components = node_index.join(
        connected_components(_intra_community_edges(graph, labels)), "node", "left"
    )
    components = components.withColumn("component", F.coalesce("component", "node"))
    component_labels = components.groupBy("component").agg(
        F.min("name").alias("community")
    )
    return lookup_join(components, component_labels, ["component"]).select(
        F.col("name").alias("node"), "community"
    )


def _build_indexed_graph(
    edges: DataFrame, hyperedges: DataFrame
) -> tuple[DataFrame, _Graph]:
    """Return a mapping from ``name`` to integer ``node`` ID, and the graph using those IDs."""
    arcs = materialize(symmetrize_edges(edges))
    hyperedges = _propagate_empty_relation(hyperedges)
    member_degrees = with_group_size(hyperedges, "crowd", "size").select(
        "node", F.col("size") - 1
    )
    degrees = (
        arcs.select("src", "weight").union(member_degrees).groupBy("src").sum("weight")
    )
    node_index = materialize(
        with_row_numbers(degrees.toDF("name", "degree"), [], ["name"], "node")
    )

    def map_to_ids(df: DataFrame, column: str) -> DataFrame:
        joined = lookup_join(
            df, node_index.select("name", "node").toDF(column, "number"), [column]
        )
        return joined.withColumn(column, F.col("number")).drop("number")

    graph = _Graph(
        node_index.drop("name"),
        checkpoint_iteration(arcs, map_to_ids(map_to_ids(arcs, "src"), "dst")),
        _propagate_empty_relation(
            map_to_ids(hyperedges, "node").withColumn("weight", F.lit(1))
        ),
        node_index.agg(F.sum("degree")).first()[0] or 1,
    )
    return node_index, graph


def _propagate_empty_relation(members: DataFrame) -> DataFrame:
    """Materialise ``members``, or use ``limit(0)`` if empty so the optimiser can prune it."""
    return members.limit(0) if members.isEmpty() else materialize(members)


def _singleton_communities(graph: _Graph) -> DataFrame:
    return graph.nodes.select("node", F.col("node").alias("community"))


def _count_blocks(graph: _Graph, block_links: int) -> int:
    return math.ceil((graph.arcs.count() + graph.members.count()) / block_links) or 1


def _refine_communities(
    graph: _Graph, labels: DataFrame, score: float, num_blocks: int, iteration: int
) -> tuple[DataFrame, float]:
    """Run a local-move pass in each direction, accepting those that improve modularity."""
    # A single block already sees the whole graph, so one pass is enough.
    for pass_index in (2 * iteration, 2 * iteration + 1)[:num_blocks]:
        candidate = materialize(
            _apply_local_moves(graph, labels, num_blocks, pass_index)
        )
        candidate_score = _modularity(graph, candidate)
        if candidate_score > score:
            labels, candidate, score = candidate, labels, candidate_score
        release_materialized(candidate)
    return labels, score


def _apply_local_moves(
    graph: _Graph, labels: DataFrame, num_blocks: int, pass_index: int
) -> DataFrame:
    total_weight = graph.total_weight

    def process_block(block: pa.Table) -> pa.Table:
        nodes = block.to_struct_array().combine_chunks()
        moves = optimize_block(nodes, total_weight, pass_index % 2 == 0, pass_index)
        return pa.table({"node": list(moves), "chosen": list(moves.values())})

    def get_block_id(node_col: str) -> Column:
        return F.pmod(F.xxhash64(node_col, F.lit(pass_index)), F.lit(num_blocks)).cast(
            "int"
        )

    node_state = graph.nodes.join(labels, "node")
    volumes = node_state.groupBy("community").agg(F.sum("degree").alias("volume"))
    node_state = lookup_join(node_state, volumes, ["community"]).withColumn(
        "block", get_block_id("node")
    )
    links = _aggregate_arc_links(graph, node_state, get_block_id("src")).unionByName(
        _build_hyperedge_links(graph, node_state), allowMissingColumns=True
    )
    adjacency_list = F.sort_array(F.collect_list(F.struct(*links.drop("node").columns)))
    moves = (
        node_state.join(links.groupBy("node").agg(adjacency_list.alias("ties")), "node")
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(process_block, "node bigint, chosen bigint")
    )
    return labels.join(moves, "node", "left").select(
        "node", F.coalesce("chosen", "community").alias("community")
    )


def _aggregate_arc_links(
    graph: _Graph, node_state: DataFrame, src_block: Column
) -> DataFrame:
    """Aggregate cross-block arcs by community to keep hub nodes' adjacency lists short."""
    dst_nodes = node_state.select("node", "community", "volume", "block")
    arcs = lookup_join(graph.arcs, dst_nodes.withColumnRenamed("node", "dst"), ["dst"])
    neighbour = F.when(F.col("block") == src_block, F.col("dst")).alias("neighbour")
    by_target = arcs.groupBy(
        F.col("src").alias("node"), neighbour, "community", "volume"
    )
    return by_target.agg(F.sum("weight").alias("weight"))


def _build_hyperedge_links(graph: _Graph, node_state: DataFrame) -> DataFrame:
    members = lookup_join(graph.members, node_state, ["node"])
    sizes = members.groupBy("crowd", "community", "volume").agg(
        F.sum("weight").alias("here")
    )
    largest = F.max(
        F.struct(F.col("here").alias("there"), "community", "volume")
    ).alias("largest")
    members_with_sizes = lookup_join(
        members, sizes.drop("volume"), ["crowd", "community"]
    )
    links = lookup_join(
        members_with_sizes, sizes.groupBy("crowd").agg(largest), ["crowd"]
    )
    return links.select("node", "crowd", "weight", "here", "largest.*")


def _with_endpoint_communities(graph: _Graph, labels: DataFrame) -> DataFrame:
    arcs = lookup_join(graph.arcs, labels.toDF("src", "src_community"), ["src"])
    return lookup_join(arcs, labels.toDF("dst", "dst_community"), ["dst"])


def _contract_graph(graph: _Graph, labels: DataFrame) -> _Graph:
    """Contract each community into a node, dropping internal arcs as they can no longer be cut."""
    nodes = graph.nodes.join(labels, "node").groupBy("community").sum("degree")
    cut_arcs = _with_endpoint_communities(graph, labels).filter(
        "src_community != dst_community"
    )
    arcs = cut_arcs.groupBy("src_community", "dst_community").sum("weight")
    members = (
        lookup_join(graph.members, labels, ["node"])
        .groupBy("crowd", "community")
        .sum("weight")
    )
    return _Graph(
        materialize(nodes.toDF("node", "degree")),
        materialize(arcs.toDF("src", "dst", "weight")),
        _propagate_empty_relation(members.toDF("crowd", "node", "weight")),
        graph.total_weight,
    )


def _modularity(graph: _Graph, labels: DataFrame) -> float:
    """Compute modularity: 1 - (cut weight + expected intra-community weight) / total weight."""
    cut_arcs = _with_endpoint_communities(graph, labels).filter(
        "src_community != dst_community"
    )
    sizes = (
        lookup_join(graph.members, labels, ["node"])
        .groupBy("crowd", "community")
        .sum("weight")
    )
    size = F.col("sum(weight)")
    hyperedge_cuts = (
        sizes.groupBy("crowd").agg(F.sum(size) ** 2 - F.sum(size**2)).drop("crowd")
    )
    by_community = graph.nodes.join(labels, "node").groupBy("community")
    expected_weights = by_community.agg(F.sum("degree") ** 2 / graph.total_weight).drop(
        "community"
    )
    penalty = (
        cut_arcs.select("weight")
        .union(hyperedge_cuts)
        .union(expected_weights)
        .agg(F.sum("weight"))
        .first()[0]
    )
    return 1 - (penalty or 0) / graph.total_weight


def _intra_community_edges(graph: _Graph, labels: DataFrame) -> DataFrame:
    """Return the edges used to find the connected components of each community.

    Splitting a community into its components never lowers modularity.
    """
    internal_arcs = _with_endpoint_communities(graph, labels).filter(
        "src < dst AND src_community = dst_community"
    )
    members = lookup_join(graph.members, labels, ["node"])
    star_centres = members.groupBy("crowd", "community").agg(
        F.min("node").alias("first")
    )
    star_edges = lookup_join(members, star_centres, ["crowd", "community"]).select(
        "node", "first"
    )
    return internal_arcs.select("src", "dst").union(star_edges)
