"""Cluster near-duplicates using MinHash LSH, Bayesian pruning and exact Jaccard verification.

Identical texts collapse into one *node*. Nodes that match in a band share a *bucket* and become
candidates. Only the connected components are needed, not every edge, so candidates are checked in
three passes:

1. Each node is compared with its *anchor*, the most central node in any of its buckets. This takes
   one comparison per node and resolves most of a cluster (``family``), even a very large one.
2. Buckets that remain highly fragmented are *hot*. Their nodes (``crowd``) are matched with each
   other through the finer prefix index of ``rare_shingles``, which separates only texts that cannot
   reach the threshold. Each node is compared with the anchors of its prefix buckets.
3. All candidates that are still in different clusters are compared, in tiles of bounded size. No
   bucket is truncated, so no edge that could merge two clusters is skipped.

For exact verification, each node is assigned to a shard (``home``) of about a megabyte of related
texts. A *probe* text is shuffled to a shard once, however many targets (``hosts``) it has there.
A shard with many probes is split by a salt (``sitting``) to spread the work across tasks.
"""

import functools
import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpost.llm.batches import (
    Batches,
    apply_arrow_udf,
    flatten_lists,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
)
from pedalpost.llm.corpus import with_document_key, unwrap_rows
from pedalpost.llm.minhash import SimilarityConfig, signature_matrix
from pedalpost.llm.rare_shingles import (
    hamming_lower_bound,
    parity_matrix,
    build_prefix_index,
)
from pedalpost.operators.graph.components import connected_components
from pedalpost.operators.joins import lookup_join
from pedalpost.workspace import checkpoint_iteration, materialize

_BUCKET = ["band", "bucket"]
_HOME_BYTES = 1 << 20
_HOME_NODES = 128
_PAIRS_AT_ONCE = 100_000

# A bucket with more nodes than this outside its largest cluster is split before pair generation.
_FEW_OUTSIDERS = 8

# Sentinel band for prefix index buckets, ordered before every LSH band.
_CROWD_BAND = -1


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_nodes: int = 1024,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the smallest doc_id in the row's connected component of near-duplicates, and
    ``kept`` is true when that is the row's own id. Null texts and texts without words match
    nothing. Matching uses only the text, so duplicate rows get the same result. ``component_id`` is
    null only if no member has an id. ``tile_nodes`` bounds task memory and does not affect results.
    """
    grouped = _assign_duplicate_groups(docs, similarity, tile_nodes)
    is_kept = F.col("key.doc_id").eqNullSafe(F.col("first.doc_id"))
    return grouped.select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_nodes: int = 1024,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, choosing the smallest id."""
    is_first = (F.col("key") == F.col("first")).alias("is_first")
    key_counts = (
        _assign_duplicate_groups(docs, similarity, tile_nodes)
        .groupBy("key", is_first)
        .count()
    )
    duplicates = materialize(key_counts.filter("NOT is_first OR count > 1"))
    rows = with_document_key(docs).select("key", "row")
    deduplicated = rows.join(duplicates.filter("NOT is_first"), "key", "left_anti")
    if not duplicates.filter("is_first").isEmpty():
        deduplicated = deduplicated.dropDuplicates(["key"])
    return unwrap_rows(deduplicated, docs.columns)


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, tile_nodes: int
) -> DataFrame:
    """Return ``key, n_shingles`` and the key of the group's ``first`` row, for every row."""
    texts = with_document_key(docs).select("key", "text")
    minhash = apply_arrow_udf(
        similarity.sign, "struct<n_shingles: bigint, signature: binary>", "text"
    )
    rows = materialize(
        texts.withColumn("signed", minhash).select(
            "key",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.octet_length("text").alias("n_bytes"),
            "signed.*",
        )
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("has_no_id"), "key")
    node_aggs = [
        F.first(name).alias(name) for name in ("n_bytes", "n_shingles", "signature")
    ]
    nodes = materialize(
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(sort_key).alias("place"), *node_aggs)
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = connected_components(
        _find_duplicate_edges(nodes, texts, similarity, tile_nodes)
    )
    members = components.join(nodes.select("node", "place"), "node")
    leaders = members.groupBy("component").agg(F.min("place").alias("leader"))
    canonical_key = F.coalesce("leader", "place")["key"].alias("first")
    labeled_nodes = nodes.join(
        lookup_join(components, leaders, ["component"]), "node", "left"
    )
    return lookup_join(
        rows, labeled_nodes.select("digest", canonical_key), ["digest"], "left"
    ).select("key", "n_shingles", F.coalesce("first", "key").alias("first"))


def _find_duplicate_edges(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_nodes: int
) -> DataFrame:
    """Return verified ``src, dst`` edges giving the same components as verifying all candidates."""
    candidates = materialize(
        _assign_anchors(materialize(_find_candidates(nodes, similarity)), similarity)
    )
    sharded_texts = candidates.select("key", "node", "home").join(texts, "key")
    sharded_texts = materialize(sharded_texts.dropDuplicates(["key"]).drop("key"))

    def find_anchor_edges(anchored_nodes: DataFrame) -> DataFrame:
        probes = _find_anchor_candidates(anchored_nodes, candidates, similarity)
        return materialize(_confirmed(probes, sharded_texts, similarity))

    star_edges = find_anchor_edges(candidates)
    members = _with_cluster(candidates, star_edges)
    hot_nodes = materialize(_find_hot_bucket_members(members, similarity))
    prefix_index = build_prefix_index(hot_nodes.join(sharded_texts, "node"), similarity)
    if not prefix_index.isEmpty():
        merged = connected_components(
            star_edges.union(
                find_anchor_edges(_assign_cross_cluster_anchors(members, prefix_index))
            )
        )
        star_edges = merged.select(
            F.col("component").alias("src"), F.col("node").alias("dst")
        )
        members = _with_cluster(candidates, star_edges)

    tiles = _split_buckets_into_tiles(
        members,
        _build_bucket_entries(members, hot_nodes, prefix_index, similarity),
        tile_nodes,
    )
    probes = materialize(_find_tile_candidates(tiles, similarity))
    return star_edges.union(
        checkpoint_iteration(probes, _confirmed(probes, sharded_texts, similarity))
    )


def _with_cluster(candidates: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Add the cluster id ``family``: the ``src`` of a node's only incoming edge, or its own id."""
    assignments = star_edges.select(
        F.col("src").alias("family"), F.col("dst").alias("node")
    )
    members = candidates.join(assignments, "node", "left")
    return members.withColumn("family", F.coalesce("family", "node"))


def _explode_bands(
    nodes: DataFrame, similarity: SimilarityConfig, *columns: str
) -> DataFrame:
    """Explode ``bands`` into one row per node and band, with its LSH bucket."""
    _, band_width = similarity.banding
    bucket = F.xxhash64(
        F.substring("signature", F.col("band") * band_width + 1, band_width)
    )
    exploded = nodes.withColumn("band", F.explode("bands"))
    return exploded.select("band", bucket.alias("bucket"), "node", *columns)


def _find_candidates(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes that share a bucket, with the matching ``bands`` and the buckets' total size."""
    n_bands, _ = similarity.banding
    entries = _explode_bands(
        nodes.withColumn("bands", F.lit(list(range(n_bands)))), similarity
    )
    bucket_sizes = entries.groupBy(_BUCKET).count().filter("count > 1")
    return (
        lookup_join(entries, bucket_sizes, _BUCKET)
        .groupBy("node")
        .agg(F.collect_list("band").alias("bands"), F.sum("count").alias("centrality"))
        .join(
            nodes.select("node", "place.key", "n_bytes", "n_shingles", "signature"),
            "node",
        )
    )


def _assign_anchors(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each node's ``anchor`` and shard (``home``), co-locating nodes with the same anchor."""
    entries = _explode_bands(candidates, similarity, "centrality")
    leaders = entries.groupBy(_BUCKET).agg(
        F.max(F.struct("centrality", "node")).alias("leader")
    )
    anchor = F.max("leader")["node"].alias("anchor")
    anchored_nodes = candidates.join(
        lookup_join(entries, leaders, _BUCKET).groupBy("node").agg(anchor), "node"
    )
    shard_fraction = F.greatest(F.col("n_bytes") / _HOME_BYTES, F.lit(1 / _HOME_NODES))
    shard_counts = anchored_nodes.groupBy("anchor").agg(
        F.ceil(F.sum(shard_fraction)).alias("homes")
    )
    shard = F.xxhash64("anchor", F.pmod(F.xxhash64("node"), "homes"))
    return (
        lookup_join(anchored_nodes, shard_counts, ["anchor"])
        .withColumn("home", shard)
        .drop("homes")
    )


def _find_anchor_candidates(
    anchored_nodes: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``home, node, hosts``: each anchor and its targets left after pruning, per shard."""

    def is_candidate_pair(
        node_signatures: pa.Array, anchor_signatures: pa.Array
    ) -> pa.Array:
        signatures = signature_matrix(
            pa.concat_arrays([node_signatures, anchor_signatures])
        )
        rows = np.arange(len(node_signatures))
        return pa.array(
            np.isin(
                rows,
                _filter_candidate_pairs(
                    signatures, rows, rows + len(node_signatures), similarity
                ),
            )
        )

    anchors = nodes.select(
        F.col("node").alias("anchor"), F.col("signature").alias("theirs")
    )
    return (
        lookup_join(anchored_nodes.filter("node != anchor"), anchors, ["anchor"])
        .filter(apply_arrow_udf(is_candidate_pair, "boolean", "signature", "theirs"))
        .groupBy("home", F.col("anchor").alias("node"))
        .agg(F.collect_list("node").alias("hosts"))
    )


def _filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return the indices of the row pairs that match in a band and pass the Bayesian test."""
    remaining = similarity.survivors(signatures, left, right)
    n_bands, band_width = similarity.banding
    matches = (
        signatures[left[remaining], : n_bands * band_width]
        == signatures[right[remaining], : n_bands * band_width]
    )
    return remaining[matches.reshape(-1, n_bands, band_width).all(axis=2).any(axis=1)]


def _find_hot_bucket_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node, family, n_shingles`` for all members of highly fragmented buckets."""
    entries = _explode_bands(members, similarity, "family", "n_shingles")
    hot_buckets = (
        entries.groupBy(*_BUCKET, "family")
        .count()
        .groupBy(_BUCKET)
        .agg((F.sum("count") - F.max("count")).alias("outsiders"))
        .filter(F.col("outsiders") > _FEW_OUTSIDERS)
    )
    return (
        lookup_join(entries, hot_buckets, _BUCKET)
        .select("node", "family", "n_shingles")
        .distinct()
    )


def _assign_cross_cluster_anchors(
    members: DataFrame, prefix_index: DataFrame
) -> DataFrame:
    """Pair each member with every ``anchor`` of its prefix buckets that is in another cluster.

    A bucket's anchor is the node with the highest ratio of ``shareable`` to total shingles.
    """
    entries = prefix_index.join(members, "node")
    shareable_ratio = F.col("shareable") / F.col("n_shingles")
    leader = F.max(F.struct(shareable_ratio, "centrality", "node", "family")).alias(
        "leader"
    )
    leaders = entries.filter("NOT is_passive").groupBy("bucket").agg(leader)
    return (
        lookup_join(entries, leaders, ["bucket"])
        .filter("family != leader.family")
        .select("node", "home", "signature", F.col("leader.node").alias("anchor"))
        .distinct()
    )


def _build_bucket_entries(
    members: DataFrame,
    crowd: DataFrame,
    prefix_index: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return bucket entries with the ``build_prefix_index`` columns plus ``band`` and ``family``.

    Two passive entries are never compared. Hot bucket members (``crowd``) get prefix index buckets,
    and stay in their LSH buckets as passive entries so that other nodes can still match them.
    """
    flagged = members.join(
        crowd.select("node", F.lit(True).alias("in_crowd")), "node", "left"
    )
    flagged = flagged.withColumns(
        {"shareable": F.col("n_shingles"), "is_passive": F.isnotnull("in_crowd")}
    )
    prefix_entries = prefix_index.join(members.select("node", "family"), "node")
    return _explode_bands(
        flagged, similarity, "family", "shareable", "is_passive"
    ).unionByName(
        prefix_entries.withColumn("band", F.lit(_CROWD_BAND)), allowMissingColumns=True
    )


def _split_buckets_into_tiles(
    members: DataFrame, entries: DataFrame, tile_nodes: int
) -> DataFrame:
    """Split each multi-cluster bucket into tiles holding the ``members`` of one or two blocks.

    The bucket's largest cluster, or its passive entries if there are more of them, fill the last
    (inner) blocks, which do not need to be compared with each other.
    """
    n_inner = F.greatest(F.max("count"), F.sum("passive"))
    largest_cluster = F.max(F.struct("count", "family"))["family"]
    mixed_buckets = (
        entries.groupBy(*_BUCKET, "family")
        .agg(F.count("*").alias("count"), F.count_if("is_passive").alias("passive"))
        .groupBy(_BUCKET)
        .agg(
            F.when(F.max("count") == n_inner, largest_cluster).alias("largest"),
            F.ceil((F.sum("count") - n_inner) / tile_nodes).alias("outer_blocks"),
            F.ceil(n_inner / tile_nodes).alias("inner_blocks"),
        )
        .filter("outer_blocks > 0")
    )
    outer_blocks = F.col("outer_blocks")
    inner_blocks = F.col("inner_blocks")
    node_hash = F.xxhash64("node")
    is_inner = F.coalesce(F.col("family") == F.col("largest"), "is_passive")
    block = F.when(is_inner, outer_blocks + F.pmod(node_hash, inner_blocks)).otherwise(
        F.pmod(node_hash, outer_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_inner, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
    )
    filter_cols = ["shareable", "is_passive", "parities"]
    entries_by_node = (
        lookup_join(entries, mixed_buckets, _BUCKET)
        .withColumns({"block": block, "partners": partner_blocks})
        .groupBy("node")
        .agg(
            F.collect_list(F.struct(*_BUCKET, *filter_cols, "block", "partners")).alias(
                "seats"
            )
        )
    )
    member = F.struct(
        "block", "node", "family", "home", "n_shingles", *filter_cols, "signature"
    )
    return (
        members.join(entries_by_node, "node")
        .select("*", F.inline("seats"))
        .withColumn("partner", F.explode("partners"))
        .groupBy(*_BUCKET, F.array_sort(F.array("block", "partner")).alias("tile"))
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .select(
            "band",
            F.col("tile")[0].alias("low"),
            F.col("tile")[1].alias("high"),
            "members",
        )
    )


def _find_tile_candidates(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``home, node, hosts`` for the pairs in each tile that remain after pruning."""

    def prune_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from _iter_tile_candidate_pairs(batch, similarity)

    probes = map_batches(
        tiles, prune_batches, "home bigint, node bigint, hosts array<bigint>"
    )
    targets = F.array_distinct(F.flatten(F.collect_list("hosts")))
    return probes.groupBy("home", "node").agg(targets.alias("hosts"))


def _iter_tile_candidate_pairs(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> Batches:
    """Pair each tile's low-block members with later high-block members and yield unpruned pairs."""
    members, offsets = flatten_lists(tiles["members"])
    block, node, cluster, shard, n_shingles, shareable, is_passive = (
        column.to_numpy(zero_copy_only=False) for column in members.flatten()[:-2]
    )
    parities = parity_matrix(members.field("parities"))
    signatures = signature_matrix(members.field("signature"))
    n_bands, band_width = similarity.banding
    band_keys = signatures[:, : n_bands * band_width].copy().view(f"S{band_width}")

    tile = np.repeat(np.arange(len(tiles)), np.diff(offsets))
    band, low, high = (tiles[name].to_numpy()[tile] for name in ("band", "low", "high"))
    indices = np.arange(len(tile))
    ends = offsets[1:][tile]
    high_starts = ends - np.bincount(tile[block == high], minlength=len(tiles))[tile]
    starts = np.maximum(indices + 1, high_starts)
    pair_counts = np.where(block == low, ends - starts, 0)

    split_points = (
        np.flatnonzero(np.diff(sizes_to_offsets(pair_counts)[:-1] // _PAIRS_AT_ONCE))
        + 1
    )
    for batch in np.split(indices, split_points):
        pairs = np.stack(
            [
                np.repeat(batch, pair_counts[batch]),
                concat_ranges(starts[batch], pair_counts[batch]),
            ]
        )
        max_overlap = shareable[pairs].min(axis=0)
        can_match = similarity.reached_by(
            max_overlap, n_shingles[pairs].sum(axis=0) - max_overlap
        )
        should_compare = (cluster[pairs[0]] != cluster[pairs[1]]) & ~is_passive[
            pairs
        ].all(axis=0)
        pairs = pairs[:, can_match & should_compare]
        # Deduplicate across bands: keep each pair only in its first matching band.
        for band_index, keys in enumerate(band_keys.T):
            pairs = pairs[
                :, (band[pairs[0]] <= band_index) | (keys[pairs[0]] != keys[pairs[1]])
            ]
        total_shingles = n_shingles[pairs].sum(axis=0)
        max_overlap = (total_shingles - hamming_lower_bound(parities, *pairs)) // 2
        pairs = pairs[
            :, similarity.reached_by(max_overlap, total_shingles - max_overlap)
        ]
        probe_idx, target_idx = pairs[
            :, _filter_candidate_pairs(signatures, *pairs, similarity)
        ]
        candidate_pairs = pa.table(
            {
                "home": shard[target_idx],
                "node": node[probe_idx],
                "host": node[target_idx],
            }
        )
        probes = candidate_pairs.group_by(
            ["home", "node"], use_threads=False
        ).aggregate([("host", "list")])
        yield from probes.rename_columns({"host_list": "hosts"}).to_batches()


def _confirmed(
    visits: DataFrame, housed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return probe-to-target ``src, dst`` edges.

    ``visits`` lists each probe's targets per shard; ``housed`` holds each node's shard and text.
    """

    def verify_batches(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        shards = itertools.groupby(rows, itemgetter("home", "sitting"))
        edges = (
            edge
            for _, shard_rows in shards
            for edge in _verify_candidate_pairs(shard_rows, similarity)
        )
        for edge_batch in itertools.batched(edges, _PAIRS_AT_ONCE):
            yield pa.record_batch(list(map(pa.array, zip(*edge_batch))), ["src", "dst"])

    salt_counts = visits.groupBy("home").agg(
        F.ceil(F.count("*") / _HOME_NODES).alias("sittings")
    )
    probes = lookup_join(visits, salt_counts, ["home"])
    salted_probes = lookup_join(probes, housed.drop("home"), ["node"]).withColumn(
        "sitting", F.pmod(F.hash("node"), "sittings")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("sittings") - 1))
    replicated_targets = housed.join(salt_counts, "home").withColumn(
        "sitting", all_salts
    )
    partitioned = (
        replicated_targets.unionByName(salted_probes, allowMissingColumns=True)
        .withColumn("text", F.col("text").cast("binary"))
        .repartition("home", "sitting")
        .sortWithinPartitions("home", "sitting", F.isnotnull("hosts"))
    )
    return map_batches(partitioned, verify_batches, "src bigint, dst bigint")


def _verify_candidate_pairs(
    rows: Iterable[dict], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Buffer a shard's target texts, which must come first, then stream probes and yield matches.

    A probe skips targets it is already connected to through an earlier edge.
    """
    texts, components = {}, {}
    get_shingles = functools.cache(lambda target: similarity.shingles(texts[target]))
    for row in rows:
        node = row["node"]
        if row["hosts"] is None:
            texts[node], components[node] = row["text"], node
            continue
        probe_shingles, matched_labels = similarity.shingles(row["text"]), set()
        for target in row["hosts"]:
            if components[target] not in matched_labels:
                target_shingles = get_shingles(target)
                overlap = len(probe_shingles & target_shingles)
                if similarity.reached_by(
                    overlap, len(probe_shingles) + len(target_shingles) - overlap
                ):
                    matched_labels.add(components[target])
                    yield node, target
        if len(matched_labels) > 1:
            components = {
                target: min(matched_labels) if label in matched_labels else label
                for target, label in components.items()
            }
