"""Partitioning similar texts by their rarest shingles, without losing any near-duplicate pairs.

Signatures cannot distinguish a pair just below the threshold from one that meets it, but exact
counts can. With all shingles in one global order, rarest first, the overlap of two texts is at most
the number of shingles either has from their first common shingle on. They therefore only need to be
compared at that shingle, and only if this bound can meet the threshold. These are the prefix and
positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).

For candidate pairs, *parity bitmaps* give a lower bound on the number of differing shingles, as in
Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations"
(2020).
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalpost.llm.batches import (
    apply_arrow_udf,
    binary_array,
    flatten_bytes,
    flatten_lists,
)
from pedalpost.llm.minhash import SimilarityConfig
from pedalpost.operators.joins import lookup_join
from pedalpost.workspace import checkpoint_iteration, materialize

# The sizes of the texts in one size class differ by less than this factor.
_SIZE_GROWTH_FACTOR = 1.03
_PARITY_BYTES = 256


def build_prefix_index(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map ``node, family, n_shingles, text`` to ``node, bucket, shareable, is_passive, parities``.

    Any two near-duplicates from different families share a bucket in which at most one is passive,
    and in which both ``shareable`` values are upper bounds on their shingle overlap.
    """
    prefixes = materialize(_compute_prefixes(candidates, similarity))
    size = F.col("n_shingles")
    max_overlap = F.col("shareable")
    text_size_class = F.floor(F.log(_SIZE_GROWTH_FACTOR, size))
    # A pair is bucketed by the size class of its smaller text, whose overlap bound must be high
    # enough to match a text of its own size.
    can_be_smaller = similarity.reached_by(max_overlap, 2 * size - max_overlap)
    size_classes = (
        prefixes.filter(can_be_smaller)
        .groupBy("bundle", text_size_class.alias("size_class"))
        .agg(
            F.min(size).alias("least_size"), F.max(max_overlap).alias("most_shareable")
        )
    )
    max_pair_overlap = F.least(max_overlap, "most_shareable")
    bucket_assignments = (
        lookup_join(prefixes, size_classes, ["bundle"])
        .filter(F.col("size_class") <= text_size_class)
        .filter(
            similarity.reached_by(
                max_pair_overlap, size + F.col("least_size") - max_pair_overlap
            )
        )
        .select(
            F.xxhash64("bundle", "size_class").alias("bucket"),
            "node",
            "shareable",
            ((F.col("size_class") < text_size_class) | ~can_be_smaller).alias(
                "is_passive"
            ),
        )
    )
    parities = candidates.select(
        "node", _compute_parity_bitmap(similarity).alias("parities")
    )
    return checkpoint_iteration(prefixes, bucket_assignments.join(parities, "node"))


def parity_matrix(parities: pa.Array) -> np.ndarray:
    """Return a matrix with one column of 64-bit words per text. A null bitmap becomes all zeros."""
    data, _ = flatten_bytes(parities.fill_null(bytes(_PARITY_BYTES)))
    return data.view(np.uint64).reshape(-1, _PARITY_BYTES // 8).T.copy()


def hamming_lower_bound(
    parities: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the number of differing shingles for each pair of bitmap columns."""
    distances = np.zeros(len(left), np.int64)
    for words in parities:
        distances += np.bitwise_count(words[left] ^ words[right])
    return distances


def _compute_parity_bitmap(similarity: SimilarityConfig) -> Column:
    """Build a bitmap by toggling one bit per distinct shingle of ``text``.

    Shared shingles cancel out when two bitmaps are XORed.
    """

    def build_bitmaps(texts: pa.Array) -> pa.Array:
        hashes, offsets = flatten_lists(similarity.hashed_shingles(texts))
        hashes = hashes.to_numpy()
        n_bits = 8 * _PARITY_BYTES
        bitmaps = np.zeros((len(texts), _PARITY_BYTES), np.uint8)
        for bitmap, (start, end) in zip(bitmaps, itertools.pairwise(offsets)):
            toggle_counts = np.bincount(
                np.unique(hashes[start:end]) % n_bits, minlength=n_bits
            )
            bitmap[:] = np.packbits(toggle_counts % 2)
        return binary_array(bitmaps.ravel(), _PARITY_BYTES * np.arange(len(texts) + 1))

    return apply_arrow_udf(build_bitmaps, "binary", "text")


def _compute_prefixes(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``node, n_shingles, bundle, shareable`` for the bundles that pass the prefix filter.

    Shingles with a similar frequency and the same minimum node form a *bundle*, so a shared passage
    takes few rows regardless of its length. Shingles that occur in only one family are dropped.
    """
    hashes = apply_arrow_udf(similarity.hashed_shingles, "array<bigint>", "text")
    node_shingles = candidates.select(
        "node",
        "family",
        "n_shingles",
        F.explode(F.array_distinct(hashes)).alias("shingle"),
    )
    bundles = (
        node_shingles.groupBy("shingle")
        .agg(
            F.floor(F.log2(F.count("*"))).alias("frequency"),
            F.min("node").alias("holder"),
            (F.min("family") != F.max("family")).alias("crosses"),
        )
        .filter("crosses")
    )
    suffix_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), F.desc("holder")
    )
    return (
        lookup_join(node_shingles, bundles, ["shingle"])
        .groupBy("node", "n_shingles", "frequency", "holder")
        .count()
        .withColumn("shareable", F.sum("count").over(suffix_window))
        .filter(similarity.reached_by(F.col("shareable"), F.col("n_shingles")))
        .withColumn("bundle", F.xxhash64("frequency", "holder"))
        .select("node", "n_shingles", "bundle", "shareable")
    )
