"""Document fingerprinting with locally consistent parsing.

A text's bytes are grouped into short phrases, which are grouped recursively up to a single root.
Deterministic coin tossing (Cole and Vishkin, 1986) picks each boundary from only a few neighbouring
symbols, and each phrase is identified by a hash of its children. A substring therefore yields the
same phrase hashes at any offset, except for a few at either end of each level.

A fingerprint is the root hash plus the smallest phrase hashes, in hex: ``<root>:<sample>``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpost.llm.batches import (
    Batches,
    apply_arrow_udf,
    flatten_bytes,
    map_batches,
    concat_ranges,
)
from pedalpost.llm.corpus import select_and_cast
from pedalpost.llm.words import hash_spans, mix64

SAMPLE_SIZE = 64

# Shorter phrases are common to any two texts in the same language.
MIN_PHRASE_BYTES = 8

# Four rounds reduce 64-bit hashes to six labels, so a phrase has at most 12 children.
_COIN_TOSS_ROUNDS = 4


class ParseLevel(NamedTuple):
    """One parse tree level for a batch: each symbol's hash and start offset, in text order."""

    names: np.ndarray
    starts: np.ndarray
    opens_text: np.ndarray


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a full text of any length, treating null as empty.

    The result depends only on the text, so identical texts have identical fingerprints.
    """
    return apply_arrow_udf(_compute_fingerprints, "string", text)


def likeness(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    The result is 1 for identical texts (including empty ones), near 0 for unrelated texts, and
    null if either fingerprint is null.
    """
    left_sample, right_sample = (
        F.regexp_extract_all(F.substring_index(col, ":", -1), F.lit(".{8}"), 0)
        for col in (left, right)
    )
    union_sample = F.slice(
        F.sort_array(F.array_union(left_sample, right_sample)), 1, SAMPLE_SIZE
    )
    intersection = F.array_intersect(
        F.array_intersect(left_sample, right_sample), union_sample
    )
    jaccard = F.try_divide(F.array_size(intersection), F.array_size(union_sample))
    return F.coalesce(jaccard, (left == right).cast("double"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, fingerprint`` for every row, including duplicates and rows with null ids."""
    texts = select_and_cast(docs, doc_id="bigint", text="string")
    return texts.select("doc_id", fingerprint("text").alias("fingerprint"))


def phrase_signatures(docs: DataFrame, min_bytes: int = 64) -> DataFrame:
    """Return ``doc_id, level, start, n_bytes, name`` for every phrase of at least ``min_bytes``.

    Group by ``name``, the phrase hash, to find shared passages at any offset. Null or empty text
    yields no phrases.
    """

    def extract_phrases(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            reached_root = np.zeros(len(batch), bool)
            for height, level in enumerate(iter_parse_levels(data, offsets), 1):
                phrases = _select_long_phrases(level, offsets, min_bytes)
                rows, starts, sizes, hashes = [
                    col[~reached_root[phrases[0]]] for col in phrases
                ]
                reached_root[rows] = sizes == np.diff(offsets)[rows]
                columns = [np.full(len(rows), height), starts - offsets[rows], sizes]
                yield pa.record_batch(
                    [batch["doc_id"].take(rows), *columns, hashes.view(np.int64)],
                    ["doc_id", "level", "start", "n_bytes", "name"],
                )

    schema = "doc_id bigint, level bigint, start bigint, n_bytes bigint, name bigint"
    return map_batches(
        select_and_cast(docs, doc_id="bigint", text="string"), extract_phrases, schema
    )


def iter_parse_levels(data: np.ndarray, offsets: np.ndarray) -> Iterator[ParseLevel]:
    """Yield the parse levels of the texts in ``data`` bottom-up, ending with one root per text.

    Once a text is reduced to its root, its hash stays the same in all later levels.
    """
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    level = ParseLevel(data, np.arange(len(data), dtype=np.int32), is_text_start[:-1])
    while True:
        level = _hash_phrases(level)
        yield level
        if level.opens_text.all():
            return


def _hash_phrases(level: ParseLevel) -> ParseLevel:
    """Hash each phrase's symbols to build the next level; a single-child phrase keeps its hash."""
    symbols = level.names
    starts = np.flatnonzero(_find_phrase_starts(level))
    ends = np.append(starts, len(symbols))[1:]
    if symbols.itemsize == 1:
        hashes = hash_spans(symbols, starts, ends)
    else:
        hashes = np.add.reduceat(
            mix64(symbols + concat_ranges(0, ends - starts).view(np.uint64)), starts
        )
        np.copyto(hashes, symbols[starts], where=ends - starts == 1)
    return ParseLevel(hashes, level.starts[starts], level.opens_text[starts])


def _find_phrase_starts(level: ParseLevel) -> np.ndarray:
    """Mark a phrase start at each local maximum of the labels, except next to a text boundary.

    Coin tossing requires adjacent symbols to differ, so a run of equal symbols gets one label.
    """
    is_run_start = level.opens_text.copy()
    is_run_start[1:] |= level.names[1:] != level.names[:-1]
    labels = level.names[is_run_start]
    is_text_start = level.opens_text[is_run_start]
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _deterministic_coin_toss(labels, is_text_start)
    is_local_max = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= is_local_max & ~is_text_start[:-2] & ~is_text_start[2:]
    is_phrase_start = np.zeros_like(is_run_start)
    is_phrase_start[is_run_start] = is_boundary
    return is_phrase_start


def _deterministic_coin_toss(
    labels: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Relabel each symbol by the index and value of the lowest bit differing from the previous."""
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[is_text_start] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)


def _select_long_phrases(
    level: ParseLevel, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, size and hash of each phrase of at least ``min_bytes``."""
    sizes = np.diff(level.starts, append=offsets[-1])
    long_indices = np.flatnonzero(sizes >= min_bytes)
    starts = level.starts[long_indices]
    rows = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    return rows, starts, sizes[long_indices], level.names[long_indices]


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    packed_keys = []
    for level in iter_parse_levels(data, offsets):
        rows, _, _, hashes = _select_long_phrases(level, offsets, MIN_PHRASE_BYTES)
        packed_keys.append(rows << 32 | (hashes >> 32).view(np.int64))
    roots = np.zeros(len(texts), np.uint64)
    roots[np.diff(offsets) > 0] = mix64(level.names)

    sorted_keys = np.sort(np.concatenate(packed_keys))
    sorted_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) != 0]
    row_starts = np.searchsorted(sorted_keys, np.arange(1, len(texts)) << 32)
    samples = (
        hashes[:SAMPLE_SIZE].tobytes()
        for hashes in np.split(sorted_keys.astype(">u4"), row_starts)
    )
    fingerprints = [
        f"{root:016x}:{sample.hex()}" for root, sample in zip(roots.tolist(), samples)
    ]
    return pa.array(fingerprints, pa.string())
