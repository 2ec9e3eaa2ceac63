"""Removing passages that occur in an earlier document, using a count-min sketch as a prefilter.

The corpus is hash-partitioned once into blocks of a few megabytes. A sketch small enough to
broadcast would saturate on a large corpus, so this one has as many shards as there are blocks and
is never collected:

1. Each block sketches its word windows and sends every shard its slice, in sparse form.
2. Each shard merges its slices and flags the entries that are estimated to repeat.
   A count-min sketch never underestimates, so no repeated window is missed.
3. Each block sends only those candidates, as 128-bit digests of their words, for exact grouping.
4. Each block receives flags for the candidates found in an earlier document, and removes them.

A block sends a window at most twice, so even a passage in every document causes no shard skew.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pedalpost.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
)
from pedalpost.llm.corpus import estimate_partition_count, select_and_cast
from pedalpost.llm.words import hash_ngrams, split_on_whitespace
from pedalpost.session import SHUFFLE_PARTITIONS_KEY

# A window's counters, one per sketch row, lie in one narrow column of a shard. A 32-bit code can
# therefore address them all: the high bits select the column, and five bits per row the counter.
_SKETCH_ROWS = 3
_COUNTER_BITS = 5

_MAX_BLOCKS_PER_TASK = 64

_CANDIDATE_DTYPE = np.dtype([("digest", np.uint64, 2), ("doc_id", np.int64)])
_SLICE_SCHEMA = "block int, shard int, entries binary"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, removed array<array<long>>, text string"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also occurs under a smaller doc_id.

    Returns ``doc_id, n_words, n_removed, removed, text`` for every row. ``removed`` lists
    half-open ``[start, end]`` ranges of word indices, and ``text`` is the remaining words joined by
    single spaces. Words are split on ASCII whitespace and compared without normalisation, always
    against the original input.

    A null text has no words. Repeats within a text, and between rows with the same id, are kept.
    Null ids sort last. A very long text only makes its block larger.
    """
    texts = select_and_cast(docs, doc_id="bigint", text="string")
    n_blocks = estimate_partition_count(texts, block_bytes)
    shuffle_partitions = int(docs.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    n_tasks = min(n_blocks, max(shuffle_partitions, n_blocks // _MAX_BLOCKS_PER_TASK))

    def group_by(rows: DataFrame, partition_col: str) -> GroupedData:
        return rows.repartitionById(n_tasks, partition_col).groupBy(partition_col)

    def build_sketch(rows: pa.Table) -> pa.Table:
        return _Block(rows, window, n_blocks).sketch()

    def find_candidates(rows: pa.Table, estimates: pa.Table) -> pa.Table:
        return _DuplicateCandidates(_Block(rows, window, n_blocks), estimates).slices()

    def deduplicate(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(rows, window, n_blocks)
        candidates = _DuplicateCandidates(block, responses.filter(~pc.field("exact")))
        return block.without(candidates.copies(responses.filter(pc.field("exact"))))

    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    blocks = group_by(texts.withColumn("block", block_id), "block")
    sketches = blocks.applyInArrow(build_sketch, _SLICE_SCHEMA)
    estimates = group_by(sketches, "shard").applyInArrow(
        _flag_candidate_duplicates, _SLICE_SCHEMA
    )
    digests = blocks.cogroup(group_by(estimates, "block")).applyInArrow(
        find_candidates, _SLICE_SCHEMA
    )
    exact_flags = group_by(digests, "shard").applyInArrow(
        _flag_later_occurrences, _SLICE_SCHEMA
    )
    responses = estimates.withColumn("exact", F.lit(False)).union(
        exact_flags.withColumn("exact", F.lit(True))
    )
    return blocks.cogroup(group_by(responses, "block")).applyInArrow(
        deduplicate, _RESULT_SCHEMA
    )


def estimate_counts(codes: np.ndarray) -> np.ndarray:
    """Add 32-bit codes to one shard of the sketch, and return the count-min estimate for each."""
    column = codes >> (_SKETCH_ROWS * _COUNTER_BITS) << _COUNTER_BITS
    estimates = np.full(len(codes), len(codes))
    for row in range(_SKETCH_ROWS):
        counters = column + (codes >> (row * _COUNTER_BITS)) % (1 << _COUNTER_BITS)
        np.minimum(estimates, np.bincount(counters)[counters], out=estimates)
    return estimates


def _flag_candidate_duplicates(slices: pa.Table) -> pa.Table:
    data, offsets = flatten_bytes(slices["entries"])
    return _build_flag_response(
        slices, estimate_counts(data.view(np.uint32)) > 1, offsets // 4
    )


def _flag_later_occurrences(slices: pa.Table) -> pa.Table:
    data, offsets = flatten_bytes(slices["entries"])
    entries = data.view(_CANDIDATE_DTYPE)
    group_ids, first_occurrences = _group_by_digest(
        entries["digest"], entries["doc_id"]
    )
    is_later = entries["doc_id"] > first_occurrences["doc_id"][group_ids]
    return _build_flag_response(slices, is_later, offsets // _CANDIDATE_DTYPE.itemsize)


def _group_by_digest(
    digests: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group id of each digest, and each group's digest with its smallest doc_id."""
    buffers = [None, pa.py_buffer(digests.tobytes())]
    encoded = pa.Array.from_buffers(
        pa.binary(16), len(doc_ids), buffers
    ).dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), 2**63 - 1)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    first_occurrences = np.empty(len(min_doc_ids), _CANDIDATE_DTYPE)
    first_occurrences["digest"][group_ids], first_occurrences["doc_id"] = (
        digests,
        min_doc_ids,
    )
    return group_ids, first_occurrences


def _build_flag_response(
    slices: pa.Table, flags: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Return the slices with each entry replaced by its flag."""
    return slices.select(["block", "shard"]).append_column(
        "entries", binary_array(flags, offsets)
    )


def _collect_flags(responses: pa.Table) -> np.ndarray:
    """Return the flags for a block's entries, in the order the entries were sent."""
    return flatten_bytes(responses.sort_by("shard")["entries"])[0].view(bool)


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(list_array(words, offsets), pa.scalar(b" ", words.type))


class _Block:
    """The word windows of one block, identical on every pass regardless of input row order."""

    def __init__(self, rows: pa.Table, window: int, n_shards: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.window, self.shards = window, n_shards
        self.words = split_on_whitespace(self.rows["text"])
        self.places, hashes = hash_ngrams(
            self.words.hashes(), self.words.offsets, window
        )
        # The high 32 bits hold the shard id, and the low 32 bits hold the code.
        self.cells = hashes % np.uint64(n_shards << 32)

    def sketch(self) -> pa.Table:
        """Return the block's local sketch as one slice of codes per shard."""
        cells = np.sort(self.cells)
        cells = cells[self._first_two(cells)]
        return self.slices(cells >> 32, cells.astype(np.uint32))

    def estimated_repeats(self, estimates: pa.Table) -> np.ndarray:
        """Return the start positions of windows that the merged sketch counts more than once."""
        order = np.argsort(self.cells)
        entry_indices = np.cumsum(self._first_two(self.cells[order])) - 1
        return self.places[np.sort(order[_collect_flags(estimates)[entry_indices]])]

    def slices(self, sorted_shards: np.ndarray, entries: np.ndarray) -> pa.Table:
        """Pack entries into one row per shard."""
        shards, sizes = np.unique(sorted_shards.astype(np.int32), return_counts=True)
        block = pa.repeat(self.rows["block"][0], len(shards))
        packed = binary_array(entries, sizes_to_offsets(sizes))
        return pa.table({"block": block, "shard": shards, "entries": packed})

    def without(self, window_starts: np.ndarray) -> pa.Table:
        """Return the block's result rows, with the windows at ``window_starts`` removed."""
        offsets = self.words.offsets
        coverage_deltas = np.zeros(offsets[-1] + 1, np.int32)
        coverage_deltas[window_starts] += 1
        coverage_deltas[window_starts + self.window] -= 1
        keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
        output_offsets = sizes_to_offsets(keep_mask)[offsets]
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - output_offsets),
                "removed": self._covered_ranges(window_starts),
                "text": _join_words(
                    self.words.strings().filter(keep_mask), output_offsets
                ).cast(pa.string()),
            }
        )

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each word position."""
        return np.searchsorted(self.words.offsets, positions, "right") - 1

    def _covered_ranges(self, window_starts: np.ndarray) -> pa.Array:
        rows = self.row_of(window_starts)
        word_indices = window_starts - self.words.offsets[rows]
        breaks = np.ones(len(window_starts) + 1, bool)
        breaks[1:-1] = (np.diff(window_starts) > self.window) | (np.diff(rows) > 0)
        bounds = np.column_stack(
            [word_indices[breaks[:-1]], word_indices[breaks[1:]] + self.window]
        )
        ranges = list_array(bounds.ravel(), 2 * np.arange(len(bounds) + 1))
        return list_array(
            ranges, np.searchsorted(rows[breaks[:-1]], np.arange(len(self.rows) + 1))
        )

    @staticmethod
    def _first_two(sorted_cells: np.ndarray) -> np.ndarray:
        """Return a mask of each cell's first two occurrences, which suffice to detect a repeat."""
        mask = np.ones(len(sorted_cells), bool)
        mask[2:] = sorted_cells[2:] != sorted_cells[:-2]
        return mask


class _DuplicateCandidates:
    """The windows of a block that are estimated to repeat, grouped exactly within the block."""

    def __init__(self, block: _Block, estimates: pa.Table):
        self.block = block
        self.places = block.estimated_repeats(estimates)
        doc_ids = block.rows["doc_id"].fill_null(2**63 - 1).to_numpy()
        self.doc_ids = doc_ids[block.row_of(self.places)]
        self.group, self.firsts = _group_by_digest(self._digests(), self.doc_ids)
        self.shards = self.firsts["digest"][:, 0] % np.uint64(block.shards)
        self.order = np.argsort(self.shards, kind="stable")

    def slices(self) -> pa.Table:
        """Return each distinct window digest with its smallest doc_id in this block, by shard."""
        return self.block.slices(self.shards[self.order], self.firsts[self.order])

    def copies(self, exact_flags: pa.Table) -> np.ndarray:
        """Return the start positions of windows that occur in an earlier document of any block."""
        is_remote_duplicate = np.empty(len(self.order), bool)
        is_remote_duplicate[self.order] = _collect_flags(exact_flags)
        is_local_duplicate = self.doc_ids > self.firsts["doc_id"][self.group]
        return self.places[is_local_duplicate | is_remote_duplicate[self.group]]

    def _digests(self) -> np.ndarray:
        words = self.block.words
        text = _join_words(words.strings(), words.offsets[[0, -1]])[0].as_py()
        starts = sizes_to_offsets(words.ends - words.starts + 1)
        ends = starts[self.places + self.block.window] - 1
        spans = zip(starts[self.places].tolist(), ends.tolist())
        digests = (xxhash.xxh3_128_digest(text[start:end]) for start, end in spans)
        return np.fromiter(digests, "S16", len(ends)).view(np.uint64).reshape(-1, 2)
