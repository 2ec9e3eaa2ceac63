"""Vectorised word splitting and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pedalpost.llm.batches import flatten_bytes, sizes_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# UTF-8 prefixes (all but the last byte) of Latin-1 symbols and of general and CJK punctuation.
_PUNCTUATION_PREFIXES = (b"\xc2", b"\xe2\x80", b"\xe3\x80")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of bytes, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = (
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(chunks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO)

    sizes = ends - starts
    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    chunk_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_chunks(
        starts[span_ids] + chunk_offsets, sizes[span_ids] - chunk_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(tail_counts)[:-1]
    )
    return hashes


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each word n-gram, never crossing text boundaries."""
    positions = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - n + 1, 0))
    combined = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for step in range(n):
        combined *= _FIRST_MULTIPLIER
        combined += hashes[step : step + len(combined)]
    return positions, mix64(combined[positions])


class WordSpans(NamedTuple):
    """Byte spans of the words in ``data``. Text ``i`` has spans ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.LargeBinaryArray:
        """Return the bytes of each word."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def split_on_whitespace(texts: pa.Array | pa.ChunkedArray) -> WordSpans:
    """Split texts on ASCII whitespace without normalising the words."""
    data, offsets = flatten_bytes(texts)
    return _mask_to_word_spans(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def split_normalized_words(texts: pa.Array) -> WordSpans:
    """Lowercase texts and split them on whitespace and punctuation."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    word_mask = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    for prefix in _PUNCTUATION_PREFIXES:
        positions = np.flatnonzero(data == prefix[0])
        positions = positions[data[positions + len(prefix) - 1] == prefix[-1]]
        word_mask[positions[:, None] + np.arange(len(prefix) + 1)] = False
    return _mask_to_word_spans(data, offsets, word_mask)


def _mask_to_word_spans(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> WordSpans:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))
