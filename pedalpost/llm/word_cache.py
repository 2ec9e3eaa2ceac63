"""Word-level token cache that avoids re-tokenising repeated words.

GPT-style pre-tokenisers always split at the last space before a visible character and at
punctuation that follows a letter. The span between two such boundaries has the same token IDs
regardless of context, and most spans repeat, so they cache well.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pedalpost.llm.batches import binary_array, flatten_bytes, list_array
from pedalpost.llm.words import hash_spans

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_VISIBLE = (np.arange(256) > ord(" ")) & ~np.isin(
    np.arange(256), _UNICODE_SPACE_LEAD_BYTES
)
_IS_PUNCTUATION = np.isin(np.arange(256), list(b"\n!,.:;?"))


def is_space_before_word(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of the spaces that immediately precede a visible character."""
    mask = np.zeros(len(data), bool)
    mask[:-1] = (data[:-1] == ord(" ")) & _IS_VISIBLE.take(data[1:])
    return mask


class WordCache:
    """Text encoder that caches ``encode_words``, which maps each word to its 32-bit token IDs.

    The cache is direct-mapped: each word hashes to one of ``slots`` slots and is compared byte for
    byte with the stored word to detect collisions. It is cleared once it exceeds ``max_bytes``.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.BinaryArray], pa.ListArray],
        slots: int = 1 << 22,
        max_bytes: int = 64 << 20,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._entry_in_slot = np.zeros(slots, np.int32)
        self._words = _BinaryBuffer()
        self._ids = _BinaryBuffer()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, or an empty list for a null text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.append(is_space_before_word(data), True)
        is_boundary[1:-1] |= (data[:-1] - ord("a") < 26) & _IS_PUNCTUATION.take(
            data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        dict_encoded = binary_array(data, boundaries).dictionary_encode()
        entries = self._entries(dict_encoded.dictionary)
        ids, id_offsets = flatten_bytes(
            self._ids.take(entries).take(dict_encoded.indices)
        )
        return list_array(
            ids.view(np.int32), id_offsets[np.searchsorted(boundaries, offsets)] // 4
        )

    def _entries(self, words: pa.BinaryArray) -> np.ndarray:
        if self._words.size + self._ids.size > self._max_bytes:
            self._words, self._ids, self._entry_in_slot[:] = (
                _BinaryBuffer(),
                _BinaryBuffer(),
                0,
            )
        data, offsets = flatten_bytes(words)
        slots = hash_spans(data, offsets[:-1], offsets[1:]) % len(self._entry_in_slot)
        entries = self._entry_in_slot[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        if len(misses):
            new_words = words.take(misses)
            ids = self._encode_words(new_words)
            self._ids.add(binary_array(ids.values.to_numpy(), ids.offsets.to_numpy()))
            self._entry_in_slot[slots[misses]] = entries[misses] = self._words.add(
                new_words
            )
        return entries


class _BinaryBuffer:
    """Append-only buffer of binary values. Entry 0 is an empty sentinel that matches no word."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = bytearray(8)

    @property
    def size(self) -> int:
        return len(self._data) + len(self._offsets)

    def add(self, values: pa.BinaryArray) -> np.ndarray:
        start_index, (data, offsets) = len(self._offsets) // 4 - 1, flatten_bytes(
            values
        )
        self._offsets += (offsets[1:] + len(self._data)).astype(np.int32).tobytes()
        self._data += data.tobytes()
        return start_index + np.arange(len(values))

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        values = pa.Array.from_buffers(
            pa.binary(), len(self._offsets) // 4 - 1, buffers
        )
        return values.take(indices)
