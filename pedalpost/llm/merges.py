"""Apply BPE merges to pre-tokenized pieces: lowest-ranked adjacent pair first, leftmost on ties."""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from pedalpost.llm.batches import flatten_bytes, list_array, sizes_to_offsets

_NO_MERGE = np.iinfo(np.int32).max

# Vectorized merging is quadratic in piece length, so it is only used for short pieces.
_SHORT_PIECE_BYTES = 32


class MergeTable:
    """BPE merge rules derived from token ranks. The ranks must cover all 256 byte values."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), dtype=np.int64)
        self._merged = np.array([*pair_ranks.values(), _NO_MERGE])

    def encode(self, pieces: list[bytes]) -> pa.ListArray:
        """Return the token ids of each piece. A piece already in the vocabulary is not split."""
        data, offsets = flatten_bytes(pa.array(pieces, pa.large_binary()))
        # Each piece's ids are written starting at its byte offset; unused slots stay -1.
        ids = np.full(len(data), -1, np.int32)
        ids[offsets[:-1]] = [self._ranks.get(piece, -1) for piece in pieces]
        needs_merge = ids[offsets[:-1]] < 0
        is_long = np.diff(offsets) > _SHORT_PIECE_BYTES
        for index in np.flatnonzero(needs_merge & is_long):
            piece_ids = self._merge_one(pieces[index])
            ids[offsets[index] : offsets[index] + len(piece_ids)] = piece_ids
        short_mask = needs_merge & ~is_long
        self._merge_side_by_side(
            data, offsets[:-1][short_mask], np.diff(offsets)[short_mask], ids
        )
        return list_array(ids[ids >= 0], sizes_to_offsets(ids >= 0)[offsets])

    def _merge_side_by_side(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge pieces with equal token counts as a matrix, removing one column per merge step."""
        offsets = starts[:0]
        tokens = np.empty((0, sizes.max(initial=0)), np.int64)
        for size in range(tokens.shape[1], 1, -1):
            new_offsets = starts[sizes == size]
            columns = np.arange(size)
            offsets = np.concatenate([offsets, new_offsets])
            tokens = np.concatenate(
                [tokens, self._byte_ids[data[new_offsets[:, None] + columns]]]
            )
            pairs = tokens[:, :-1] << 32 | tokens[:, 1:]
            pair_ranks = self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(
                pairs.shape
            )
            rows = np.arange(len(tokens))
            best_cols = pair_ranks.argmin(axis=1)
            can_merge = pair_ranks[rows, best_cols] != _NO_MERGE
            ids[offsets[~can_merge, None] + columns] = tokens[~can_merge]
            tokens[rows, best_cols] = pair_ranks[rows, best_cols]
            compacted = np.where(
                columns[:-1] <= best_cols[:, None], tokens[:, :-1], tokens[:, 1:]
            )
            offsets = offsets[can_merge]
            tokens = compacted[can_merge]

    def _merge_one(self, piece: bytes) -> list[int]:
        """Merge a single piece using a min-heap, in O(n log n) time."""
        size, get_rank = len(piece), self._ranks.get
        # The token starting at ``i`` ends at ``next_pos[i]``; -1 means it has been merged away.
        next_pos = [*range(1, size + 1), -1]
        prev_pos = list(range(-1, size))
        pairs = (
            (get_rank(piece[start : start + 2]), start, start + 2)
            for start in range(size - 1)
        )
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_pos[start]
            if next_pos[middle] != end:
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
            if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_pos[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, next_pos[end]))
        return [
            get_rank(piece[start:end]) for start, end in enumerate(next_pos) if end > 0
        ]
