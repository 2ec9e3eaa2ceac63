"""MinHash signatures and a sequential Bayesian test for pruning candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012), using the variant that verifies the remaining pairs exactly.
"""

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from pedalpost.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    concat_ranges,
)
from pedalpost.llm.words import hash_ngrams, mix64, split_on_whitespace

Counts = int | np.ndarray | Column

# Signatures store one byte per MinHash value and are compared in batches of bytes.
SIGNATURE_BYTES = 288
_BATCH_SIZE = 32

_MULTIPLIERS = mix64(np.arange(SIGNATURE_BYTES, dtype=np.uint64)).astype(np.uint32) | 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and false negative tolerance for near-duplicate detection.

    Texts are compared by the Jaccard similarity of their shingle sets. Words are split on ASCII
    whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` yields a single shingle
    of all its words. ``miss_probability`` applies separately to LSH banding and to pruning.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6

    @cached_property
    def banding(self) -> tuple[int, int]:
        """LSH band count and width: the widest that meet ``miss_probability`` at the threshold."""
        for band_width in range(_BATCH_SIZE, 0, -1):
            for n_bands in range(1, SIGNATURE_BYTES // band_width + 1):
                if (1 - self.threshold**band_width) ** n_bands <= self.miss_probability:
                    return n_bands, band_width
        raise ValueError("the threshold is too low for this miss probability")

    @cached_property
    def matches_needed(self) -> dict[int, int]:
        """Minimum matches a pair needs to avoid pruning, keyed by the number of bytes compared.

        Under a uniform prior, the posterior probability that m matches in n come from a similarity
        at or above the threshold t is P(Binomial(n + 1, t) <= m). The probability that a pair
        exactly at t has so few matches is at most 1 / (1 - t) times that. The error budget is split
        evenly across batches.
        """
        threshold, min_matches = self.threshold, {}
        error_budget = (
            self.miss_probability * (1 - threshold) * _BATCH_SIZE / SIGNATURE_BYTES
        )
        for n_compared in range(_BATCH_SIZE, SIGNATURE_BYTES + 1, _BATCH_SIZE):
            posterior = itertools.accumulate(
                math.comb(n_compared + 1, m)
                * threshold**m
                * (1 - threshold) ** (n_compared + 1 - m)
                for m in range(n_compared)
            )
            min_matches[n_compared] = sum(bound <= error_budget for bound in posterior)
        return min_matches

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def reached_by(
        self, overlap: Counts, union_size: Counts
    ) -> bool | np.ndarray | Column:
        """Return whether ``overlap / union_size`` meets the threshold, using integer arithmetic."""
        numerator, denominator = self._ratio
        return denominator * overlap >= numerator * union_size

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the full set of shingles of a UTF-8 text."""
        words = text.lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def hashed_shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return a 64-bit hash of every shingle in each text, including duplicates."""
        hashes, offsets = self._shingle_hashes(texts)
        return list_array(hashes.view(np.int64), offsets)

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Return ``n_shingles`` and the MinHash ``signature`` of each text."""
        hashes, offsets = self._shingle_hashes(texts)
        shingle_counts = [
            _count_distinct(hashes[start:end])
            for start, end in itertools.pairwise(offsets)
        ]
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        values = hashes.astype(np.uint32) | 1
        min_hashes = np.zeros((SIGNATURE_BYTES, len(texts)), np.uint64)
        for row, multiplier in zip(min_hashes, _MULTIPLIERS):
            row[non_empty] = np.minimum.reduceat(values * multiplier, starts)
        signatures = mix64(min_hashes).astype(np.uint8).T.ravel()
        packed = binary_array(signatures, SIGNATURE_BYTES * np.arange(len(texts) + 1))
        fields = [pa.array(shingle_counts, pa.int64()), packed]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "signature"])

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the row pairs that pass the Bayesian test after every batch."""
        remaining = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for n_compared, min_matches in self.matches_needed.items():
            batch = signatures[:, n_compared - _BATCH_SIZE : n_compared]
            matches += np.count_nonzero(
                batch[left[remaining]] == batch[right[remaining]], axis=1
            )
            remaining = remaining[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return remaining

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_on_whitespace(pc.ascii_lower(texts))
        word_counts = np.diff(words.offsets)
        padded_offsets = sizes_to_offsets(
            np.where(word_counts > 0, np.maximum(word_counts, self.shingle_words), 0)
        )
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
        positions, hashes = hash_ngrams(padded, padded_offsets, self.shingle_words)
        return hashes, np.searchsorted(positions, padded_offsets)


def signature_matrix(signatures: pa.Array) -> np.ndarray:
    """Return a byte matrix with one row per signature."""
    return flatten_bytes(signatures)[0].reshape(-1, SIGNATURE_BYTES)


def _count_distinct(hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(hashes)
    return len(sorted_hashes) - np.count_nonzero(
        sorted_hashes[1:] == sorted_hashes[:-1]
    )
