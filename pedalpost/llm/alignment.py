"""Smith-Waterman local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

# Scores for a matching word, a substitution, and an insertion or deletion.
MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1


class Alignment(NamedTuple):
    """The best alignment score and its word span ``[first, end)`` in the passage."""

    score: int
    first: int
    end: int


def align(query: np.ndarray, passage: np.ndarray, min_score: float) -> Alignment | None:
    """Return the best local alignment if it scores at least ``min_score``.

    Memory is linear in the longer sequence. Ties go to an alignment that ends earliest.
    """
    passage_words = set(passage.tolist())
    if MATCH_SCORE * sum(word in passage_words for word in query.tolist()) < min_score:
        return None
    score, query_end, end = _find_best_cell(query, passage)
    if score < min_score:
        return None
    _, _, length = _find_best_cell(query[:query_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return ``(score, row, column)`` for the best cell of the scoring matrix.

    Rows are vectorised along the longer sequence; gaps within a row use a cumulative maximum.
    """
    if len(query) > len(passage):
        score, column, row = _find_best_cell(passage, query)
        return score, row, column
    gap_scores = GAP_SCORE * np.arange(len(passage) + 1)
    scores = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row, word in enumerate(query, 1):
        diagonal = scores[:-1] + np.where(passage == word, MATCH_SCORE, MISMATCH_SCORE)
        scores[1:] = np.maximum(np.maximum(diagonal, scores[1:] + GAP_SCORE), 0)
        scores = np.maximum.accumulate(scores - gap_scores) + gap_scores
        column = int(scores.argmax())
        if scores[column] > best[0]:
            best = (int(scores[column]), row, column)
    return best
