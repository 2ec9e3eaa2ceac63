"""A small convolutional text classifier, based on Kim (2014), trained with numpy.

A word's embedding is the sum of three rows of a hashed embedding table: two for the word, so that a
single hash collision cannot make two words identical, and one for its prefix, which related words
share. Filters of several widths are convolved with the embeddings, max-pooled over the whole text,
and fed to a logistic output layer.

With few examples, max pooling would overfit by memorising one rare word per text. So the first
component of each embedding is target-encoded rather than learnt: it measures how much likelier a
positive label is in texts with that word. Training uses leave-one-out counts, to match what the
model will see for new texts.
"""

import io
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from pedalpost.llm.batches import sizes_to_offsets, concat_ranges
from pedalpost.llm.words import split_normalized_words, hash_spans

TABLE_ROWS = 1 << 20
DIMENSIONS = 4
FILTER_WIDTHS = (1, 3, 5)
FILTERS_PER_WIDTH = 6

_STEM_BYTES = 6
_WINDOWS_AT_ONCE = 32_768
_SPAN = max(FILTER_WIDTHS)
# All filters are padded to the maximum width; this mask marks each filter's active taps.
_TAPS = (
    np.arange(_SPAN).repeat(DIMENSIONS)
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)

# Pseudo-count, in texts, that smooths a word's positive rate towards the base rate.
_PRIOR_TEXTS = 8


class TrainingConfig(NamedTuple):
    """Hyperparameters for gradient descent."""

    epochs: int = 2
    min_steps: int = 400
    batch_texts: int = 32
    rate: float = 0.02
    embedding_rate: float = 0.02
    seed: int = 0


class TextCnn(NamedTuple):
    """Model weights. Row 0 of the embedding ``table`` is the zero vector used for padding."""

    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each full text; null is treated as empty."""
        rows, text_starts = _pad_texts(*embedding_indices(texts))
        pooled = np.full((len(texts), len(self.filters)), -np.inf, np.float32)
        for start in range(0, len(rows) - _SPAN + 1, _WINDOWS_AT_ONCE):
            windows = _sliding_windows(
                _lookup_embeddings(
                    self.table, rows[start:][: _WINDOWS_AT_ONCE + _SPAN - 1]
                )
            )
            first, last = (
                np.searchsorted(text_starts, [start, start + len(windows) - 1], "right")
                - 1
            )
            running_max = pooled[first : last + 1]
            offsets = np.maximum(text_starts[first : last + 1] - start, 0)
            np.maximum(
                running_max,
                np.maximum.reduceat(self.filters @ windows.T, offsets, axis=1).T,
                out=running_max,
            )
        return self.head(pooled)[1]

    def head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU activations and output probabilities for max-pooled features."""
        activations = np.maximum(pooled + self.filter_bias, 0)
        logits = (activations @ self.weights + self.bias).astype(np.float64)
        return activations, np.exp(-np.logaddexp(0, -logits))


def serialize_model(model: TextCnn) -> bytes:
    """Serialise a model, omitting all-zero embedding rows (most rows, even after training)."""
    nonzero_rows = np.flatnonzero(model.table.any(axis=1)).astype(np.int32)
    buffer = io.BytesIO()
    np.savez(buffer, nonzero_rows, model.table[nonzero_rows], *model[1:])
    return buffer.getvalue()


def deserialize_model(data: bytes) -> TextCnn:
    """Restore the exact model written by ``serialize_model``."""
    nonzero_rows, embeddings, *dense_weights = np.load(io.BytesIO(data)).values()
    table = np.zeros((TABLE_ROWS, DIMENSIONS), embeddings.dtype)
    table[nonzero_rows] = embeddings
    return TextCnn(table, *dense_weights)


def embedding_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table indices of every word, and the word offsets of the texts."""
    words = split_normalized_words(texts)
    word_hashes = words.hashes()
    stem_hashes = hash_spans(
        words.data, words.starts, np.minimum(words.ends, words.starts + _STEM_BYTES)
    )
    hashes = np.column_stack([word_hashes, word_hashes >> 20, stem_hashes >> 40])
    return np.maximum((hashes % TABLE_ROWS).astype(np.int32), 1), words.offsets


def fit(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> TextCnn:
    """Train on each text's embedding indices and its label, 0 or 1.

    Unless both classes are present, returns an untrained model that scores every text near 0.
    """
    rng = np.random.default_rng(config.seed)
    filters = rng.normal(0, 0.1, _TAPS.shape)
    filters[:, ::DIMENSIONS] += DIMENSIONS / _TAPS.sum(axis=1, keepdims=True)
    initial_weights = (
        filters * _TAPS,
        np.zeros(len(_TAPS)),
        np.full(len(_TAPS), 0.25),
        np.full(1, -5),
    )
    model = TextCnn(
        np.zeros((TABLE_ROWS, DIMENSIONS), np.float32),
        *map(np.float32, initial_weights),
    )
    if len(set(labels)) < 2:
        return model

    model.table[:, 0], leave_one_out = _compute_label_evidence(texts, labels)
    optimizer = _Adam(model[1:], config.rate)
    n_steps = max(config.epochs * len(texts) // config.batch_texts, config.min_steps)
    for _ in range(n_steps):
        batch_indices = rng.integers(len(texts), size=config.batch_texts)
        offsets = sizes_to_offsets([len(texts[i]) for i in batch_indices])
        rows, text_starts = _pad_texts(
            np.concatenate([texts[i] for i in batch_indices]), offsets
        )
        embeddings = _lookup_embeddings(model.table, rows)
        embeddings[:, 0], _ = _pad_texts(
            np.concatenate([leave_one_out[i] for i in batch_indices]), offsets
        )
        dense_grads, positions, embedding_grads = compute_gradients(
            model, embeddings, text_starts, labels[batch_indices]
        )
        optimizer.step(dense_grads)
        embedding_update = config.embedding_rate * embedding_grads[..., None, 1:]
        np.subtract.at(model.table[:, 1:], rows[positions], embedding_update)
        model.table[0] = 0
    return model


def compute_gradients(
    model: TextCnn, embeddings: np.ndarray, text_starts: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Backpropagate the mean log loss of the texts whose windows start at ``text_starts``.

    Returns the gradients of all weights except the embedding table, the positions of the embeddings
    in each filter's argmax window, and the gradients of those embeddings.
    """
    windows = _sliding_windows(embeddings)
    feature_maps = model.filters @ windows.T
    maps_by_text = np.split(feature_maps, text_starts[1:], axis=1)
    max_indices = text_starts[:, None] + [
        text_maps.argmax(axis=1) for text_maps in maps_by_text
    ]
    activations, probabilities = model.head(
        feature_maps[np.arange(len(feature_maps)), max_indices]
    )

    logit_grads = (probabilities - labels) / len(labels)
    pooled_grads = logit_grads[:, None] * model.weights * (activations > 0)
    filter_grads = (pooled_grads[..., None] * windows[max_indices]).sum(axis=0) * _TAPS
    dense_grads = [
        filter_grads,
        pooled_grads.sum(axis=0),
        logit_grads @ activations,
        logit_grads.sum(keepdims=True),
    ]
    embedding_grads = (pooled_grads[..., None] * model.filters).reshape(
        *max_indices.shape, _SPAN, DIMENSIONS
    )
    return dense_grads, max_indices[..., None] + np.arange(_SPAN), embedding_grads


def _pad_texts(
    word_values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad texts so that no window spans two, and return each text's first window index."""
    text_starts = offsets + (_SPAN - 1) * np.arange(len(offsets))
    padded = np.zeros(
        (text_starts[-1] + _SPAN - 1, *word_values.shape[1:]), word_values.dtype
    )
    padded[concat_ranges(text_starts[:-1] + _SPAN - 1, np.diff(offsets))] = word_values
    return padded, text_starts[:-1]


def _lookup_embeddings(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return sum(table.take(column, axis=0) for column in rows.T)


def _sliding_windows(embeddings: np.ndarray) -> np.ndarray:
    return sliding_window_view(embeddings.ravel(), _SPAN * DIMENSIONS)[
        ::DIMENSIONS
    ].copy()


def _compute_label_evidence(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each table row's target encoding, and each text's leave-one-out word encodings.

    A text counts once per distinct word, so different words with the same stem each add to it.
    """
    counts = np.zeros((TABLE_ROWS, 2), np.float32)
    base_rate = float(labels.mean())

    def target_encode(label_counts: np.ndarray) -> np.ndarray:
        negatives, positives = label_counts.T
        smoothed_rate = (positives + _PRIOR_TEXTS * base_rate) / (
            negatives + positives + _PRIOR_TEXTS
        )
        return np.where(
            positives > 0, np.maximum(smoothed_rate - base_rate, 0) / (1 - base_rate), 0
        )

    def count_indices(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, distinct = np.unique(
            rows[:, 0] * np.int64(TABLE_ROWS) + rows[:, 1], return_index=True
        )
        return np.unique(rows[distinct], return_counts=True)

    for rows, label in zip(texts, labels):
        indices, occurrences = count_indices(rows)
        counts[indices, label] += occurrences
    leave_one_out = []
    row_encodings = np.zeros(TABLE_ROWS, np.float32)
    for rows, label in zip(texts, labels):
        indices, occurrences = count_indices(rows)
        row_encodings[indices] = target_encode(
            counts[indices] - np.outer(occurrences, [1 - label, label])
        )
        leave_one_out.append(row_encodings[rows].sum(axis=1).astype(np.float16))
    return target_encode(counts), leave_one_out


class _Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Sequence[np.ndarray], learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._moments = [np.zeros((2, *param.shape)) for param in weights]

    def step(self, grads: Sequence[np.ndarray]) -> None:
        self._steps += 1
        for param, (first_moment, second_moment), grad in zip(
            self._weights, self._moments, grads
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8
            param -= self._rate * first_moment / (1 - 0.9**self._steps) / denominator
