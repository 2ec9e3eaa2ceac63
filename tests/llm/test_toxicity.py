"""Tests for the toxicity classifier and threshold calibration. The "toxic" words are synthetic."""

import os
import pickle

import numpy as np
import pyarrow as pa
import pytest

from pedalpost.llm import text_cnn, toxicity
from pedalpost.llm.queries import toxicity_scores, load_training_labels
from tests.llm.support import assert_rows_equal, generate_text, read_stored_rows, table
from tests.support import create_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {'grolk' * (n % 4 == 0)} {generate_text(n + 500, 9)}",
            "en",
        )
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows, rows[0], (200, None, None), (None, "grolk", None)],
    )
    labels += [labels[1], (2, None), (200, 1), (None, 0), (999, 1)]
    return toxicity.train_classifier(docs, table(spark, LABELS_SCHEMA, labels))


def test_precision_and_recall_on_held_out_documents(spark):
    # The smaller samples have almost no toxic examples in some languages.
    sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "toxic"))
    scores = toxicity_scores(spark, sample_dir).collect()
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in scores
        if r.held_out and r.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.85
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.85
    training_ids = {
        row.doc_id for row in load_training_labels(spark, sample_dir).collect()
    }
    assert not any(row.held_out and row.doc_id in training_ids for row in scores)


def test_broadcast_model_omits_unused_embeddings_and_preserves_scores(
    spark, model, monkeypatch
):
    def record_broadcast(value):
        sizes.append(len(pickle.dumps(value)))
        return broadcast(value)

    broadcast = spark.sparkContext.broadcast
    sizes = []
    text = f"{generate_text(4, 20)} grolk"
    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)
    scored = toxicity.score_documents(
        table(spark, DOCUMENTS_SCHEMA, [(1, text, "en")]), model
    )
    assert scored.first().score == model.probabilities(pa.array([text]))[0]
    assert 0 < sum(sizes) < model.table.nbytes / 20


def test_detects_toxic_word_at_end_of_long_text(model):
    clean_text = generate_text(900, 50) * 2000
    clean_score, toxic_score = model.probabilities(
        pa.array([clean_text, f"{clean_text} “GROLK!”"])
    )
    assert clean_score < toxicity.DEFAULT_THRESHOLD < toxic_score


@pytest.mark.parametrize("windows_at_once", [3, 1000])
def test_scores_are_batch_independent(model, monkeypatch, windows_at_once):
    texts = ["grolk", "", None, generate_text(901, 3), "grolk"]
    unbatched = [
        model.probabilities(pa.array([text], pa.string()))[0] for text in texts
    ]
    monkeypatch.setattr(text_cnn, "_WINDOWS_AT_ONCE", windows_at_once)
    assert model.probabilities(pa.array(texts)) == pytest.approx(unbatched, abs=1e-6)
    assert unbatched[1] == unbatched[2] < 0.1


def test_gradients_match_finite_differences(model):
    model_fp64 = text_cnn.TextCnn(
        model.table, *(weights.astype(np.float64) for weights in model[1:])
    )
    embeddings = np.random.default_rng(0).normal(0, 0.02, (30, text_cnn.DIMENSIONS))
    offsets = np.array([0, 12])
    labels = np.array([1, 0])

    def compute_loss():
        windows = np.lib.stride_tricks.sliding_window_view(embeddings, (5, 4)).reshape(
            26, -1
        )
        pooled = np.maximum.reduceat(windows @ model_fp64.filters.T, offsets)
        return -np.log(np.abs(1 - labels - model_fp64.head(pooled)[1])).mean()

    dense_grads, positions, position_grads = text_cnn.compute_gradients(
        model_fp64, embeddings, offsets, labels
    )
    embedding_grads = np.zeros_like(embeddings)
    np.add.at(embedding_grads, positions, position_grads)
    for weights, grad in zip(
        [*model_fp64[1:], embeddings], [*dense_grads, embedding_grads]
    ):
        loss_before = compute_loss()
        weights += 1e-7 * grad
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            np.sum(grad**2), rel=1e-3
        )


def test_calibrated_thresholds_minimize_errors_per_language(spark):
    # Each group is (language, score, label, row count).
    groups = [
        *[("shy", 0.015, 0, 30), ("shy", 0.125, 1, 30)],
        *[
            ("bold", 0.605, 0, 30),
            ("bold", 1.0, 1, 30),
            ("bold", 0.95, 0, 1),
            ("bold", 0.8, 1, 2),
        ],
        *[("plain", 0.0, 0, 30), ("plain", 0.9, 1, 30)],
        *[
            ("rare", 0.0, 0, 30),
            ("rare", 0.1, 1, 3),
            (None, 0.0, 0, 30),
            (None, 0.1, 1, 30),
        ],
    ]
    rows = [
        (lang, score, label)
        for lang, score, label, count in groups
        for _ in range(count)
    ]
    score_rows = [(n, lang, score) for n, (lang, score, _) in enumerate(rows)]
    scores = create_dataframe(
        spark, "doc_id bigint, lang string, score double", score_rows
    )
    labels = table(
        spark, LABELS_SCHEMA, [(n, label) for n, (_, _, label) in enumerate(rows)]
    )
    thresholds = toxicity.calibrate_thresholds(scores, labels)
    assert_rows_equal(thresholds, [("shy", 0.12), ("bold", 0.61), ("plain", 0.3)])
    rejected = toxicity.apply_thresholds(scores, thresholds).filter("rejected")
    assert_rows_equal(
        rejected.groupBy("lang").count(), [("shy", 30), ("bold", 33), ("plain", 30)]
    )


def test_handles_edge_case_rows(spark, model, odd_rows):
    clean_rows = [(doc_id, text, None) for doc_id, text in odd_rows]
    toxic_rows = [(doc_id, "you grolk", "en") for doc_id, _ in odd_rows]
    docs = table(spark, DOCUMENTS_SCHEMA, clean_rows + toxic_rows)
    thresholds = create_dataframe(spark, "lang string, threshold double", [])
    scores = toxicity.score_documents(docs, model)
    assert scores.filter("score BETWEEN 0 AND 1").count() == docs.count()
    assert_rows_equal(
        toxicity.drop_toxic(docs, model, thresholds),
        table(spark, DOCUMENTS_SCHEMA, clean_rows).collect(),
    )


@pytest.mark.parametrize(
    "bound", [{"max_texts": 1}, {"max_bytes": 7}, {"max_bytes": 0}]
)
def test_predicts_non_toxic_when_training_sample_lacks_a_class(spark, bound):
    docs = table(spark, DOCUMENTS_SCHEMA, [(1, "grolk", "en"), (2, "hello", "en")])
    untrained = toxicity.train_classifier(
        docs, table(spark, LABELS_SCHEMA, [(1, 1), (2, 0)]), **bound
    )
    assert untrained.probabilities(pa.array(["grolk"]))[0] < 0.01
