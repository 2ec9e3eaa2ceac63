"""Scoring documents for toxicity with a convolutional classifier, and filtering them by threshold.

A score depends only on the text. The language only selects the threshold it is compared with,
because a classifier is less confident in languages with little training data.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalpost.llm.batches import Batches, apply_arrow_udf, map_batches
from pedalpost.llm.corpus import (
    wrap_rows,
    with_document_key,
    select_and_cast,
    unwrap_rows,
)
from pedalpost.llm.text_cnn import (
    TextCnn,
    TrainingConfig,
    fit,
    serialize_model,
    embedding_indices,
    deserialize_model,
)
from pedalpost.operators.joins import lookup_join
from pedalpost.workspace import materialize

DEFAULT_THRESHOLD = 0.3

# Thresholds are searched in steps of 0.01.
_THRESHOLD_STEPS = 100


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 20_000,
    max_bytes: int = 32 << 20,
    config: TrainingConfig = TrainingConfig(),
) -> TextCnn:
    """Fit the classifier on a sample of the full texts labelled in ``labels`` (doc_id, toxic).

    The sample is drawn by hash, deduplicated by text, and limited to ``max_texts`` texts and
    ``max_bytes`` in total. Rows with a null id, text or label are ignored. A text with conflicting
    labels counts as toxic. Unless both classes are present, the model scores nothing as toxic.
    """
    texts = with_document_key(docs).filter(F.col("text").isNotNull())
    sizes = texts.select("doc_id", "key", F.octet_length("text").alias("size"))
    candidates = (
        sizes.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("key.text_hash", "size")
        .agg(F.min("key").alias("key"), F.max("toxic").alias("toxic"))
        .filter(F.col("size") <= max_bytes)
        .orderBy("text_hash")
        .limit(max_texts)
    )
    running_totals = candidates.withColumn(
        "total", F.sum("size").over(Window.orderBy("text_hash"))
    )
    sample_keys = F.broadcast(running_totals.filter(F.col("total") <= max_bytes))
    sample = texts.join(sample_keys, "key").select("total", "toxic", "text").distinct()
    return _fit_on_executor(sample.repartition(1).sortWithinPartitions("total"), config)


def _fit_on_executor(sample: DataFrame, config: TrainingConfig) -> TextCnn:
    """Train in the single task that holds the bounded sample, and collect only the weights."""

    def train(batches: Batches) -> Batches:
        examples, labels = [], []
        for batch in batches:
            indices, offsets = embedding_indices(batch["text"])
            examples += np.split(indices, offsets[1:-1])
            labels += batch["toxic"].to_pylist()
        model = fit(examples, np.array(labels, int), config)
        yield pa.record_batch({"model": [serialize_model(model)]})

    model_rows = map_batches(sample, train, "model binary").collect()
    # Spark does not call the function at all if the sample is empty.
    return (
        deserialize_model(model_rows[0].model)
        if model_rows
        else fit([], np.empty(0, int), config)
    )


def toxicity(text: Column | str, model: TextCnn) -> Column:
    """Return the probability that the full text is toxic. A null text is scored as empty."""
    # The model is at most about 17 MB, and all-zero embedding rows are left out of the broadcast.
    broadcast_model = SparkSession.active().sparkContext.broadcast(
        serialize_model(model)
    )
    cached_model = None

    def score(texts: pa.Array) -> pa.Array:
        nonlocal cached_model
        cached_model = cached_model or deserialize_model(broadcast_model.value)
        return pa.array(cached_model.probabilities(texts))

    return apply_arrow_udf(score, "double", text)


def score_documents(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``doc_id, lang, score`` for every row, including duplicates and null ids."""
    texts = select_and_cast(docs, doc_id="bigint", lang="string", text="string")
    return texts.select("doc_id", "lang", toxicity("text", model).alias("score"))


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Return ``lang, threshold``, minimising each language's errors on all labelled ``scores``.

    Ties go to the threshold closest to ``DEFAULT_THRESHOLD``. A language needs at least
    ``min_examples`` of each class to be included; a null language is always excluded.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    labelled = scores.join(_deduplicate_labels(labels), "doc_id")
    histogram = labelled.groupBy("lang", "toxic", score_bin).count()
    cutoff = F.col("cut")
    is_toxic = F.col("toxic") == 1
    count = F.col("count")
    error_count = F.sum(
        F.when((F.col("step") >= cutoff) != is_toxic, count).otherwise(0)
    )
    minority_count = F.least(
        *(
            F.sum(F.when(in_class, count).otherwise(0))
            for in_class in (is_toxic, ~is_toxic)
        )
    )
    sort_key = F.struct(
        "errors", F.abs(cutoff - round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS)), cutoff
    )
    return (
        histogram.dropna(subset="lang")
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1))))
        .groupBy("lang", "cut")
        .agg(error_count.alias("errors"), minority_count.alias("rarer"))
        .filter(F.col("rarer") >= min_examples)
        .groupBy("lang")
        .agg((F.min(sort_key)["cut"] / _THRESHOLD_STEPS).alias("threshold"))
    )


def apply_thresholds(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``threshold`` and ``rejected``; languages missing from ``thresholds`` use the default."""
    joined = lookup_join(scores, materialize(thresholds), ["lang"], "left")
    joined = joined.fillna(DEFAULT_THRESHOLD, "threshold")
    return joined.withColumn("rejected", F.col("score") >= F.col("threshold"))


def drop_toxic(docs: DataFrame, model: TextCnn, thresholds: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that score below their language's threshold, unchanged."""
    rows = wrap_rows(docs, lang="string", text="string")
    scores = rows.select("row", "lang", toxicity("text", model).alias("score"))
    return unwrap_rows(
        apply_thresholds(scores, thresholds).filter("not rejected"), docs.columns
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = select_and_cast(labels, doc_id="bigint", toxic="boolean").dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
