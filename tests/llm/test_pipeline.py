"""Tests that each pipeline stage applies its filter and leaves clean documents unchanged."""

import hashlib

import corpus_pipeline
from pedalpost.workspace import materialize
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    table,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_removes_only_its_target_content(spark, sample_dir):
    # The toxic text and duplicates are synthetic test data.
    (item,), *_ = read_stored_rows(sample_dir, "benchmark", "text")
    paragraphs = "\n".join(generate_text(seed, 8) for seed in range(300, 330))
    injected_rows = [
        (101, "what a stupid worthless idiot, a pathetic loser"),
        (102, paragraphs),
        (103, f"{generate_text(11, 200)}\n{paragraphs}"),
        (104, generate_text(12, 200)),
        (105, f"{generate_text(12, 200)} and more"),
        (106, f"{generate_text(13, 50)} {item}"),
    ]
    docs = table(
        spark,
        SCHEMA,
        [
            (*row, None, None, None)
            for row in make_edge_case_documents() + injected_rows
        ],
    )
    dtypes = docs.dtypes
    snapshots = [[row[:2] for row in docs.collect()]]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, sample_dir)
        assert result.dtypes == dtypes
        renamed = result.toDF(*map(str, range(len(dtypes))))
        docs = materialize(renamed).toDF(*docs.columns)
        snapshots.append([row[:2] for row in docs.collect()])

    affected_ids = [
        {n for n, _ in set(before) - set(after)}
        for before, after in zip(snapshots, snapshots[1:])
    ]
    assert affected_ids == [{101}, {103}, {105, None}, {106}]
    assert len(snapshots[-1]) == len(set(snapshots[-1]))
    assert (
        len(dict(snapshots[-1])[103])
        < len(generate_text(11, 200)) + len(paragraphs) / 2
    )

    encoded = corpus_pipeline.encode(spark, docs, sample_dir).select(
        "doc_id", "decoded_sha256"
    )
    digests = {
        (n, hashlib.sha256((text or "").encode()).hexdigest())
        for n, text in snapshots[-1]
    }
    assert set(encoded.collect()) == digests


def test_each_stage_handles_empty_input(spark, sample_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, SCHEMA, []), sample_dir).collect() == []


def test_pipeline_drops_toxic_and_keeps_most_clean_sample_documents(spark, sample_dir):
    output_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, sample_dir).select("doc_id").collect()
    }
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "toxic")
    clean_ids, toxic_ids = (
        {doc_id for doc_id, label in labels if label == target} for target in (0, 1)
    )
    assert len(toxic_ids & output_ids) < 0.1 * len(toxic_ids)
    assert len(clean_ids & output_ids) > 0.75 * len(clean_ids)
