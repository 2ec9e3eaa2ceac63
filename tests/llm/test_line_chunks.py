"""Tests that duplicate line chunks are removed at any offset and all other bytes are preserved."""

import itertools

import pytest
from pyspark.sql import functions as F

from pedalpost.llm.corpus import with_document_key
from pedalpost.llm.line_chunks import (
    drop_repeated_chunks,
    find_duplicate_spans,
    split_line_chunks,
    strip_repeated_chunks,
)
from pedalpost.llm.queries import deduplicated_lines
from tests.llm.support import assert_rows_equal, documents, generate_text, table
from tests.support import get_final_plan


def lines(start_seed, count):
    return [generate_text(seed, 5) for seed in range(start_seed, start_seed + count)]


def test_sample_matches_reference_and_uses_no_python_udfs(
    spark, sample_dir, sample_documents
):
    chunks = (
        split_line_chunks(documents(spark, sample_documents))
        .sort("key", "first")
        .collect()
    )
    texts = dict(sample_documents)
    seen = set()
    expected = []
    for doc_id, doc_chunks in itertools.groupby(chunks, lambda chunk: chunk.key.doc_id):
        doc_lines = texts[doc_id].split("\n")
        kept_lines = []
        for chunk in doc_chunks:
            run = tuple(doc_lines[chunk.first : chunk.end])
            kept_lines += run * (
                len(run) < 2 or not "".join(run).strip() or run not in seen
            )
            seen.add(run)
        expected.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(doc_lines),
                len(doc_lines) - len(kept_lines),
            )
        )
    result = deduplicated_lines(spark, sample_dir)
    assert sum(n_removed for *_, n_removed in expected) > 100
    assert_rows_equal(result, expected)
    assert not any(
        keyword in get_final_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_comparison_and_removal_reuse_one_text_shuffle(cluster, sample_dir):
    assert (
        get_final_plan(deduplicated_lines(cluster, sample_dir)).count(
            "documents.parquet"
        )
        == 1
    )


def test_shifted_passage_is_chunked_identically_and_deduplicated(cluster):
    passage = lines(100, 60)
    rows = [
        (shift, "\n".join(lines(1000 * shift, shift) + passage)) for shift in range(6)
    ]
    docs = documents(cluster, rows)
    ends = split_line_chunks(docs).select(
        "key.doc_id", (F.col("end") - F.col("key.doc_id")).alias("end")
    )
    assert_rows_equal(
        ends.where("end >= 3").groupBy("end").count().select("count").distinct(), [(6,)]
    )
    original, *duplicates = strip_repeated_chunks(docs).sort("doc_id").collect()
    assert original.text == rows[0][1]
    for row in duplicates:
        assert row.n_removed_lines >= 50
        assert row.text.split("\n")[: row.doc_id] == lines(
            1000 * row.doc_id, row.doc_id
        )


@pytest.mark.parametrize("min_lines", [1, 2, 4])
def test_chunks_respect_min_lines_and_exact_duplicate_is_fully_removed(
    spark, min_lines
):
    docs = documents(spark, [(doc_id, "\n".join(lines(0, 200))) for doc_id in (1, 2)])
    assert (
        min(
            end - start
            for _, start, end, *_ in split_line_chunks(docs, min_lines).collect()
        )
        >= min_lines
    )
    stripped = strip_repeated_chunks(docs, min_lines).select(
        "doc_id", "n_removed_lines"
    )
    assert_rows_equal(stripped, [(1, 0), (2, 200)])


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    texts = with_document_key(
        documents(spark, [(1, "a\nb"), (2, "a\nb "), (3, "a\nb")])
    ).drop("doc_id")
    colliding_chunks = texts.selectExpr("key", "0 AS first", "2 AS end", "42L AS hash")
    assert_rows_equal(
        find_duplicate_spans(texts, colliding_chunks).select("key.doc_id"), [(3,)]
    )


def test_keeps_single_lines_and_blank_chunks_and_drops_emptied_documents(spark):
    rows = [(1, "x\ny"), (1, "x\ny"), (2, "x\ny"), (None, "x\ny"), (3, "x"), (4, "x")]
    rows += [(5, " \n\n"), (6, " \n\n"), (7, "x\r\ny")]
    docs = documents(spark, rows)
    expected = [row for row in docs.collect() if row[0] not in (2, None)]
    assert_rows_equal(drop_repeated_chunks(docs), expected)


def test_deduplicates_within_document_and_updates_n_chars(spark):
    text = "\n".join(lines(0, 20) * 2000)
    docs = table(
        spark,
        "doc_id bigint, text string, n_chars bigint",
        [(1, text, 0), (2, "b", None)],
    )
    changed, unchanged = sorted(drop_repeated_chunks(docs).collect())
    assert set(changed[1].split("\n")) == set(lines(0, 20))
    assert changed.n_chars == len(changed[1]) < len(text) / 3
    assert unchanged.n_chars is None


def test_handles_edge_case_rows(spark, odd_rows):
    expected = [
        (n, text, 0 if text is None else text.count("\n") + 1, 0)
        for n, text in odd_rows
    ]
    assert_rows_equal(strip_repeated_chunks(documents(spark, odd_rows)), expected)
