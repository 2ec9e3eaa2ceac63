"""Tests that exact and edited benchmark leaks are detected without flagging clean documents."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalpost.llm.alignment import GAP_SCORE, MATCH_SCORE, MISMATCH_SCORE, align
from pedalpost.llm.decontamination import (
    flag_contaminated,
    drop_contaminated,
    find_leaks,
)
from pedalpost.llm.queries import benchmark_contamination
from tests.llm.support import (
    assert_rows_equal,
    documents,
    generate_text,
    read_stored_rows,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"
WORDS = st.lists(st.integers(0, 4), min_size=1, max_size=14)


def best_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (
            MATCH_SCORE if item[i] == passage[j] else MISMATCH_SCORE
        )
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP_SCORE, scores[i + 1, j] + GAP_SCORE
        )
    return scores.max()


@settings(database=None, deadline=None)
@given(WORDS, WORDS, st.integers(1, 8))
def test_alignment_matches_reference_smith_waterman(item, passage, min_score):
    actual = align(np.array(item), np.array(passage), min_score)
    expected = best_alignment_score(item, passage)
    if expected < min_score:
        assert actual is None
    else:
        assert (
            actual.score
            == expected
            == best_alignment_score(item, passage[actual.first : actual.end])
        )


def test_scores_and_locates_edited_copies(cluster):
    # The copies are deliberately corrupted for the test.
    words = generate_text(10, 20).split()
    copies = {
        1: words,
        2: [f"{word.upper()}," for word in words],
        3: [
            "other" if pos in (3, 7, 11, 15) else word for pos, word in enumerate(words)
        ],
        4: [*words[:6], "two", "more", *words[6:14], *words[15:]],
        5: words[:7],
        6: words[::-1],
    }
    rows = [
        (n, f"{generate_text(n, 100)} {' '.join(copy)} {generate_text(-n, 9)}")
        for n, copy in copies.items()
    ]
    benchmark = table(
        cluster, ITEMS_SCHEMA, [(70, " ".join(words)), (71, generate_text(11, 30))]
    )
    assert_rows_equal(
        find_leaks(documents(cluster, rows), benchmark),
        [
            (1, 70, 40, 1.0, 100, 120),
            (2, 70, 40, 1.0, 100, 120),
            (3, 70, 28, 0.7, 100, 120),
            (4, 70, 35, 0.875, 100, 121),
        ],
    )


def test_detects_frequent_leak_and_ignores_shared_prompt(spark):
    prompt = generate_text(20, 15)
    items = [
        (item_id, f"{prompt} {generate_text(100 + item_id, 20)}")
        for item_id in range(12)
    ]
    rows = [
        (n, f"{generate_text(200 + n, 30)} {items[0][1] if n % 3 else prompt}")
        for n in range(90)
    ]
    leaks = find_leaks(documents(spark, rows), table(spark, ITEMS_SCHEMA, items))
    assert_rows_equal(
        leaks.select("doc_id", "item_id"), [(n, 0) for n in range(90) if n % 3]
    )


@pytest.mark.parametrize("n_items", [9, 60])
def test_shared_passage_matches_all_items_with_high_overlap(cluster, n_items):
    passage = generate_text(30, 100)
    items = [
        (item_id, f"{passage} {generate_text(300 + item_id, 10)}")
        for item_id in range(n_items)
    ]
    rows = [
        (1, f"{generate_text(31, 40)} {passage} {generate_text(32, 40)}"),
        (2, generate_text(33, 200)),
    ]
    assert_rows_equal(
        find_leaks(documents(cluster, rows), table(cluster, ITEMS_SCHEMA, items)),
        [(1, item_id, 200, 100 / 110, 40, 140) for item_id in range(n_items)],
    )


def test_matches_all_items_differing_only_by_a_number(spark):
    *items, unseen_variant = [
        (n, f"{generate_text(40, 12)} {n} {generate_text(41, 12)}") for n in range(13)
    ]
    leaks = find_leaks(
        documents(spark, [unseen_variant]), table(spark, ITEMS_SCHEMA, items)
    )
    assert_rows_equal(
        leaks.select("item_id", "score"), [(item_id, 47) for item_id in range(12)]
    )


def test_long_shared_prompt_does_not_hide_shorter_item_overlap(spark):
    prompt = generate_text(50, 30)
    items = [
        (item_id, f"{prompt} {generate_text(500 + item_id, 60)}")
        for item_id in range(12)
    ]
    rows = [
        (1, f"{generate_text(500, 14)} {generate_text(51, 30)} {prompt}"),
        (2, generate_text(52, 5000)),
    ]
    leaks = find_leaks(documents(spark, rows), table(spark, ITEMS_SCHEMA, items))
    assert_rows_equal(leaks, [(1, 0, 28, 14 / 90, 0, 14)])


def test_sample_contamination_matches_substring_search(
    spark, sample_dir, sample_documents
):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text) for (text,) in read_stored_rows(sample_dir, "benchmark", "text")
    ]
    texts = {doc_id: normalize(text) for doc_id, text in sample_documents}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 10
    assert_rows_equal(
        benchmark_contamination(spark, sample_dir).select("doc_id", "contaminated"),
        expected,
    )


def test_handles_edge_case_rows(spark, odd_rows):
    item = generate_text(1, 40)
    items = [
        (2, item),
        (1, item),
        (1, item),
        (3, None),
        (4, ""),
        (5, "one"),
        (None, generate_text(2, 30)),
    ]
    docs = documents(spark, odd_rows)
    benchmark = table(spark, ITEMS_SCHEMA, items)
    leaks = [
        [1] if item in (text or "") else [None] * (text == generate_text(2, 30))
        for _, text in odd_rows
    ]
    report = flag_contaminated(docs, benchmark).select("doc_id", "leaks.item_id")
    assert_rows_equal(
        report, [(doc_id, item_ids) for (doc_id, _), item_ids in zip(odd_rows, leaks)]
    )
    clean_rows = [row for row, item_ids in zip(docs.collect(), leaks) if not item_ids]
    assert_rows_equal(drop_contaminated(docs, benchmark), clean_rows)


def test_empty_benchmark_flags_no_documents(spark):
    report = flag_contaminated(
        documents(spark, [(1, generate_text(1, 9))]), table(spark, ITEMS_SCHEMA, [])
    )
    assert_rows_equal(report, [(1, False, 0.0, [])])
