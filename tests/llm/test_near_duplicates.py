"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import itertools
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from pedalpost.llm import near_duplicates as grouping
from pedalpost.llm.minhash import SIGNATURE_BYTES, SimilarityConfig, signature_matrix
from pedalpost.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from pedalpost.llm.queries import NEAR_DUPLICATES_SQL, near_duplicates
from pedalpost.llm.rare_shingles import (
    hamming_lower_bound,
    parity_matrix,
    build_prefix_index,
)
from tests.llm.support import (
    assert_rows_equal,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import create_dataframe


def brute_force_near_duplicates(rows, threshold_pct):
    def get_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[pos : pos + 5])
            for pos in range(max(len(words) - 4, 1))
            if words
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        shingles.items(), 2
    ):
        if left_set and 100 * len(left_set & right_set) >= threshold_pct * len(
            left_set | right_set
        ):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in components.items()
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_rows_equal(
            near_duplicates(spark, sample_dir),
            connection.sql(NEAR_DUPLICATES_SQL).fetchall(),
        )


def test_multi_tile_buckets_lose_no_edges(cluster):
    # Repeatedly copy texts and replace words so that many pairs lie near the threshold.
    rng = random.Random(0)
    variants = [generate_text(1, 130).split()]
    for i in range(250):
        words = list(rng.choice(variants))
        for pos in rng.sample(range(130), rng.randint(1, 4)):
            words[pos] = f"edit{i % 3}"
        variants.append(words)
    rows = list(zip(rng.sample(range(1000), len(variants)), map(" ".join, variants)))
    expected = brute_force_near_duplicates(rows, 85)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 200
    assert_rows_equal(
        near_duplicate_groups(documents(cluster, rows), SimilarityConfig(0.85), 8),
        expected,
    )


def edited_copies(text, edits):
    """Return one synthetic copy of `text` per count in `edits`, with that many words replaced."""
    rng, copies = random.Random(text), []
    for count in edits:
        words = text.split()
        for pos in rng.sample(range(len(words)), count):
            words[pos] = f"edit{rng.randrange(1000)}"
        copies.append(" ".join(words))
    return copies


@pytest.mark.parametrize(
    "versions",
    [
        {generate_text(1, 150): [0] + [1, 4] * 200},
        {generate_text(1, 150): [3] * 400},
        {
            generate_text(1, 150): [0] + [1] * 250,
            f"{generate_text(1, 130)} {generate_text(2, 20)}": [0] + [1] * 150,
        },
    ],
    ids=["near misses around a family", "near misses without a centre", "two versions"],
)
def test_large_group_needs_few_comparisons_per_document(spark, monkeypatch, versions):
    original_confirmed = grouping._confirmed
    comparison_counts = []

    def count_comparisons(candidates, *args):
        comparison_counts.extend(
            len(candidate.hosts) for candidate in candidates.collect()
        )
        return original_confirmed(candidates, *args)

    monkeypatch.setattr(grouping, "_confirmed", count_comparisons)
    rows = list(
        enumerate(itertools.chain(*itertools.starmap(edited_copies, versions.items())))
    )
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows)),
        brute_force_near_duplicates(rows, 80),
    )
    assert sum(comparison_counts) < 5 * len(rows)


@pytest.mark.parametrize("threshold", [0.6, 0.85])
def test_prefix_filter_has_no_false_negatives_across_document_sizes(spark, threshold):
    # Build synthetic variants by repeatedly copying texts and deleting, inserting or repeating words.
    rng = random.Random(0)
    variants = [generate_text(1, 90).split()]
    config = SimilarityConfig(threshold)
    for i in range(300):
        words = list(rng.choice(variants))
        pos = rng.randrange(len(words))
        inserted = rng.choice(
            [generate_text(i % 9, rng.randint(0, 6)).split(), words[:7]]
        )
        words[pos : pos + rng.randint(0, 9)] = inserted
        variants.append(words)
    texts = list(map(" ".join, variants))
    shingles = [config.shingles(text.encode()) for text in texts]
    rows = [
        (node, node // 3, len(shingles[node]), text) for node, text in enumerate(texts)
    ]
    nodes = create_dataframe(
        spark, "node bigint, family bigint, n_shingles bigint, text string", rows
    )
    postings = build_prefix_index(nodes, config).orderBy("node").collect()
    parities = parity_matrix(pa.array([posting.parities for posting in postings]))

    candidate_pairs = set()
    for (left_idx, left), (right_idx, right) in itertools.combinations(
        enumerate(postings), 2
    ):
        if left.bucket == right.bucket and not (left.is_passive and right.is_passive):
            left_set, right_set = shingles[left.node], shingles[right.node]
            assert hamming_lower_bound(parities, [left_idx], [right_idx]) <= len(
                left_set ^ right_set
            )
            if len(left_set & right_set) <= min(left.shareable, right.shareable):
                candidate_pairs.add((left.node, right.node))
    expected_pairs = {
        (left, right)
        for (left, left_set), (right, right_set) in itertools.combinations(
            enumerate(shingles), 2
        )
        if left // 3 != right // 3
        and config.reached_by(len(left_set & right_set), len(left_set | right_set))
    }
    assert len(expected_pairs) > 100 and expected_pairs <= candidate_pairs


def test_threshold_is_exact_and_only_ascii_is_lowercased(spark):
    first = generate_text(1, 24).split()
    second = generate_text(2, 104).split()
    texts = [
        first,
        first[:21],
        second,
        second[:88],
        ["A", "b"],
        ["a\n", "B"],
        ["É"],
        ["é"],
        [],
        [],
    ]
    rows = list(enumerate(map(" ".join, texts)))
    groups = near_duplicate_groups(documents(spark, rows), SimilarityConfig(0.85))
    assert_rows_equal(
        groups.select("doc_id", "component_id"),
        enumerate([0, 0, 2, 3, 4, 4, 6, 7, 8, 9]),
    )


def test_handles_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_documents())
    groups = near_duplicate_groups(docs).collect()
    assert len(groups) == len(make_edge_case_documents())
    assert [tuple(row) for row in groups if not row.kept] == [(None, 36, 5, False)]
    assert {row.doc_id for row in groups if not row.n_shingles} == {1, 2, 3, None}
    expected = {
        row for row in docs.collect() if row[:2] != (None, generate_text(1, 40))
    }
    assert_rows_equal(drop_near_duplicates(docs), expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_minhash_match_rate_estimates_jaccard_similarity():
    texts = [generate_text(seed, size) for seed in range(200) for size in (104, 64)]
    signatures = signature_matrix(
        SimilarityConfig().sign(pa.array(texts)).field("signature")
    )
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.6, abs=0.01)
    assert match_rates.std() == pytest.approx(
        (0.6 * 0.4 / SIGNATURE_BYTES) ** 0.5, rel=0.2
    )


@pytest.mark.parametrize(
    ("likeness", "least", "most"), [(0.8, 0.99, 1), (0.6, 0, 0.01)]
)
def test_pruning_respects_miss_probability_and_drops_dissimilar_pairs(
    likeness, least, most
):
    n_pairs = 20_000
    signatures = (
        np.random.default_rng(0).random((n_pairs + 1, SIGNATURE_BYTES)) > likeness
    )
    signatures[n_pairs] = False
    config = SimilarityConfig(0.8, miss_probability=0.01)
    candidates = config.survivors(
        signatures, np.arange(n_pairs), np.full(n_pairs, n_pairs)
    )
    assert least <= len(candidates) / n_pairs <= most
