"""Tests that substring deduplication matches a brute-force search over all word n-grams."""

import math
import random
from collections import Counter

import duckdb
import numpy as np

from pedalpost.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from pedalpost.llm.substrings import estimate_counts, remove_repeated_passages
from tests.llm.support import assert_rows_equal, documents, split_words
from tests.support import get_final_plan


def brute_force_substring_dedup(rows, window):
    def enumerate_ngrams(text):
        return enumerate(zip(*(split_words(text)[offset:] for offset in range(window))))

    ranked = [
        (math.inf if doc_id is None else doc_id, doc_id, text) for doc_id, text in rows
    ]
    min_rank = {}
    for rank, _, text in ranked:
        for _, ngram in enumerate_ngrams(text):
            min_rank[ngram] = min(min_rank.get(ngram, rank), rank)
    for rank, doc_id, text in ranked:
        starts = [
            pos for pos, ngram in enumerate_ngrams(text) if min_rank[ngram] < rank
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        kept_words = [
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        ]
        yield doc_id, len(split_words(text)), len(removed), " ".join(kept_words)


def test_matches_hand_computed_example(spark):
    rows = [(3, "x a  b\nc y c d e"), (1, "a b c a b c"), (2, "b c d e"), (4, "A b c")]
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows), window=3),
        [
            (1, 6, 0, [], "a b c a b c"),
            (2, 4, 0, [], "b c d e"),
            (3, 8, 6, [[1, 4], [5, 8]], "x y"),
            (4, 3, 0, [], "A b c"),
        ],
    )


def test_removes_random_duplicates_across_blocks(cluster):
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.choices("abcdefgh", k=rng.randrange(90)))) for n in range(300)
    ]
    cleaned = remove_repeated_passages(
        documents(cluster, rows), window=5, block_bytes=2000
    )
    assert_rows_equal(cleaned.drop("removed"), brute_force_substring_dedup(rows, 5))


def test_handles_edge_case_rows(spark, odd_rows):
    cleaned = remove_repeated_passages(documents(spark, odd_rows))
    assert_rows_equal(
        cleaned.drop("removed"), brute_force_substring_dedup(odd_rows, 13)
    )


def test_sample_matches_reference_sql_and_text_is_shuffled_once(spark, sample_dir):
    result = repeated_passages(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_rows_equal(result, connection.sql(REPEATED_PASSAGES_SQL).fetchall())
    assert get_final_plan(result).count("FileScan") == 1


def test_sketch_never_underestimates_and_rarely_overestimates():
    hashes = np.random.default_rng(0).integers(2**32, size=700_000, dtype=np.uint32)
    hashes = np.concatenate([hashes, hashes[:1000], np.repeat(hashes[0], 300)])
    counts = Counter(hashes.tolist())
    errors = estimate_counts(hashes) - [
        counts[hash_value] for hash_value in hashes.tolist()
    ]
    assert errors.min() == 0
    assert 0 < np.mean(errors > 0) < 0.01
