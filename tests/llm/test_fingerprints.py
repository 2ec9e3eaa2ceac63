"""Tests that parsing is locally consistent and fingerprints separate edits from unrelated texts."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pedalpost.llm.batches import flatten_bytes
from pedalpost.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    likeness,
    iter_parse_levels,
    phrase_signatures,
)
from tests.llm.support import documents, generate_text, table


def get_root_fingerprints(texts):
    *_, root_level = iter_parse_levels(*flatten_bytes(pa.array(texts, pa.string())))
    return root_level.names.tolist()


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab\x00\x01é", min_size=1, max_size=30), min_size=1, max_size=6)
)
def test_root_fingerprint_is_unique_per_text_and_batch_independent(texts):
    batched = get_root_fingerprints(texts)
    assert batched == [get_root_fingerprints([text])[0] for text in texts]
    assert len(set(batched)) == len(set(texts))


def test_each_parse_level_shrinks_by_at_least_half():
    data, offsets = flatten_bytes(
        pa.array([generate_text(1, 2000) + "ab" * 500 + "z" * 999])
    )
    sizes = np.array(
        [len(data), *(len(level.names) for level in iter_parse_levels(data, offsets))]
    )
    assert sizes[-1] == 1 and (sizes[1:] <= sizes[:-1] // 2).all()


def test_interior_phrases_are_shift_invariant(spark):
    passage = generate_text(1, 300)
    prefixes = ["", "x", generate_text(2, 7), generate_text(3, 333)]
    rows = [
        (len(prefix), prefix + passage + generate_text(len(prefix), 20))
        for prefix in prefixes
    ]
    interior_phrases = {doc_id: set() for doc_id, _ in rows}
    for phrase in phrase_signatures(documents(spark, rows), min_bytes=1).collect():
        start = phrase.start - phrase.doc_id
        if phrase.level <= 3 and 200 <= start <= len(passage) - 200:
            interior_phrases[phrase.doc_id].add(
                (phrase.level, start, phrase.n_bytes, phrase.name)
            )
    assert len(interior_phrases[0]) > 500
    assert all(phrases == interior_phrases[0] for phrases in interior_phrases.values())


def test_similarity_decreases_with_edited_fraction(spark):
    text = generate_text(1, 600)
    other = generate_text(2, 600)
    pairs = [
        (text, text),
        (text, f"a new start {text}"),
        (text, text[:3000] + other[:1000]),
        (text, other),
        (None, ""),
        ("a", "b"),
    ]
    fingerprints = table(spark, "one string, two string", pairs).select(
        fingerprint("one").alias("one"), fingerprint("two").alias("two")
    )
    scores = [
        row[0]
        for row in fingerprints.select(likeness(F.col("one"), F.col("two"))).collect()
    ]
    identical, shifted, edited, unrelated, empty, single_char = scores
    assert (identical, empty, single_char) == (1, 1, 0)
    assert shifted > 0.9 and 0.4 < edited < 0.8 and unrelated < 0.05


def test_handles_edge_case_rows(spark, odd_rows):
    docs = documents(spark, odd_rows)
    result = fingerprint_documents(docs).collect()
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in odd_rows]
    texts = [text or "" for _, text in odd_rows]
    fingerprints = [row.fingerprint for row in result]
    assert (
        len(set(zip(texts, fingerprints))) == len(set(texts)) == len(set(fingerprints))
    )
    assert phrase_signatures(docs).filter("doc_id = 9").count() == bool(odd_rows)
