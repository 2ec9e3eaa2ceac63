"""Test the vectorized word helpers against plain Python string operations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalpost.llm.batches import BATCH_BYTES, map_batches
from pedalpost.llm.word_cache import WordCache
from pedalpost.llm.words import split_normalized_words, hash_ngrams, split_on_whitespace
from tests.llm.support import split_words

TEXTS = st.lists(st.none() | st.text("ab \t\n\x00é\u00a0東", max_size=40), max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_splits_each_text_and_hashes_words_without_collisions(texts):
    words = split_on_whitespace(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert np.diff(words.offsets).tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_normalization_lowercases_and_strips_ascii_and_multibyte_punctuation():
    words = split_normalized_words(pa.array(["“ÉCOLE”—d’été, ¿Qué? 東京。x-1", None]))
    assert b" ".join(words.strings().to_pylist()).decode() == "école d été qué 東京 x 1"


def test_ngram_hashes_respect_text_boundaries_and_word_order():
    words = split_on_whitespace(pa.array(["a b a", "b", "a b"]))
    positions, hashes = hash_ngrams(words.hashes(), words.offsets, 2)
    assert positions.tolist() == [0, 1, 4]
    assert hashes[0] == hashes[2] != hashes[1]


def test_batches_are_bounded_by_bytes(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    texts = spark.range(0, 100, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    assert (
        max(map_batches(texts, get_batch_sizes, "size bigint").collect()).size
        < BATCH_BYTES + 110_000
    )


@settings(database=None, deadline=None)
@given(st.lists(TEXTS, max_size=5))
def test_word_cache_handles_collisions_and_eviction(batches):
    def encode_as_byte_ids(words):
        return pa.array(
            [list(word) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_as_byte_ids, slots=3, max_bytes=200)
    for texts in batches:
        ids = cache.encode(pa.array(texts, pa.string())).to_pylist()
        assert ids == [list((text or "").encode()) for text in texts]
