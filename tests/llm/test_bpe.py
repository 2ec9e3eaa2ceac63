"""BPE encoding must produce the same token ids as tiktoken, regardless of how text is chunked."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PythonException

from pedalpost.llm import bpe
from pedalpost.llm.corpus import get_tokenizer_path
from pedalpost.llm.merges import MergeTable
from pedalpost.llm.queries import RANK_FILE, bpe_digests
from pedalpost.llm.split_patterns import compile_split_pattern
from tests.llm.support import assert_rows_equal, documents

# Fragments that are split incorrectly if a regex scan starts or stops in the middle of a text.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u2003.,'é東🙂7",
    "  ",
    "'s",
    "'ll",
    "!'",
    "the",
    "l",
    "s",
    "\r\n",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(get_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_sample_digests_match_tiktoken(
    spark, sample_dir, sample_documents, expected_ids
):
    expected = [
        (
            doc_id,
            len(ids := expected_ids(text)),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sample_documents
    ]
    assert_rows_equal(bpe_digests(spark, sample_dir), expected)


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(24, 16), (7, 7), (5, 1)])
def test_chunk_boundaries_do_not_change_token_ids(
    spark, vocabulary, expected_ids, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 90)))
        for _ in range(300)
    ]
    texts += [
        f"a few words {fragment * 70} and some more words after it"
        for fragment in EDGE_CASE_FRAGMENTS
    ]
    rows = list(enumerate(texts))
    encoded = bpe.encode_documents(
        documents(spark, rows * 2), vocabulary, chunk_chars, overlap
    )
    assert_rows_equal(
        encoded, [(doc_id, expected_ids(text)) for doc_id, text in rows * 2]
    )


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"])
def test_unicode_character_classes_match_tiktoken(pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    expected = bytes(encoding.encode_ordinary(all_chars)).decode()
    assert set(compile_split_pattern(pattern).findall(all_chars)) == set(expected)


def test_token_ids_match_tiktoken_for_recently_assigned_characters(
    spark, vocabulary, expected_ids
):
    rows = list(
        enumerate(
            f"a{char}'s 1{char}'ll do" * 3 for char in "\u088f\U00011de0\U000323b0"
        )
    )
    encoded = bpe.encode_documents(
        documents(spark, rows), vocabulary, chunk_chars=16, overlap=12
    )
    assert_rows_equal(encoded, [(doc_id, expected_ids(text)) for doc_id, text in rows])


def test_edge_case_documents_round_trip(spark, vocabulary, expected_ids, odd_rows):
    encoded = bpe.encode_documents(documents(spark, odd_rows), vocabulary)
    expected = [
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in odd_rows
    ]
    assert_rows_equal(
        encoded.withColumn("bytes", bpe.decode_token_ids("ids", vocabulary)), expected
    )


def test_merges_match_tiktoken_for_short_and_long_pieces(vocabulary, expected_ids):
    rng = random.Random(0)
    pieces = [
        "".join(rng.choices("aeinstüß", k=size))
        for size in range(1, 90)
        for _ in range(9)
    ]
    ids = MergeTable(vocabulary.ranks).encode([piece.encode() for piece in pieces])
    assert ids.to_pylist() == [expected_ids(piece) for piece in pieces]


def test_decoding_returns_raw_bytes_and_rejects_unknown_ids(spark, vocabulary):
    partial_utf8_id = vocabulary.ranks[b"\xc3"]
    id_lists = spark.sql(f"VALUES (array({partial_utf8_id})), (NULL) AS lists(ids)")
    assert_rows_equal(
        id_lists.select(bpe.decode_token_ids("ids", vocabulary)), [(b"\xc3",), (b"",)]
    )
    with pytest.raises(PythonException):
        spark.sql("SELECT array(999999) AS ids").select(
            bpe.decode_token_ids("ids", vocabulary)
        ).collect()
