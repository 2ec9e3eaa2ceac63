"""Tests that token store contents match full-text encoding by the tokenizers library."""

import io
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pedalpost.llm.corpus import get_tokenizer_path
from pedalpost.llm.queries import END_ID, TOKENIZER_FILE, stored_tokens
from pedalpost.llm.token_files import DOCUMENT_DTYPE, ShardReader, ShardWriter
from pedalpost.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from tests.llm.support import assert_rows_equal, documents, generate_text
from tests.llm.test_bpe import EDGE_CASE_FRAGMENTS


def expected_token_stream(rows, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    start = 0
    tokenizer.encode_special_tokens = True
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        yield doc_id, start, ids
        start += len(ids)


def stored(spark, rows, store_dir, tokenizer_file=TOKENIZER_FILE):
    write_token_store(
        documents(spark, rows),
        str(store_dir),
        get_tokenizer_path(tokenizer_file),
        END_ID,
        block_ids=50,
    )
    return read_token_store(spark, str(store_dir))


def test_sample_matches_reference_tokenizer(spark, sample_dir, sample_documents):
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected_token_stream(sample_documents)
    ]
    assert_rows_equal(stored_tokens(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark, tmp_path, odd_rows):
    assert_rows_equal(
        stored(spark, odd_rows, tmp_path / "odd näme"), expected_token_stream(odd_rows)
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(spark, tmp_path, name):
    rng = random.Random(1)
    rows = [(-n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=60))) for n in range(300)]
    assert_rows_equal(
        stored(spark, rows, tmp_path, name), expected_token_stream(rows, name)
    )


def test_reads_span_shards_and_ignore_orphan_files(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(40)]
    stored(spark, rows, tmp_path)
    (tmp_path / "shard-000001-lost.ids").write_bytes(b"half a file")
    assert_rows_equal(
        read_token_store(spark, str(tmp_path)), expected_token_stream(rows)
    )

    chunks = read_token_range(spark, str(tmp_path), 123, 1777).sort("start").collect()
    all_tokens = [token for _, _, ids in expected_token_stream(rows) for token in ids]
    assert len(chunks) > 1 and chunks[0].start == 123
    assert [token for chunk in chunks for token in chunk.ids] == all_tokens[123:1777]
    with pytest.raises(FileExistsError):
        stored(spark, rows, tmp_path)


def test_shard_supports_uint32_ids_and_decodes_only_requested_blocks():
    ids = np.random.default_rng(0).integers(50_000, size=40_000).astype("<u4")
    ids[-1] = 2**32 - 1
    stream = io.BytesIO()
    writer = ShardWriter(stream, block_ids=10_000)
    writer.append(np.array([(7, True, len(ids))], DOCUMENT_DTYPE), ids)
    writer.finish()
    assert len(stream.getvalue()) < 0.51 * ids.nbytes

    corrupted_shard = ShardReader(io.BytesIO(bytes(100) + stream.getvalue()[100:]))
    assert corrupted_shard.ids(19_999, 40_000).tolist() == ids[19_999:].tolist()
    with pytest.raises(ValueError):
        ShardReader(io.BytesIO(stream.getvalue()[:-1]))
