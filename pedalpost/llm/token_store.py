"""Writing a corpus as one ordered stream of token ids, and reading it back.

A store is a directory of shard files, in the format described in ``token_files``, and a Parquet
``manifest`` with each shard's start offset in the stream. Every task attempt writes to a unique
file name, and only files in the committed manifest are read, so a failed or retried task cannot
corrupt a store.
"""

import functools
import itertools
import os
import uuid
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from pedalpost import filesystem
from pedalpost.filesystem import resolve_arrow_path
from pedalpost.llm.batches import (
    Batches,
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    map_batches,
    sizes_to_offsets,
)
from pedalpost.llm.corpus import estimate_partition_count, select_and_cast
from pedalpost.llm.token_files import DOCUMENT_DTYPE, ShardReader, ShardWriter
from pedalpost.llm.word_cache import WordCache, is_space_before_word

_SHARD_SCHEMA = "shard int, file string, n_documents bigint, n_tokens bigint"
_IDS_PER_BATCH = 1 << 20
_WORDS_PER_RUN = 200


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    block_ids: int = 65_536,
    shard_bytes: int = 128 << 20,
) -> None:
    """Encode every text, append ``eos_id``, and write all ids in ascending order of doc_id.

    ``tokenizer_path`` points to a file saved by the tokenizers library. The tokenizer adds no
    special tokens, and encodes their strings as ordinary text. A shard covers about ``shard_bytes``
    of text. ``path`` must be new or empty, on a file system that both Spark and Arrow can access
    from every executor.

    A null or empty text is stored as ``eos_id`` alone. Every row is stored, including duplicates;
    null ids sort last, and rows with the same id are ordered by text. An empty input produces an
    empty store.
    """
    spark = docs.sparkSession
    if filesystem.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    filesystem.make_directory(spark, path)
    store_uri = filesystem.get_qualified_uri(spark, path)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    token_lengths = _get_token_byte_lengths(Tokenizer.from_str(tokenizer_json))

    def write_shard(batches: Batches) -> Batches:
        shard_id = TaskContext.get().partitionId()
        file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.ids"
        fs, file_path = resolve_arrow_path(f"{store_uri}/{file_name}")
        encode = _load_encoder(tokenizer_json, token_lengths)
        with fs.open_output_stream(file_path) as stream:
            writer = ShardWriter(stream, block_ids)
            for batch in batches:
                ids, offsets = flatten_lists(encode(batch["text"]))
                doc_ids = batch["doc_id"]
                fields = [
                    doc_ids.fill_null(0),
                    doc_ids.is_valid(),
                    np.diff(offsets) + 1,
                ]
                records = np.rec.fromarrays(fields, dtype=DOCUMENT_DTYPE)
                writer.append(records, np.insert(ids.to_numpy(), offsets[1:], eos_id))
            records = writer.finish()
        counts = {
            "n_documents": [len(records)],
            "n_tokens": [int(records["n_tokens"].sum())],
        }
        yield pa.record_batch(
            {"shard": pa.array([shard_id], pa.int32()), "file": [file_name], **counts}
        )

    texts = select_and_cast(docs, doc_id="bigint", text="string")
    n_shards = estimate_partition_count(texts, shard_bytes)
    sort_key = F.asc_nulls_last("doc_id")
    sorted_texts = texts.repartitionByRange(n_shards, sort_key).sortWithinPartitions(
        sort_key, "text"
    )
    shards = map_batches(sorted_texts, write_shard, _SHARD_SCHEMA)
    # This unpartitioned window only processes one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("start", start).write.parquet(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, ids`` for every document; ``start`` is its global token offset."""
    store_uri = filesystem.get_qualified_uri(spark, path)

    def read_shards(batches: Batches) -> Batches:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with _open(f"{store_uri}/{shard['file']}") as stream:
                yield from _documents(ShardReader(stream), shard["start"])

    schema = "doc_id bigint, start bigint, ids array<int>"
    return map_batches(
        _repartition_by_shard(_read_manifest(spark, path)), read_shards, schema
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return the ids at offsets ``[start, stop)`` as ``start, ids`` rows, using the indexes."""
    store_uri = filesystem.get_qualified_uri(spark, path)

    def read_shards(batches: Batches) -> Batches:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            shard_start = shard["start"]
            end = min(stop - shard_start, shard["n_tokens"])
            with _open(f"{store_uri}/{shard['file']}") as stream:
                reader = ShardReader(stream)
                for offset in range(max(start - shard_start, 0), end, _IDS_PER_BATCH):
                    ids = reader.ids(offset, min(offset + _IDS_PER_BATCH, end)).view(
                        np.int32
                    )
                    yield pa.record_batch(
                        {"start": [shard_start + offset], "ids": [ids]}
                    )

    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    shards = _repartition_by_shard(_read_manifest(spark, path).filter(overlaps))
    return map_batches(shards, read_shards, "start bigint, ids array<int>")


def _open(uri: str) -> pa.NativeFile:
    fs, file_path = resolve_arrow_path(uri)
    return fs.open_input_file(file_path)


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        f"{path}/manifest"
    )


def _repartition_by_shard(shards: DataFrame) -> DataFrame:
    return shards.repartitionById(max(shards.count(), 1), "shard")


def _documents(reader: ShardReader, shard_start: int) -> Batches:
    offsets = sizes_to_offsets(reader.documents["n_tokens"])
    _, batch_starts = np.unique(offsets[:-1] // _IDS_PER_BATCH, return_index=True)
    for start, end in zip(batch_starts, [*batch_starts[1:], len(reader.documents)]):
        records = reader.documents[start:end]
        batch_offsets = offsets[start : end + 1]
        ids = reader.ids(batch_offsets[0], batch_offsets[-1]).view(np.int32)
        yield pa.record_batch(
            {
                "doc_id": pa.array(records["doc_id"].copy(), mask=~records["has_id"]),
                "start": shard_start + batch_offsets[:-1],
                "ids": list_array(ids, batch_offsets - batch_offsets[0]),
            }
        )


def _load_encoder(
    tokenizer_json: str, token_lengths: np.ndarray | None
) -> Callable[[pa.Array], pa.ListArray]:
    """Load an encoder, with a word cache if ``token_lengths`` is set (caching preserves ids)."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = functools.partial(tokenizer.encode_batch_fast, add_special_tokens=False)

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        ids = [encoding.ids for encoding in encode(texts.fill_null("").to_pylist())]
        return pa.array(ids, pa.list_(pa.int32()))

    def encode_words(words: pa.BinaryArray) -> pa.ListArray:
        """Encode words in concatenated runs, then split the ids back into words by byte length.

        Words are only concatenated where the pre-tokeniser will split them again.
        """
        data, offsets = flatten_bytes(words)
        continues_run = is_space_before_word(data)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        continues_run[::_WORDS_PER_RUN] = False
        runs = binary_array(data, offsets[~np.append(continues_run, False)]).cast(
            pa.string()
        )
        encodings = encode(runs.to_numpy(zero_copy_only=False).tolist())
        ids = np.fromiter(
            itertools.chain.from_iterable(enc.ids for enc in encodings), np.int32
        )
        return list_array(
            ids, np.searchsorted(sizes_to_offsets(token_lengths[ids]), offsets)
        )

    if token_lengths is None:
        return encode_texts
    # Disable the library's cache: it is redundant here, and outlives the task in a reused worker.
    tokenizer.model._resize_cache(0)
    return WordCache(encode_words).encode


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length for plain GPT-2-style byte-level BPE, otherwise None."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    is_gpt2_style = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and tokenizer.normalizer is None
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return lengths if is_gpt2_style else None
