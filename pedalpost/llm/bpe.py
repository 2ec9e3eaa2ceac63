"""Byte-level BPE encoding and decoding.

Long texts are split into overlapping chunks and pre-tokenised by separate tasks. A scan that starts
mid-text may be misaligned at first, but once it reaches a boundary found in the previous chunk, the
two scans stay in sync. Chunks are stitched at that sync point and the resulting segments are
encoded in parallel, so the token ids match those of a single pass over the whole text.
"""

import base64
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalpost.functions.columns import evaluate_once
from pedalpost.llm.batches import (
    Batches,
    apply_arrow_udf,
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
)
from pedalpost.llm.corpus import with_document_key
from pedalpost.llm.merges import MergeTable
from pedalpost.llm.split_patterns import compile_split_pattern
from pedalpost.llm.word_cache import WordCache

# The GPT-2 pre-tokeniser: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary(NamedTuple):
    """Token ranks, which are also the token ids, and the pre-tokenisation pattern.

    The pattern must be GPT-style: it matches every character, uses no lookbehind, and starts a
    pre-token wherever ``WordCache`` expects one.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return Vocabulary(ranks, pattern)


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Tokenise every row and return ``doc_id, ids``, without special tokens.

    Null or empty text yields no tokens. Duplicate rows and null document ids are preserved. Texts
    that fit in one chunk skip stitching and are not shuffled. The output does not depend on
    ``chunk_chars`` or ``overlap``.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("overlap must be between 1 and chunk_chars")
    merges = MergeTable(vocabulary.ranks)
    texts = with_document_key(docs).select(
        "key", F.coalesce("text", F.lit("")).alias("text")
    )
    is_long = F.length("text") > chunk_chars
    null_stop = F.lit(None).cast("int").alias("stop")
    short_df = texts.filter(~is_long).select("key.doc_id", "text", null_stop)

    chunks = _split_overlapping_chunks(texts.filter(is_long), chunk_chars, overlap)
    segments = _stitch_chunks(chunks, vocabulary.pattern, chunk_chars, overlap)
    sorted_segments = F.sort_array(F.collect_list(F.struct("segment", "ids")))
    long_df = (
        _encode_segments(segments, vocabulary, merges)
        .groupBy("key", "copies")
        .agg(F.flatten(sorted_segments["ids"]).alias("ids"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
    return _encode_segments(short_df, vocabulary, merges).unionByName(
        long_df.select("key.doc_id", "ids")
    )


def decode_token_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to raw bytes, which are invalid UTF-8 if the list splits a character.

    A null list decodes to empty bytes. An out-of-vocabulary id raises an error.
    """
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
    )

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        flat_ids, offsets = flatten_lists(id_lists)
        decoded = tokens.take(flat_ids)
        if decoded.null_count:
            raise ValueError("an id is not in the vocabulary")
        data, token_offsets = flatten_bytes(decoded)
        return binary_array(data, token_offsets[offsets])

    return apply_arrow_udf(decode_batch, "binary", ids)


def pack_token_ids(ids: Column | str) -> Column:
    """Serialise token ids as little-endian uint32 values. A null list yields empty bytes."""

    def pack_batch(id_lists: pa.ListArray) -> pa.Array:
        flat_ids, offsets = flatten_lists(id_lists)
        return binary_array(flat_ids.to_numpy().astype("<u4"), offsets)

    return apply_arrow_udf(pack_batch, "binary", ids)


def _split_overlapping_chunks(
    texts: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return ``key, chunk, text, copies``; each chunk overlaps the next by ``overlap`` chars."""
    base_chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0)

    def append_overlap(base_chunk: Column, index: Column) -> Column:
        return F.concat_ws(
            "", base_chunk, F.left(F.get("cores", index + 1), F.lit(overlap))
        )

    return (
        texts.select("key", evaluate_once(base_chunks).alias("cores"))
        .select(
            "key",
            F.posexplode(F.transform("cores", append_overlap)).alias("chunk", "text"),
        )
        .groupBy("key", "chunk", "text")
        .agg(F.count("*").alias("copies"))
    )


def _stitch_chunks(
    chunks: DataFrame, pattern: str, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return segments whose ``text`` starts on a verified boundary and is valid up to ``stop``.

    If two chunks share no boundary in their overlap, later sync points cannot be trusted, so the
    rest of that text becomes one segment. The last segment of a text has a null ``stop``.
    """
    splitter = compile_split_pattern(pattern)

    def find_boundaries(texts: pa.Array) -> pa.Array:
        boundaries = []
        for text in texts.to_pylist():
            # Skip the last two pre-tokens, which truncating the chunk may have changed.
            ends = sizes_to_offsets(
                [len(piece) for piece in splitter.findall(text)[:-2]]
            )
            head = ends[ends <= overlap]
            tail = ends[ends >= chunk_chars] - chunk_chars
            boundaries.append([head.tolist(), tail.tolist()])
        return pa.array(boundaries, pa.list_(pa.list_(pa.int32())))

    window = Window.partitionBy("key").orderBy("chunk")
    head = F.col("boundaries")[0]
    tail = F.col("boundaries")[1]
    sync_point = F.array_min(F.array_intersect(tail, F.lead(head).over(window)))
    is_synced = F.count("seam").over(window) == F.col("chunk") + 1
    stop = F.col("stop")
    base_chunk = F.left("text", F.lit(chunk_chars))
    start = F.zeroifnull(F.lag(stop).over(window))
    segment_cols = {
        "segment": F.count(stop).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "text": F.substr(
            F.when(stop.isNull(), base_chunk).otherwise(F.col("text")), start + 1
        ),
        "stop": chunk_chars + stop - start,
    }
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "text")))
    return (
        chunks.withColumn(
            "boundaries", apply_arrow_udf(find_boundaries, "array<array<int>>", "text")
        )
        .withColumn("seam", sync_point)
        .withColumn("stop", F.when(is_synced, F.col("seam")))
        .withColumns(segment_cols)
        .groupBy("key", "copies", "segment")
        .agg(
            F.array_join(sorted_chunks["text"], "").alias("text"),
            F.max(stop).alias("stop"),
        )
    )


def _encode_segments(
    segments: DataFrame, vocabulary: Vocabulary, merges: MergeTable
) -> DataFrame:
    """Replace ``text`` with its token ``ids``, truncated at the character offset ``stop``."""
    passthrough_schema = segments.drop("text", "stop").schema
    splitter = compile_split_pattern(vocabulary.pattern)
    token_sizes = np.zeros(max(vocabulary.ranks.values()) + 1, np.int32)
    token_sizes[list(vocabulary.ranks.values())] = [
        len(token) for token in vocabulary.ranks
    ]

    def encode_words(words: pa.BinaryArray) -> pa.ListArray:
        pieces = [
            splitter.findall(word.decode())
            for word in words.to_numpy(zero_copy_only=False)
        ]
        ids = merges.encode(
            [piece.encode() for word_pieces in pieces for piece in word_pieces]
        )
        return list_array(
            ids.values, ids.offsets.to_numpy()[sizes_to_offsets(list(map(len, pieces)))]
        )

    def encode_batches(batches: Batches) -> Batches:
        cache = WordCache(encode_words)
        for batch in batches:
            ids, offsets = flatten_lists(cache.encode(batch["text"]))
            byte_offsets = sizes_to_offsets(token_sizes[ids.to_numpy()])
            ends = np.searchsorted(
                byte_offsets, byte_offsets[offsets[:-1]] + batch["stop"].to_numpy()
            )
            counts = ends - offsets[:-1]
            if counts.sum() < len(ids):
                ids = ids.take(concat_ranges(offsets[:-1], counts))
            truncated_ids = list_array(ids, sizes_to_offsets(counts))
            yield batch.select(passthrough_schema.names).append_column(
                "ids", truncated_ids
            )

    stop_byte = F.octet_length(F.coalesce(F.left("text", "stop"), "text"))
    input_df = segments.withColumn("stop", stop_byte)
    return map_batches(
        input_df, encode_batches, f"{passthrough_schema.toDDL()}, ids array<int>"
    )
