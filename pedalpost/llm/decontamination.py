"""Detect benchmark items in training documents, including edited or paraphrased copies.

1. Corpus word frequencies identify each item's *seeds*: n-grams too rare to occur by chance.
   Rarity is estimated from word counts rather than n-gram counts, so a frequently leaked item
   does not lose its seeds.
2. A scan uses a fixed-size bitmap filter to extract the *passages* around candidate seeds.
3. Passages are joined to items on their seeds, and each pair is scored by Smith-Waterman alignment.

Texts are compared as lower-cased words without punctuation. Only passages are shuffled.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pedalpost.llm.alignment import MATCH_SCORE, Alignment, align
from pedalpost.llm.batches import (
    Batches,
    apply_arrow_udf,
    flatten_lists,
    list_array,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
)
from pedalpost.llm.corpus import with_document_key, select_and_cast, unwrap_rows
from pedalpost.llm.words import split_normalized_words, hash_ngrams
from pedalpost.operators.joins import lookup_join, with_group_size
from pedalpost.workspace import materialize

# Sizes of the two lookup tables sent to every task: 1 MB of word frequencies and a 16 MB bitmap.
_WORD_HASH_BUCKETS = 1 << 18
_FILTER_BITS = 1 << 27

_LEAK_SCHEMA = "struct<item_id: long, score: long, similarity: double, first_word: long, end_word: long>"


class LeakSearchConfig(NamedTuple):
    """Seed selection settings and alignment thresholds for leak detection.

    A seed is an n-gram of ``seed_words`` words that has a probability below 2 ** -``seed_bits`` or
    is in the rarer half of its item, regardless of how many items share it. Alignments extend up
    to ``margin`` words beyond the outermost seeds.

    A leak must score at least ``min_similarity`` relative to an exact match. Near *item-specific*
    seeds, a score equivalent to ``long_overlap`` exactly matching words is enough. A seed is
    item-specific if it occurs in at most ``template_items`` items, or if the item has no less
    widely shared n-gram. A shared prompt therefore only flags items that consist mostly of it.
    """

    seed_words: int = 3
    seed_bits: float = 24.0
    template_items: int = 8
    margin: int = 24
    min_similarity: float = 0.65
    long_overlap: int = 13


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id, item_id, score, similarity, first_word, end_word`` for every leak.

    ``benchmark`` has ``item_id`` and ``text``. Items with identical words are deduplicated, keeping
    the smallest id. Null texts and texts shorter than a seed never match. Rows with the same id and
    text are reported once. ``similarity`` is the score divided by that of an exact match.
    """
    return _find_leaks_by_key(docs, benchmark, config).select("key.doc_id", "leak.*")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id, contaminated, similarity, leaks`` for every row; see ``find_leaks``.

    Clean rows have similarity 0 and no leaks. Each row is checked on its own text regardless of id.
    """
    grouped = _find_leaks_by_key(docs, benchmark, config).groupBy("key")
    leaks_df = grouped.agg(F.sort_array(F.collect_list("leak")).alias("leaks"))
    return (
        with_document_key(docs)
        .join(leaks_df, "key", "left")
        .select(
            "doc_id",
            F.isnotnull("leaks").alias("contaminated"),
            F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
            F.coalesce("leaks", F.array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contaminated`` flags, leaving the rest unchanged."""
    contaminated_keys = materialize(
        _find_leaks_by_key(docs, benchmark, config).select("key")
    )
    clean_df = (
        with_document_key(docs)
        .select("key", "row")
        .join(contaminated_keys, "key", "left_anti")
    )
    return unwrap_rows(clean_df, docs.columns)


def _find_leaks_by_key(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    texts = with_document_key(docs).select("key", "text")
    items = materialize(_prepare_benchmark_items(benchmark))
    seeds = materialize(
        _select_seeds(items, _compute_word_surprisal(texts, items), config)
    )
    passages = materialize(_find_candidate_passages(texts, seeds, config))

    start = F.greatest(F.min("place") - config.margin, F.lit(0))
    end = F.max("place") + config.seed_words + config.margin
    specific_positions = F.collect_list(F.when(F.col("is_own"), F.col("place")))
    seed_matches = (
        lookup_join(passages.select("key", "start", F.inline("hits")), seeds, ["seed"])
        .groupBy("key", "start", "item")
        .agg(
            start.alias("first"),
            (end - start).alias("size"),
            specific_positions.alias("own_places"),
        )
    )
    candidates = seed_matches.join(passages, ["key", "start"]).select(
        "key",
        "item",
        (F.col("start") + F.col("first")).alias("start"),
        F.slice("passage", F.col("first") + 1, "size").alias("passage"),
        F.transform("own_places", lambda pos: pos - F.col("first")).alias("own_places"),
    )
    return _align_candidates(
        lookup_join(candidates, items, ["item"]), config
    ).distinct()


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    def hash_words(texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        return list_array(words.hashes().view(np.int64), words.offsets)

    return (
        select_and_cast(benchmark, item_id="bigint", text="string")
        .withColumn("words", apply_arrow_udf(hash_words, "array<bigint>", "text"))
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.monotonically_increasing_id())
    )


def _compute_word_surprisal(texts: DataFrame, items: DataFrame) -> np.ndarray:
    """Return the corpus-wide surprisal, in bits, of each word hash bucket."""
    words = items.select(F.explode("words").alias("word"))
    buckets_df = words.select(F.pmod("word", F.lit(_WORD_HASH_BUCKETS)))
    # An extra bucket holds the total word count.
    tracked_buckets = np.append(
        buckets_df.distinct().toArrow()[0].to_numpy(), _WORD_HASH_BUCKETS
    )

    def count_words(batches: Batches) -> Batches:
        counts = np.zeros(_WORD_HASH_BUCKETS + 1, np.int64)
        for batch in batches:
            hashes = split_normalized_words(batch["text"]).hashes().view(np.int64)
            counts[:-1] += np.bincount(
                hashes % _WORD_HASH_BUCKETS, minlength=_WORD_HASH_BUCKETS
            )
            counts[-1] += len(hashes)
        nonempty_buckets = tracked_buckets[counts[tracked_buckets] > 0]
        yield pa.record_batch(
            {"cell": nonempty_buckets, "uses": counts[nonempty_buckets]}
        )

    counts_df = map_batches(
        texts.select("text"), count_words, "cell bigint, uses bigint"
    )
    buckets, freqs = (
        col.to_numpy() for col in counts_df.groupBy("cell").sum("uses").toArrow()
    )
    totals = np.ones(_WORD_HASH_BUCKETS + 1)
    totals[buckets] += freqs
    return np.log2(totals[-1] / totals[:-1]).astype(np.float32)


def _select_seeds(
    items: DataFrame, word_surprisal: np.ndarray, config: LeakSearchConfig
) -> DataFrame:
    """Return ``seed, item, is_own`` for rare n-grams of each item and of its item-specific text."""

    def extract_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            words, offsets = flatten_lists(batch["words"])
            hashes = words.to_numpy()
            positions, seeds = hash_ngrams(
                hashes.view(np.uint64), offsets, config.seed_words
            )
            buckets = (
                hashes[positions[:, None] + np.arange(config.seed_words)]
                % _WORD_HASH_BUCKETS
            )
            item_keys = batch["item"].take(
                np.searchsorted(offsets, positions, "right") - 1
            )
            columns = [
                item_keys,
                seeds.view(np.int64),
                word_surprisal[buckets].sum(axis=1),
            ]
            yield pa.record_batch(columns, ["item", "seed", "bits"])

    item_window = Window.partitionBy("item")
    max_items = F.greatest(
        F.min("n_items").over(item_window), F.lit(config.template_items)
    )
    specific_median = F.median(F.when(F.col("is_own"), F.col("bits"))).over(item_window)
    min_bits = F.least(
        F.median("bits").over(item_window), specific_median, F.lit(config.seed_bits)
    )
    ngrams = map_batches(
        items, extract_ngrams, "item bigint, seed bigint, bits float"
    ).distinct()
    return (
        with_group_size(ngrams, "seed", "n_items")
        .withColumn("is_own", F.col("n_items") <= max_items)
        .withColumn("is_rare", F.col("bits") >= min_bits)
        .where("is_rare")
        .select("seed", "item", "is_own")
    )


def _find_candidate_passages(
    texts: DataFrame, seeds: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return ``key, start, passage, hits`` for each span of words around candidate seeds."""
    bits_df = seeds.select(F.pmod("seed", F.lit(_FILTER_BITS)).cast("int").alias("bit"))
    bitmap_df = bits_df.groupBy(F.expr("bit div 64")).agg(
        F.expr("bit_or(shiftleft(1L, bit % 64))")
    )
    # Collect only the bitmap's non-zero 64-bit words to the driver.
    sparse_bitmap = [col.to_numpy() for col in bitmap_df.toArrow()]
    bitmap_broadcast = texts.sparkSession.sparkContext.broadcast(sparse_bitmap)

    def extract_passages(batches: Batches) -> Batches:
        indices, bitmasks = bitmap_broadcast.value
        bitmap = np.zeros(_FILTER_BITS // 64, np.uint64)
        bitmap[indices] = bitmasks.view(np.uint64)
        for batch in batches:
            words = split_normalized_words(batch["text"])
            hashes, offsets = words.hashes(), words.offsets
            positions, ngrams = hash_ngrams(hashes, offsets, config.seed_words)
            bit_indices = ngrams % _FILTER_BITS
            is_hit = (bitmap[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
            positions = positions[is_hit]
            ngrams = ngrams[is_hit].view(np.int64)

            rows = np.searchsorted(offsets, positions, "right") - 1
            span_starts = np.maximum(positions - config.margin, offsets[rows])
            span_ends = np.minimum(
                positions + config.seed_words + config.margin, offsets[rows + 1]
            )
            is_boundary = np.ones(len(positions) + 1, bool)
            is_boundary[1:-1] = span_starts[1:] >= span_ends[:-1]
            rows = rows[is_boundary[:-1]]
            starts = span_starts[is_boundary[:-1]]
            sizes = span_ends[is_boundary[1:]] - starts
            hit_offsets = np.flatnonzero(is_boundary)
            rel_positions = positions - np.repeat(starts, np.diff(hit_offsets))
            hits = pa.StructArray.from_arrays(
                [rel_positions.astype(np.int32), ngrams], ["place", "seed"]
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "start": starts - offsets[rows],
                    "passage": list_array(
                        hashes[concat_ranges(starts, sizes)].view(np.int64),
                        sizes_to_offsets(sizes),
                    ),
                    "hits": list_array(hits, hit_offsets),
                }
            )

    columns_ddl = "start bigint, passage array<bigint>, hits array<struct<place: int, seed: bigint>>"
    return map_batches(
        texts, extract_passages, f"{texts.select('key').schema.toDDL()}, {columns_ddl}"
    )


def _align_candidates(pairs: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Return ``key, leak`` where ``passage`` and item ``words`` meet the alignment threshold."""
    leak_type = to_arrow_type(DataType.fromDDL(_LEAK_SCHEMA))

    def score_pairs(batches: Batches) -> Batches:
        for batch in batches:
            leaks = {}
            for row, start in enumerate(batch["start"].to_pylist()):
                item, passage, specific_positions = (
                    batch[name][row].values.to_numpy()
                    for name in ("words", "passage", "own_places")
                )
                if alignment := _find_leak_alignment(
                    item, passage, specific_positions, config
                ):
                    similarity = alignment.score / (MATCH_SCORE * len(item))
                    item_id = batch["item_id"][row].as_py()
                    span = (alignment.first, alignment.end)
                    leaks[row] = (
                        item_id,
                        alignment.score,
                        similarity,
                        *np.add(start, span),
                    )
            keys = batch["key"].take(pa.array(leaks.keys(), pa.int64()))
            yield pa.record_batch(
                {"key": keys, "leak": pa.array(leaks.values(), leak_type)}
            )

    return map_batches(
        pairs, score_pairs, f"{pairs.select('key').schema.toDDL()}, leak {_LEAK_SCHEMA}"
    )


def _find_leak_alignment(
    item: np.ndarray,
    passage: np.ndarray,
    specific_positions: np.ndarray,
    config: LeakSearchConfig,
) -> Alignment | None:
    """Return an alignment that qualifies as a leak, if any, given item-specific seed positions."""
    similarity_threshold = MATCH_SCORE * config.min_similarity * len(item)
    if not len(specific_positions):
        return align(item, passage, similarity_threshold)
    min_score = min(similarity_threshold, MATCH_SCORE * config.long_overlap)
    alignment = align(item, passage, min_score)
    if not alignment or alignment.score >= similarity_threshold:
        return alignment
    if np.any(
        (alignment.first <= specific_positions) & (specific_positions < alignment.end)
    ):
        return alignment
    # The best match covers only shared text and may mask a shorter one near item-specific seeds.
    start = max(int(specific_positions.min()) - config.margin, 0)
    end = specific_positions.max() + config.seed_words + config.margin
    alignment = align(item, passage[start:end], min_score)
    return alignment and Alignment(
        alignment.score, start + alignment.first, start + alignment.end
    )
