"""Deduplicate runs of lines with content-defined chunking, using only Spark SQL functions.

A rolling hash over the most recent line hashes determines chunk boundaries. Identical lines are
therefore chunked the same way at any offset, and inserting a line affects only the adjacent
chunks. Chunks are counted by hash; only those with a duplicate hash are compared byte for byte.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpost.functions.columns import evaluate_once
from pedalpost.llm.corpus import with_document_key, unwrap_rows
from pedalpost.operators.joins import lookup_join
from pedalpost.workspace import materialize


def split_line_chunks(
    docs: DataFrame, min_lines: int = 2, window: int = 2
) -> DataFrame:
    """Split each text into contiguous chunks and return ``key, first, end, hash, is_blank``.

    Lines are split on line feeds and indexed from 0; a chunk covers ``[first, end)``. A boundary
    falls where the rolling hash of ``window`` lines is a strict local minimum within ``min_lines``.
    Chunks therefore have at least ``min_lines`` lines, unless the text is shorter, and nearly twice
    as many on average.
    """

    def rolling_hash(_: Column, index: Column) -> Column:
        window_hashes = [
            F.zeroifnull(F.get("hashes", index - lag)) for lag in range(window)
        ]
        return functools.reduce(
            lambda acc, x: x.bitwiseXOR(_rotate_left(acc)), window_hashes
        )

    def is_chunk_boundary(end: Column) -> Column:
        current_hash = F.get("rolled", end - 1)
        n_lines = F.size("rolled")
        is_local_min = end.between(min_lines, n_lines - min_lines)
        for step in range(1, min_lines):
            is_local_min &= current_hash < F.least(
                *(F.get("rolled", end - 1 + offset) for offset in (-step, step))
            )
        return is_local_min | (end == n_lines)

    def build_chunk(end: Column, index: Column) -> Column:
        first = F.zeroifnull(F.get("ends", index - 1))
        return F.struct(
            first.alias("first"),
            end.alias("end"),
            _join_line_range(first, end).alias("bytes"),
        )

    ends = F.filter(F.sequence(F.lit(1), F.size("rolled")), is_chunk_boundary)
    return (
        _with_lines(with_document_key(docs).filter(F.col("text").isNotNull()))
        .select(
            "key",
            "lines",
            evaluate_once(F.transform("lines", _line_hash)).alias("hashes"),
        )
        .select(
            "key",
            "lines",
            evaluate_once(F.transform("hashes", rolling_hash)).alias("rolled"),
        )
        .select("key", "lines", evaluate_once(ends).alias("ends"))
        .select("key", F.inline(F.transform("ends", build_chunk)))
        .withColumns(
            {"hash": F.xxhash64("bytes"), "is_blank": ~F.col("bytes").rlike(r"\S")}
        )
        .drop("bytes")
    )


def strip_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, window: int = 2
) -> DataFrame:
    """Remove duplicate chunks and return ``doc_id, text, n_lines, n_removed_lines`` for every row.

    For non-blank chunks of at least ``min_lines`` lines, only the first occurrence is kept, ordered
    by doc_id (nulls last) and then line number. All other lines are unchanged. A null text stays
    null and has no lines; a text with every line removed becomes empty. Rows with the same id and
    text get the same result, and different texts with the same id are ordered by their hash.
    """
    stripped = _strip_duplicate_spans(docs, min_lines, window)
    return stripped.select("doc_id", "text", "n_lines", "n_removed_lines")


def drop_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, window: int = 2
) -> DataFrame:
    """Return ``docs`` with texts from ``strip_repeated_chunks``, dropping rows that lost all lines.

    If an ``n_chars`` column exists, it is recomputed for modified texts.
    """
    is_unchanged = F.col("n_removed_lines") == 0
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        index = docs.columns.index("n_chars")
        length = F.length("text").cast(docs.schema[index].dataType)
        updates["n_chars"] = F.when(
            is_unchanged, F.col(f"row.column_{index}")
        ).otherwise(length)
    should_keep = is_unchanged | (F.col("n_removed_lines") < F.col("n_lines"))
    return unwrap_rows(
        _strip_duplicate_spans(docs, min_lines, window).filter(should_keep),
        docs.columns,
        **updates,
    )


def _strip_duplicate_spans(docs: DataFrame, min_lines: int, window: int) -> DataFrame:
    texts = with_document_key(docs).drop("doc_id")
    is_eligible = (F.col("end") - F.col("first") >= min_lines) & ~F.col("is_blank")
    chunks = materialize(
        split_line_chunks(docs, min_lines, window).filter(is_eligible).drop("is_blank")
    )
    duplicate_spans = find_duplicate_spans(texts, chunks)

    spans = F.col("spans")
    n_lines = F.zeroifnull(F.array_size("lines"))
    gap_starts = F.array_prepend(spans["end"], 0)
    gap_ends = F.array_append(spans["first"], n_lines)
    retained_segments = F.zip_with(gap_starts, gap_ends, _join_line_range)
    span_lengths = F.zip_with(
        spans["end"], spans["first"], lambda end, first: end - first
    )
    return _with_lines(texts.join(duplicate_spans, "key", "left")).select(
        "row",
        "key.doc_id",
        F.when(spans.isNull(), F.col("text"))
        .otherwise(F.array_join(retained_segments, "\n"))
        .alias("text"),
        n_lines.cast("bigint").alias("n_lines"),
        F.zeroifnull(F.reduce(span_lengths, F.lit(0), _add))
        .cast("bigint")
        .alias("n_removed_lines"),
    )


def find_duplicate_spans(texts: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return ``key, spans`` for chunks that are byte-identical to an earlier chunk."""
    duplicate_hashes = chunks.groupBy("hash").count().filter("count > 1").select("hash")
    candidate_spans = _collect_spans_by_key(
        lookup_join(chunks, duplicate_hashes, ["hash"])
    )

    def with_bytes(span: Column) -> Column:
        return span.withField("bytes", _join_line_range(span["first"], span["end"]))

    sort_key = F.struct(F.isnull("key.doc_id").alias("has_no_id"), "key", "first")
    candidates = _with_lines(texts.join(candidate_spans, "key")).select(
        "key", F.inline(F.transform("spans", with_bytes))
    )
    originals = candidates.groupBy("bytes").agg(F.min(sort_key).alias("original"))
    return _collect_spans_by_key(
        lookup_join(candidates, originals, ["bytes"]).filter(
            sort_key != F.col("original")
        )
    )


def _collect_spans_by_key(chunks: DataFrame) -> DataFrame:
    spans = F.sort_array(F.collect_set(F.struct("first", "end")))
    return chunks.groupBy("key").agg(spans.alias("spans"))


def _with_lines(texts: DataFrame) -> DataFrame:
    return texts.withColumn("lines", evaluate_once(F.split("text", "\n")))


def _join_line_range(first: Column, end: Column) -> Column:
    """Concatenate ``lines[first:end]`` with newlines, or return null if the range is empty."""
    # Avoid slice: inside a lambda, it would copy all lines on every call.
    lines = F.transform(F.sequence(first, end - 1), lambda index: F.get("lines", index))
    return F.when(first < end, F.array_join(lines, "\n"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(line)


def _add(left: Column, right: Column) -> Column:
    return left + right


def _rotate_left(value: Column) -> Column:
    return F.shiftleft(value, 1).bitwiseOR(F.shiftrightunsigned(value, 63))
