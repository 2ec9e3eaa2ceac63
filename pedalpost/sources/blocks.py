"""Byte-exact, block-based readers for text files.

Spark's text source does not expose offsets, strips byte order marks and cannot seek within a split.
These readers derive blocks from file sizes, and each task reads only what it needs from its blocks,
so no text is shuffled. Executors access the files through Arrow's file systems. A compressed file
is not splittable and is read by a single task; its offsets refer to uncompressed bytes.
"""

import io
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpost.filesystem import resolve_arrow_path, get_total_bytes
from pedalpost.sources.lines import (
    BYTE_ORDER_MARK,
    extract_file_name,
    extract_part_offset,
)

_BOM_BYTE_LENGTH = len(BYTE_ORDER_MARK.encode())
_COMPRESSED_FILE_PATTERN = r"\.(bz2|gz|zst)$"
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_READ = 64 << 10
_LINES_PER_BATCH = 2048


def read_lines_with_offsets(
    spark: SparkSession, path: str, block_bytes: int = 16 << 20
) -> DataFrame:
    """Read a file, folder or glob as a line table with each line's ``byte_offset``.

    ``position`` holds the ``block`` in which the line starts and its zero-based ``row`` within it.
    """
    return read_block_heads(spark, path, block_bytes, math.inf)


def read_block_heads(
    spark: SparkSession,
    path: str,
    block_bytes: int,
    max_lines: float,
    pattern: str = "",
) -> DataFrame:
    """Like ``read_lines_with_offsets``, for each block's first ``max_lines`` pattern matches."""
    parts = _list_file_parts(spark, path)
    total_bytes = get_total_bytes(spark, path)
    num_tasks = max(
        min(
            math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
        ),
        total_bytes // _BYTES_PER_TASK + 1,
    )
    first, last = (
        F.expr(f"({offset}) div {block_bytes:d}")
        for offset in ("start", "start + size - 1")
    )
    block_ids = F.sequence(first, F.when(F.col("is_compressed"), first).otherwise(last))
    blocks = parts.withColumn("block", F.explode(block_ids)).repartition(
        num_tasks, "file_name", "block"
    )
    return _read_blocks(blocks, block_bytes, max_lines, pattern)


def read_first_line(spark: SparkSession, path: str) -> DataFrame:
    """Read the first line of the first non-empty file by name, without opening other files."""
    first_part = _list_file_parts(spark, path).orderBy("file_name", "start").limit(1)
    return _read_blocks(first_part.withColumn("block", F.lit(0)), math.inf, 1, "")


def _list_file_parts(spark: SparkSession, path: str) -> DataFrame:
    """List the metadata of non-empty files and file parts without opening them."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    uri = F.col("_metadata.file_path")
    bom_bytes = F.when(extract_part_offset(uri).isNull(), 0).otherwise(_BOM_BYTE_LENGTH)
    return files.select(
        extract_file_name(uri).alias("file_name"),
        F.zeroifnull(extract_part_offset(uri)).alias("start"),
        (F.col("length") - bom_bytes).alias("size"),
        bom_bytes.alias("skipped"),
        uri.rlike(_COMPRESSED_FILE_PATTERN).alias("is_compressed"),
        uri.alias("uri"),
    ).filter("size > 0")


def _read_blocks(
    blocks: DataFrame, block_bytes: float, max_lines: float, pattern: str
) -> DataFrame:
    matches_pattern = re.compile(pattern.encode()).match

    def iter_first_matches(splits: Iterator[dict]) -> Iterator[tuple]:
        match_counts = Counter()
        for split in splits:
            spans_blocks = split["is_compressed"] and block_bytes < math.inf
            for offset, line in _iter_block_lines(split, block_bytes):
                block = int(offset // block_bytes)
                if match_counts[block] < max_lines and matches_pattern(line):
                    yield split["file_name"], block, match_counts[block], offset, line
                    match_counts[block] += 1
                if match_counts[block] >= max_lines and not spans_blocks:
                    return

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (row for batch in batches for row in batch.to_pylist())
        by_block = itertools.groupby(
            splits, lambda split: (split["file_name"], split["block"])
        )
        rows = (
            row
            for _, block_splits in by_block
            for row in iter_first_matches(block_splits)
        )
        for batch_rows in itertools.batched(rows, _LINES_PER_BATCH):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*batch_rows)], list(types)
            )

    types = dict(
        file_name="string", block="long", row="long", byte_offset="long", line="binary"
    )
    schema = ", ".join(map(" ".join, types.items()))
    return (
        blocks.sortWithinPartitions("file_name", "block", "start")
        .mapInArrow(read_partition, schema)
        .withColumns(
            {"position": F.struct("block", "row"), "line": F.col("line").cast("string")}
        )
        .drop("block", "row")
    )


def _iter_block_lines(split: dict, block_bytes: float) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each line in a file part that starts in the split's block."""
    fs, file_path = resolve_arrow_path(split["uri"])
    open_file = fs.open_input_stream if split["is_compressed"] else fs.open_input_file
    end = math.inf if split["is_compressed"] else (split["block"] + 1) * block_bytes
    with io.BufferedReader(open_file(file_path), _BYTES_PER_READ) as stream:
        offset = split["start"]
        if split["block"] and offset < end - block_bytes:
            # Skip the line containing the byte before this block; it belongs to an earlier block.
            offset = end - block_bytes - 1
            stream.seek(offset - split["start"] + split["skipped"])
            offset += len(stream.readline(block_bytes + 1))
        else:
            stream.read(split["skipped"])
        while offset < end and (raw_line := stream.readline()):
            yield offset, raw_line.removesuffix(b"\n").removesuffix(b"\r")
            offset += len(raw_line)
