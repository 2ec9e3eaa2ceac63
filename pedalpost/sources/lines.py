"""Readers that load text files as tables of lines with their source file and position.

A *line table* has the columns ``file_name``, ``position`` and ``line``. Positions are sort keys for
the lines of a file and cost nothing to compute. These readers run entirely in the JVM and strip a
file's leading byte order mark (BOM), so its first line parses like any other. See
``sources.blocks`` for a reader that preserves every byte and reports offsets.

A file is either a regular file or a ``file_name=<name>`` folder of parts. If order matters, each
part is stored in a ``start=<byte offset>`` folder and begins with an extra BOM, so that any BOM
belonging to its first line is preserved. File names must be unique within one input.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpost import filesystem

LINE_POSITION_SCHEMA = (
    "file_name string, position struct<start: bigint, split: bigint, row: bigint>"
)
BYTE_ORDER_MARK = "\ufeff"
# By default a file stream ignores files dated a week or more before the newest one.
MAX_FILE_AGE = "36500d"

_FILE_PARTITION_PREFIX = "file_name="
# Recursive file lookup disables partition discovery, which would parse 010 as a number.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def list_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map the name of every text file in ``folder`` to its path."""
    files = {}
    for entry in filesystem.list_names(spark, folder):
        if entry.startswith(_FILE_PARTITION_PREFIX):
            files[unquote(entry.removeprefix(_FILE_PARTITION_PREFIX))] = (
                f"{folder}/{entry}"
            )
        elif not entry.startswith(("_", ".")):
            files[entry] = f"{folder}/{entry}"
    return files


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read only the ``line`` column, for jobs that do not depend on line order."""
    return spark.read.text(path, **_TEXT_OPTIONS).select(_line_without_trailing_cr())


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read a file, folder or glob, or a list of literal paths, as a line table."""
    _pin_split_size(spark)
    if not isinstance(path, str):
        path = [
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", literal_path) for literal_path in path
        ]
    return with_positions(_with_file_metadata(spark.read.text(path, **_TEXT_OPTIONS)))


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from files as they arrive. Use ``with_positions`` to order each micro-batch."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return _with_file_metadata(reader.text(folder, **_TEXT_OPTIONS))


def with_positions(scanned_lines: DataFrame) -> DataFrame:
    """Build a line table from the direct output of a scan, which must still be in scan order."""
    position = F.struct("start", "split", F.monotonically_increasing_id().alias("row"))
    return scanned_lines.select("file_name", position.alias("position"), "line")


def extract_file_name(uri: Column) -> Column:
    """Extract the file name from the URI of a regular file or of a file part."""
    folder = F.substring_index(
        F.substring_index(uri, f"/{_FILE_PARTITION_PREFIX}", -1), "/", 1
    )
    basename = _percent_decode(F.substring_index(uri, "/", -1))
    return F.when(
        uri.contains(f"/{_FILE_PARTITION_PREFIX}"),
        _percent_decode(_percent_decode(folder)),
    ).otherwise(basename)


def extract_part_offset(uri: Column) -> Column:
    """Extract an ordered part's starting byte offset from its URI, or null for any other URI."""
    start = F.substring_index(F.substring_index(uri, "/start=", -1), "/", 1)
    return F.when(
        uri.contains(f"/{_FILE_PARTITION_PREFIX}") & uri.contains("/start="),
        start.cast("bigint"),
    )


def _percent_decode(name: Column) -> Column:
    """Decode URI percent-encoding. Unlike form decoding, this preserves plus signs."""
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)


def _pin_split_size(spark: SparkSession) -> None:
    """Make file splits deterministic, so that positions are comparable across scans.

    If ``minPartitionNum`` is unset, Spark derives it from the cores available at each scan.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)


def _line_without_trailing_cr() -> Column:
    """Strip a trailing carriage return, since files are split on line feeds only."""
    raw = F.col("value")
    return (
        F.when(raw.endswith("\r"), F.left(raw, F.length(raw) - 1))
        .otherwise(raw)
        .alias("line")
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    uri = F.col("_metadata.file_path")
    return text_df.select(
        extract_file_name(uri).alias("file_name"),
        F.zeroifnull(extract_part_offset(uri)).alias("start"),
        F.col("_metadata.file_block_start").alias("split"),
        _line_without_trailing_cr(),
    )
