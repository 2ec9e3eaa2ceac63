"""Operators that number and filter text lines by their position in a file.

Text makes up most of the data. To avoid shuffling it, these operators first compute a small table
of positions and then join it to a second scan.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalpost.operators.ranking import top_n_per_group
from pedalpost.workspace import materialize

POSITION_COLUMNS = ["file_name", "position"]


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 0-based, per-file ``line_no`` to the output of ``read_lines_with_offsets``."""
    flattened = lines.select("*", "position.*")
    running_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_counts = flattened.groupBy("file_name", "block").count()
    block_offsets = materialize(
        block_counts.withColumn("before", running_count - F.col("count"))
    )
    numbered = flattened.join(block_offsets, ["file_name", "block"])
    return numbered.select(
        *lines.columns, (F.col("before") + F.col("row")).alias("line_no")
    )


def _head_or_tail_positions(
    lines: DataFrame, n: int, from_end: bool = False
) -> DataFrame:
    order = F.desc("position") if from_end else F.asc("position")
    return top_n_per_group(
        lines.select(POSITION_COLUMNS), ["file_name"], [order], n
    ).select(POSITION_COLUMNS)


def skip_lines(lines: DataFrame, n: int) -> DataFrame:
    """Drop the first ``n`` lines of every file."""
    return lines.join(_head_or_tail_positions(lines, n), POSITION_COLUMNS, "left_anti")


def trim_lines(lines: DataFrame, head: int, tail: int) -> DataFrame:
    """Drop the first ``head`` and the last ``tail`` lines of every file."""
    to_drop = _head_or_tail_positions(lines, head).union(
        _head_or_tail_positions(lines, tail, from_end=True)
    )
    return lines.join(materialize(to_drop), POSITION_COLUMNS, "left_anti")


def keep_latest_records(records: DataFrame, key: str) -> DataFrame:
    """Deduplicate on ``key``, keeping the last record by file name and line position."""
    latest_first = [F.desc(column) for column in POSITION_COLUMNS]
    return top_n_per_group(records, [key], latest_first, 1).drop("place")
