"""Operators for small inputs that explode into many rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpost.session import get_target_partition_count


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition ``rows`` across the cluster ahead of a fan-out.

    The explicit partition count stops AQE from coalescing partitions that are about to grow.
    """
    return rows.repartition(get_target_partition_count(rows.sparkSession), *keys)


def expand_range(
    rows: DataFrame, first: Column, last: Column, output_col: str, chunk: int = 10_000
) -> DataFrame:
    """Explode each row into one row per integer in ``[first, last]``, stored in ``output_col``.

    Rows with an empty range are dropped. Long ranges are split into chunks expanded in parallel.
    """
    chunk_first = F.col("_chunk_first")
    chunks = rows.filter(first <= last).withColumn(
        "_chunk_first", F.explode(F.sequence(first, last, F.lit(chunk)))
    )
    numbers = F.sequence(chunk_first, F.least(chunk_first + (chunk - 1), last))
    return (
        spread(chunks, *chunks.columns)
        .withColumn(output_col, F.explode(numbers))
        .drop(chunk_first)
    )
