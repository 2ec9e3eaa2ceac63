"""Exact per-group percentiles of integer values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Return each group's ``row_count`` and one column per named percentile.

    Uses the nearest-rank method: the smallest value with at least that percentage of rows at or
    below it. Rows are counted per value before the shuffle, so each group is reduced to a
    histogram whose size depends on the value range rather than the row count.
    """
    window = Window.partitionBy(*keys)
    histogram = (
        rows.groupBy(*keys, value_col)
        .count()
        .withColumn("at_or_below", F.sum("count").over(window.orderBy(value_col)))
        .withColumn("row_count", F.sum("count").over(window))
    )
    scaled_rank = F.col("at_or_below") * 100
    return histogram.groupBy(*keys, "row_count").agg(
        *(
            F.min(
                F.when(scaled_rank >= F.col("row_count") * percent, F.col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        )
    )
