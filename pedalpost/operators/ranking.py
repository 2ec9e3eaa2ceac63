"""Top-N selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_n(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with a 1-based rank in ``place``."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order``, with a 1-based rank in ``place``.

    For ``n`` up to 1,000, Spark applies the limit in each task before the shuffle, so a hot key
    contributes only a few rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= n)
