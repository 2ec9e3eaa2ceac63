"""Joins between a large, possibly skewed table and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on ``keys``, allowing Spark to split skewed partitions.

    Spark broadcasts ``lookup`` if it is below the broadcast threshold. Otherwise, adaptive query
    execution (AQE) splits a skewed partition of ``facts`` across tasks, but only if both sides
    come directly from a shuffle. A side that was just aggregated by the join key does not, which
    would silently leave the hot key in one task. Null-safe equality hashes the keys differently,
    forcing a separate shuffle on each side. Null keys still never match.
    """
    aliases = {key: f"_detail_{key}" for key in keys}
    lookup = lookup.dropna(subset=list(keys)).withColumnsRenamed(aliases)
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return facts.join(lookup, conditions, how).drop(*aliases.values())


def with_group_size(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the row count per ``key`` without collecting any group into a single task."""
    return lookup_join(df, df.groupBy(key).agg(F.count("*").alias(output_col)), [key])
