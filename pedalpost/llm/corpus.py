"""Helpers for loading corpus tables and isolating input columns from internal ones."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpost.session import get_target_partition_count


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def wrap_rows(table: DataFrame, **column_types: str) -> DataFrame:
    """Select and cast the named columns, keeping the full input row in a ``row`` struct.

    Each name resolves to its first case-sensitive match, so other columns cannot make it ambiguous.
    """
    aliases = [f"column_{index}" for index in range(len(table.columns))]
    cast_cols = [
        F.col(aliases[table.columns.index(name)]).cast(data_type).alias(name)
        for name, data_type in column_types.items()
    ]
    return table.toDF(*aliases).select(F.struct(*aliases).alias("row"), *cast_cols)


def unwrap_rows(
    rows: DataFrame, column_names: list[str], **replacements: Column
) -> DataFrame:
    """Restore ``column_names`` from the ``wrap_rows`` struct, applying any ``replacements``."""
    columns = [F.col(f"row.column_{index}") for index in range(len(column_names))]
    for name, value in replacements.items():
        columns[column_names.index(name)] = value
    return rows.select(*columns).toDF(*column_names)


def select_and_cast(table: DataFrame, **column_types: str) -> DataFrame:
    """Select only the named columns and cast them to the given types."""
    return wrap_rows(table, **column_types).drop("row")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add a composite join key and return ``row, doc_id, text, key``.

    The key combines the id and a hash of the text. Results join back to the correct rows even when
    ids are null or duplicated, and identical texts with different ids get different keys.
    """
    # Match the type read back from Parquet so that joins need no cast and can reuse one shuffle.
    key = F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )
    return wrap_rows(docs, doc_id="bigint", text="string").withColumn("key", key)


def estimate_partition_count(texts: DataFrame, partition_bytes: int) -> int:
    """Return the number of ``partition_bytes`` partitions needed, at least one per core."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(total_bytes / partition_bytes),
        get_target_partition_count(texts.sparkSession),
    )
