"""Helpers for running NumPy code on size-limited Arrow batches and converting between the two."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays take about 20x the size of the text, so limit batches by bytes.
BATCH_BYTES = 1 << 20


def _set_arrow_batch_limit(spark: SparkSession) -> None:
    """Limit the Arrow batch size. Spark reads this at execution time, so it must stay set."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition in batches of at most ``BATCH_BYTES`` plus one row."""
    _set_arrow_batch_limit(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *cols: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF that takes one array per input column."""
    _set_arrow_batch_limit(SparkSession.active())

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return F.arrow_udf(process_batch, return_type)(*cols)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating nulls as empty."""
    return lists.flatten(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of ``values``; ``offsets`` are in elements."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
