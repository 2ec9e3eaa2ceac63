"""Helpers for creating and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pedalpost.sources.lines import MAX_FILE_AGE
from pedalpost.sources.tables import table_schema


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` recursively, using a stored table's schema."""
    reader = spark.readStream.schema(table_schema(table_name))
    reader = reader.options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge=MAX_FILE_AGE
    )
    return reader.parquet(input_dir, recursiveFileLookup=True)


def for_each_batch(
    stream: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Pass each micro-batch to ``process_batch``, which writes to the table at ``path``."""
    return (
        checkpointed_writer(stream, path)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )


def checkpointed_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that checkpoints inside the output table, so the two always stay together."""
    return stream.writeStream.option("checkpointLocation", f"{path}/_progress")


def process_available_data(writer: DataStreamWriter) -> None:
    """Resume a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
