"""Backfills that replay stored data through a streaming job as a series of file batches.

The query is started for each batch and stopped after it, as it would be by a scheduler. Batches
deliberately arrive out of order, because real data does too.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pedalpost import filesystem
from pedalpost.session import (
    SHUFFLE_PARTITIONS_KEY,
    settings,
    get_target_partition_count,
)
from pedalpost.sources.archive import unpack, unpack_unordered
from pedalpost.sources.lines import stream_lines
from pedalpost.sources.tables import load_table
from pedalpost.streaming.runs import process_available_data, stream_table
from pedalpost.workspace import new_scratch_path

StreamingJob = Callable[[DataFrame], DataStreamWriter]


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job: StreamingJob,
    num_batches: int = 3,
    stateful: bool = True,
) -> None:
    """Replay every row of a stored table through ``job``; ``stateful`` means it uses state stores."""
    df = load_table(spark, data_dir, table_name)
    staging_dir = new_scratch_path(spark, table_name)
    batch_index = F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
    # A task only falls back to sorting by the partition column once it has this many files open.
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": num_batches + 1}):
        df.withColumn("delivery", batch_index).write.parquet(
            staging_dir, partitionBy="delivery"
        )
    for input_dir in _simulate_file_arrivals(spark, staging_dir, num_batches):
        _run_stream(spark, job(stream_table(spark, input_dir, table_name)), stateful)


def replay_files(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job: StreamingJob,
    num_batches: int = 3,
    ordered: bool = True,
) -> None:
    """Replay every file of a line archive through ``job``, preserving line order if ``ordered``."""
    staging_dir = (unpack if ordered else unpack_unordered)(spark, data_dir, table_name)
    for input_dir in _simulate_file_arrivals(spark, staging_dir, num_batches):
        _run_stream(spark, job(stream_lines(spark, input_dir)))


def _run_stream(
    spark: SparkSession, writer: DataStreamWriter, stateful: bool = True
) -> None:
    # A stateful query commits one state store per shuffle partition in every batch, even if empty.
    with settings(
        spark,
        {SHUFFLE_PARTITIONS_KEY: get_target_partition_count(spark)} if stateful else {},
    ):
        process_available_data(writer)


def _simulate_file_arrivals(
    spark: SparkSession, staging_dir: str, num_batches: int
) -> Iterator[str]:
    """Move staged entries to a new input directory in batches, yielding its path after each batch."""
    input_dir = new_scratch_path(spark, "inbox")
    filesystem.make_directory(spark, input_dir)
    entries = [
        name
        for name in filesystem.list_names(spark, staging_dir)
        if not name.startswith("_")
    ]
    for batch_index in reversed(range(min(num_batches, len(entries)))):
        for entry in entries[batch_index::num_batches]:
            filesystem.move(spark, f"{staging_dir}/{entry}", f"{input_dir}/{entry}")
        yield input_dir
