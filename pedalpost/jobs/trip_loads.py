"""Load incoming trip files into tables."""

import itertools

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpost.functions.aggregates import total
from pedalpost.operators.positions import POSITION_COLUMNS, keep_latest_records
from pedalpost.sinks.commits import new_commit, read_committed
from pedalpost.sinks.keyed_table import KeyedTable
from pedalpost.sources.blocks import read_lines_with_offsets
from pedalpost.sources.delimited import (
    select_valid_records,
    rejected,
    validate_lines,
    clear_valid_line_text,
)
from pedalpost.sources.lines import list_files, read_lines
from pedalpost.sources.tables import TRIP_COLUMNS, table_schema
from pedalpost.workspace import materialize

_LOADED_SCHEMA = f"{table_schema('trips')}, file_name string"
_LEDGER_SCHEMA = (
    "file_name string, loaded bigint, rejected bigint, total_duration bigint"
)


def quarantine_trips(
    spark: SparkSession, files_path: str, trips_path: str, quarantine_path: str
) -> None:
    """Write valid lines as trips and quarantine the rest with their location and rejection reason.

    Every line goes to exactly one of the two new directories. Lines are validated byte for byte,
    so a line starting with a byte order mark is rejected. No shuffle is required.
    """
    validated = validate_lines(read_lines_with_offsets(spark, files_path), TRIP_COLUMNS)
    staged = materialize(clear_valid_line_text(validated).drop("position"))
    select_valid_records(staged).write.parquet(trips_path)
    rejected(staged).write.parquet(quarantine_path)


def open_trip_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the trip table maintained by ``upsert_trips``."""
    return KeyedTable(spark, path, table_schema("trips"), ["trip_id"])


def upsert_trips(table: KeyedTable, files_path: str) -> None:
    """Upsert the last valid record per ``trip_id``, replacing all existing rows for that key."""
    valid_trips = select_valid_records(
        validate_lines(read_lines(table.spark, files_path), TRIP_COLUMNS),
        *POSITION_COLUMNS,
    )
    table.merge(keep_latest_records(valid_trips, "trip_id").drop(*POSITION_COLUMNS))


def load_new_files(
    spark: SparkSession,
    inbox: str,
    target: str,
    max_files: int | None = None,
    files_per_commit: int = 1000,
) -> list[str]:
    """Append trips from unprocessed files in ``inbox`` and return the loaded file names.

    Each batch commits its trips together with the ledger rows that mark its files as loaded. A load
    that stops at ``max_files`` or crashes is therefore safe to rerun.
    """
    files = list_files(spark, inbox)
    inbox_files = spark.createDataFrame(
        pa.table({"file_name": pa.array(files.keys(), pa.string())})
    )
    new_files = inbox_files.join(
        read_load_ledger(spark, target), "file_name", "left_anti"
    )
    pending_names = sorted(row.file_name for row in new_files.collect())[:max_files]
    for batch in itertools.batched(pending_names, files_per_commit):
        lines = read_lines(spark, [files[name] for name in batch])
        with new_commit(spark, target, "load") as commit:
            _write_and_reconcile(lines, list(batch), f"{target}/{commit.name}")
    return pending_names


def read_loaded_trips(spark: SparkSession, target: str) -> DataFrame:
    """Read all committed trips with their source ``file_name``."""
    return read_committed(spark, target, _LOADED_SCHEMA, "trips")


def read_load_ledger(spark: SparkSession, target: str) -> DataFrame:
    """Read the loaded and rejected line counts and total loaded duration per committed file."""
    return read_committed(spark, target, _LEDGER_SCHEMA, "ledger")


def _write_and_reconcile(
    lines: DataFrame, file_names: list[str], commit_dir: str
) -> None:
    """Write the valid trips, then a ledger reconciling written rows with source line counts."""
    spark = lines.sparkSession
    select_valid_records(
        validate_lines(lines, TRIP_COLUMNS), "file_name"
    ).write.parquet(f"{commit_dir}/trips")
    load_stats = (
        spark.read.schema(_LOADED_SCHEMA)
        .parquet(f"{commit_dir}/trips")
        .groupBy("file_name")
        .agg(F.count("*").alias("loaded"), total("duration").alias("total_duration"))
    )
    ledger = (
        spark.range(1)
        .select(F.explode(F.lit(file_names)).alias("file_name"))
        .join(lines.groupBy("file_name").count(), "file_name", "left")
        .join(load_stats, "file_name", "left")
        .fillna(0)
        .withColumn("rejected", F.col("count") - F.col("loaded"))
    )
    ledger.drop("count").write.parquet(f"{commit_dir}/ledger")
