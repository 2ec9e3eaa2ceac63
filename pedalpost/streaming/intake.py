"""Streaming ingestion of trip files into a table with the latest version of each trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pedalpost.operators.positions import POSITION_COLUMNS, keep_latest_records
from pedalpost.sinks.commits import append_batch_idempotent, read_committed
from pedalpost.sinks.keyed_table import KeyedTable, id_range_partition_sql
from pedalpost.sources.delimited import (
    select_valid_records,
    rejected,
    validate_lines,
    clear_valid_line_text,
)
from pedalpost.sources.lines import LINE_POSITION_SCHEMA, with_positions
from pedalpost.sources.tables import TRIP_COLUMNS, table_schema
from pedalpost.streaming.runs import for_each_batch
from pedalpost.workspace import materialize, release_materialized


def ingested_trip_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table with one row per trip, including its source ``file_name`` and ``position``."""
    schema = f"{table_schema('trips')}, {LINE_POSITION_SCHEMA}"
    return KeyedTable(
        spark, path, schema, ["trip_id"], partition=id_range_partition_sql("trip_id")
    )


def maintain_trips(lines: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert each batch's valid records into ``table`` and quarantine the invalid lines.

    A trip's latest version comes from the file whose name sorts last, regardless of arrival order.
    """

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        validated = validate_lines(with_positions(batch), TRIP_COLUMNS)
        materialized = materialize(clear_valid_line_text(validated))
        append_batch_idempotent(
            rejected(materialized), _quarantine_path(table), batch_id
        )

        valid_trips = select_valid_records(materialized, *POSITION_COLUMNS)
        existing_versions = (
            table.read(table.partitions_of(valid_trips))
            .join(valid_trips.select("trip_id").distinct(), "trip_id", "left_semi")
            .select(
                F.col("trip_id").alias("stored_id"),
                F.struct(*POSITION_COLUMNS).alias("stored_place"),
            )
        )
        is_outdated = [
            F.col("trip_id") == F.col("stored_id"),
            F.struct(*POSITION_COLUMNS) < F.col("stored_place"),
        ]
        latest_trips = keep_latest_records(valid_trips, "trip_id")
        table.merge(
            latest_trips.join(existing_versions, is_outdated, "left_anti"),
            batch_id=batch_id,
        )
        release_materialized(materialized)

    return for_each_batch(lines, table.path, ingest_batch)


def read_quarantine(table: KeyedTable) -> DataFrame:
    """Read the lines rejected by ``maintain_trips``, with their source file and rejection reason."""
    schema = "file_name string, line string, reason string"
    return read_committed(table.spark, _quarantine_path(table), schema)


def _quarantine_path(table: KeyedTable) -> str:
    return f"{table.path}/quarantine"
