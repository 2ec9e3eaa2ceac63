"""Sync the station register table with incoming snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpost.operators.positions import POSITION_COLUMNS, keep_latest_records
from pedalpost.sinks.keyed_table import KeyedTable
from pedalpost.sources.delimited import select_valid_records, validate_lines
from pedalpost.sources.lines import read_lines
from pedalpost.sources.tables import STATION_COLUMNS, table_schema
from pedalpost.workspace import materialize


def open_register_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the station table maintained by ``sync_register``."""
    return KeyedTable(spark, path, table_schema("stations"), ["station_id"])


def sync_register(table: KeyedTable, snapshot_path: str) -> DataFrame:
    """Upsert the last valid record per station from a full snapshot and return the diff.

    Stations missing from the snapshot are reported but kept, because old trips still refer to them.
    """
    lines = read_lines(table.spark, snapshot_path)
    valid_stations = select_valid_records(
        validate_lines(lines, STATION_COLUMNS), *POSITION_COLUMNS
    )
    new_snapshot = materialize(
        keep_latest_records(valid_stations, "station_id").drop(*POSITION_COLUMNS)
    )
    old_snapshot = table.read()
    table.merge(new_snapshot)
    return diff_snapshots(old_snapshot, new_snapshot)


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return each station's status (added, missing, unchanged or changed) and new values."""
    attributes = F.struct(
        *(column for column in STATION_COLUMNS if column != "station_id")
    )
    new = F.col("new")
    old_min = F.col("lowest")
    old_max = F.col("highest")
    # All existing rows for a station equal the new row if both their min and max do.
    old_bounds = old_snapshot.groupBy("station_id").agg(
        F.min(attributes).alias("lowest"), F.max(attributes).alias("highest")
    )
    status = (
        F.when(old_min.isNull(), "added")
        .when(new.isNull(), "missing")
        .when((old_min == new) & (old_max == new), "unchanged")
        .otherwise("changed")
    )
    joined = old_bounds.join(
        new_snapshot.select("station_id", attributes.alias("new")), "station_id", "full"
    )
    return joined.select("station_id", status.alias("status"), "new.*")
