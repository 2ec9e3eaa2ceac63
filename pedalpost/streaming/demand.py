"""Streaming jobs that aggregate demand by rider and by landmark (town)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pedalpost.plans.demand import landmark_departures
from pedalpost.plans.riders import HEAVY_USE_SECONDS, rider_totals
from pedalpost.sinks.keyed_table import KeyedTable, week_partition_sql
from pedalpost.streaming.runs import for_each_batch


def heavy_user_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table written by ``maintain_heavy_users``."""
    return KeyedTable(
        spark, path, "zip_code string, total_duration bigint", ["zip_code"]
    )


def maintain_heavy_users(
    trips: DataFrame, table: KeyedTable, seconds: int = HEAVY_USE_SECONDS
) -> DataStreamWriter:
    """Upsert riders whose total duration exceeds ``seconds``.

    A rider is deleted if a negative correction brings their total back to the threshold or below.
    """

    def merge_totals(updated_totals: DataFrame, _batch_id: int) -> None:
        # Totals are absolute, so the merge is idempotent. A retried batch must not be skipped:
        # Spark only commits its state when the batch is consumed.
        table.merge(updated_totals, deleted=F.col("total_duration") <= seconds)

    return for_each_batch(rider_totals(trips), table.path, merge_totals, "update")


def departure_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of hourly counts written by ``maintain_departures``."""
    schema = "landmark string, hour_start timestamp_ntz, departures bigint"
    keys = ["landmark", "hour_start"]
    return KeyedTable(
        spark, path, schema, keys, partition=week_partition_sql("hour_start")
    )


def maintain_departures(
    trips: DataFrame, stations: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Add each batch's departures to the running counts per landmark and hour.

    The table itself holds the state, so each batch can be pre-aggregated by terminal before the
    join with ``stations``. A stateful aggregation after the join could not do that, leaving the
    join skewed by busy terminals.
    """

    def increment_counts(batch: DataFrame, batch_id: int) -> None:
        start_times = batch.select(F.col("start_date").alias("hour_start")).dropna()
        existing_counts = table.read(table.partitions_of(start_times))
        updated_counts = (
            landmark_departures(batch, stations)
            .join(
                existing_counts.withColumnRenamed("departures", "stored"),
                list(table.keys),
                "left",
            )
            .withColumn("departures", F.col("departures") + F.zeroifnull("stored"))
        )
        table.merge(updated_counts.drop("stored"), batch_id=batch_id)

    return for_each_batch(
        trips.select("start_terminal", "start_date"), table.path, increment_counts
    )
