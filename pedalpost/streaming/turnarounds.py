"""Match each bike return with that bike's departures from the same terminal shortly afterwards.

Either side of a match may arrive weeks after the other, so a stream-stream join would have to keep
every trip in its state store indefinitely. This job instead keeps a Parquet history of return and
departure events, and reads only the week partitions that could contain a match for the batch.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pedalpost.functions.clock import time_bucket
from pedalpost.plans.stations import explode_trip_ends
from pedalpost.sinks.keyed_table import (
    KeyedTable,
    explode_weeks,
    id_range_partition_sql,
    week_partition_sql,
)
from pedalpost.streaming.runs import for_each_batch
from pedalpost.workspace import materialize, release_materialized

_BIKE_TERMINAL_SCHEMA = "bike_id bigint, terminal bigint"
_WINDOWS_PER_TIME_BUCKET = 4
_EVENTS_PER_CHUNK = 1000


def append_turnarounds(
    trips: DataFrame, path: str, within_seconds: int = 15 * 60
) -> DataStreamWriter:
    """Append each match to the table at ``path`` exactly once, as soon as both trips have arrived."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        history = history_table(batch.sparkSession, path)
        table = _turnaround_table(batch.sparkSession, path)
        weeks = batch.select(
            explode_weeks("time", "time", within_seconds).alias("week")
        )
        existing_events = history.read_appended(history.partitions_of(weeks)).drop(
            "week"
        )
        history.merge(
            batch.withColumn("week", F.expr(week_partition_sql("time"))),
            batch_id=batch_id,
        )
        matches = materialize(
            _find_new_turnarounds(batch, existing_events, within_seconds).distinct()
        )
        existing_matches = table.read(table.partitions_of(matches))
        table.merge(
            matches.join(existing_matches, matches.columns, "left_anti"),
            batch_id=batch_id,
        )
        release_materialized(matches)

    return for_each_batch(
        explode_trip_ends(trips, "bike_id", "trip_id").drop("name").dropna(),
        path,
        process_batch,
    )


def read_turnarounds(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``append_turnarounds``."""
    return _turnaround_table(spark, path).read()


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the event history of ``append_turnarounds``, partitioned by week and not deduplicated."""
    schema = f"{_BIKE_TERMINAL_SCHEMA}, trip_id bigint, time timestamp_ntz, is_start boolean, week bigint"
    keys = ["bike_id", "terminal", "trip_id", "time", "is_start", "week"]
    return KeyedTable(spark, f"{path}/history", schema, keys, partition="week")


def _turnaround_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of matches.

    It is partitioned by trip id, since a trip resent with different timestamps can match again.
    """
    schema = f"{_BIKE_TERMINAL_SCHEMA}, returning_trip bigint, departing_trip bigint"
    keys = ["bike_id", "terminal", "returning_trip", "departing_trip"]
    return KeyedTable(
        spark, path, schema, keys, partition=id_range_partition_sql("returning_trip")
    )


def _find_new_turnarounds(
    new_events: DataFrame, existing_events: DataFrame, within_seconds: int
) -> DataFrame:
    """Match returns to departures up to ``within_seconds`` later, where at least one event is new.

    Both sides are read and shuffled together, whereas a join would scan every row once per side.
    The key includes a time bucket to avoid comparing against a bike's full history at a terminal.
    """
    events = new_events.withColumn("is_new", F.lit(True)).unionByName(
        existing_events.withColumn("is_new", F.lit(False))
    )
    keys = ["bike_id", "terminal", "slot"]
    is_start = F.col("is_start")
    event_time = F.col("time")
    max_gap = F.make_dt_interval(secs=F.lit(within_seconds))
    first_bucket, last_bucket = (
        time_bucket(bound, within_seconds * _WINDOWS_PER_TIME_BUCKET)
        for bound in (event_time, event_time + max_gap)
    )
    buckets = F.explode(
        F.when(is_start, F.array(first_bucket)).otherwise(
            F.sequence(first_bucket, last_bucket)
        )
    )

    bucket_window = Window.partitionBy(*keys)
    has_both_sides = F.bool_or(is_start).over(bucket_window) & F.bool_or(
        ~is_start
    ).over(bucket_window)
    candidates = (
        events.withColumn("slot", buckets)
        .withColumn(
            "may_match", has_both_sides & F.bool_or("is_new").over(bucket_window)
        )
        .filter("may_match")
    )
    return (
        _pair_returns_with_departures(candidates, keys)
        .filter("(new_return OR new_departure) AND returning_trip != departing_trip")
        .filter(
            F.col("departed").between(F.col("returned"), F.col("returned") + max_gap)
        )
        .select("bike_id", "terminal", "returning_trip", "departing_trip")
    )


def _pair_returns_with_departures(events: DataFrame, keys: list[str]) -> DataFrame:
    """Pair every distinct return with every distinct departure that has the same ``keys``.

    A ``collect_set`` result cannot spill to disk, so each side is split into chunks and each
    chunk is paired with every chunk of the other side.
    """
    is_start = F.col("is_start")
    event = F.struct("trip_id", "time", "is_new")
    event_rank = F.dense_rank().over(
        Window.partitionBy(*keys, is_start).orderBy("trip_id", "time")
    )

    def get_chunk_ids(is_on_side: Column) -> Column:
        max_chunk_id = F.max(F.when(is_on_side, F.col("tile"))).over(
            Window.partitionBy(*keys)
        )
        return F.when(is_on_side, F.array("tile")).otherwise(
            F.sequence(F.lit(0), max_chunk_id)
        )

    return (
        events.withColumn("tile", F.floor(event_rank / _EVENTS_PER_CHUNK))
        .withColumns(
            {
                "return_tiles": get_chunk_ids(~is_start),
                "departure_tiles": get_chunk_ids(is_start),
            }
        )
        .withColumn("return_tile", F.explode("return_tiles"))
        .withColumn("departure_tile", F.explode("departure_tiles"))
        .groupBy(*keys, "return_tile", "departure_tile")
        .agg(
            F.collect_set(F.when(~is_start, event)).alias("returns"),
            F.collect_set(F.when(is_start, event)).alias("departures"),
        )
        .select(
            "*", F.inline("returns").alias("returning_trip", "returned", "new_return")
        )
        .select(
            "*",
            F.inline("departures").alias("departing_trip", "departed", "new_departure"),
        )
        .drop("return_tile", "departure_tile", "returns", "departures")
    )
