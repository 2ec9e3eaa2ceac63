"""Streaming jobs that track each bike's latest position and usage sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pedalpost.operators.intervals import sessionize_spans
from pedalpost.operators.joins import lookup_join
from pedalpost.sinks.keyed_table import KeyedTable, explode_weeks, week_partition_sql
from pedalpost.streaming.runs import for_each_batch


def position_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the bike position table written by ``maintain_positions``."""
    schema = "bike_id bigint, terminal bigint, seen_at timestamp_ntz, trip_id bigint"
    return KeyedTable(spark, path, schema, ["bike_id"])


def maintain_positions(trips: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the end terminal of each bike's latest trip, ignoring late-arriving older trips."""
    latest_positions = (
        trips.dropna(subset=["bike_id", "end_date", "end_terminal"])
        .withColumnsRenamed({"end_date": "seen_at", "end_terminal": "terminal"})
        .groupBy("bike_id")
        .agg(F.max(F.struct("seen_at", "trip_id", "terminal")).alias("latest"))
    )

    def upsert_positions(updated_positions: DataFrame, _batch_id: int) -> None:
        table.merge(updated_positions.select("bike_id", "latest.*"))

    return for_each_batch(latest_positions, table.path, upsert_positions, "update")


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table written by ``maintain_sessions``: one row per session per ``week`` spanned."""
    time_columns = "session_start timestamp_ntz, session_end timestamp_ntz"
    schema = f"bike_id bigint, {time_columns}, trip_count bigint, week bigint"
    return KeyedTable(
        spark, path, schema, ["bike_id", "session_start", "week"], partition="week"
    )


def read_sessions(table: KeyedTable) -> DataFrame:
    """Read a ``session_table``, deduplicated to one row per session."""
    return (
        table.read()
        .filter(f"week = {week_partition_sql('session_start')}")
        .drop("week")
    )


def maintain_sessions(
    trips: DataFrame, table: KeyedTable, gap_seconds: int = 30 * 60
) -> DataStreamWriter:
    """Sessionize each bike's trips; an inactivity gap of ``gap_seconds`` or more ends a session.

    Spark's session windows emit nothing without a watermark, so the table itself holds the state.
    Each batch reads only the week partitions around its own trips, regardless of how long ago
    the sessions in them started.
    """

    def merge_sessions(batch: DataFrame, batch_id: int) -> None:
        weeks = explode_weeks("start_date", "end_date", gap_seconds).alias("week")
        bike_weeks = batch.select("bike_id", weeks).distinct()
        candidates = table.read(table.partitions_of(bike_weeks))
        existing_sessions = (
            lookup_join(candidates, bike_weeks, ["bike_id", "week"], "left_semi")
            .drop("week")
            .distinct()
        )
        changes = _compute_session_changes(existing_sessions, batch, gap_seconds)
        changes_by_week = changes.withColumn(
            "week", explode_weeks("session_start", "session_end")
        )
        table.merge(changes_by_week, deleted=F.isnull("trip_count"), batch_id=batch_id)

    valid_trips = trips.filter(
        F.isnotnull("bike_id") & (F.col("start_date") <= F.col("end_date"))
    )
    return for_each_batch(
        valid_trips.select("bike_id", "start_date", "end_date"),
        table.path,
        merge_sessions,
    )


def _compute_session_changes(
    existing_sessions: DataFrame, new_trips: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the sessions that ``new_trips`` create or extend.

    Sessions merged into another are returned as tombstones with a null ``trip_count``.
    """
    columns = ("bike_id", "start", "end", "trips", "stored_start")
    existing_spans = existing_sessions.select(
        "bike_id", "session_start", "session_end", "trip_count", "session_start"
    )
    new_spans = new_trips.select(
        "bike_id", "start_date", "end_date", F.lit(1), F.lit(None)
    )
    sessionized_spans = sessionize_spans(
        existing_spans.toDF(*columns).union(new_spans),
        "bike_id",
        gap_seconds,
        F.sum("trips").alias("trips"),
        F.max("stored_start").alias("stored_start"),
        F.bool_or(F.isnull("stored_start")).alias("has_new"),
    )
    changed_sessions = (
        sessionized_spans.groupBy(
            "bike_id", F.col("session_start").alias("first_start")
        )
        .agg(
            F.max("end").alias("session_end"),
            F.sum("trips").alias("trips"),
            F.collect_list("stored_start").alias("stored_starts"),
            F.bool_or("has_new").alias("has_new"),
        )
        .filter("has_new")
    )
    session_starts = F.explode(F.array_union("stored_starts", F.array("first_start")))
    trip_count = F.when(F.col("session_start") == F.col("first_start"), F.col("trips"))
    return changed_sessions.withColumn("session_start", session_starts).select(
        "bike_id", "session_start", "session_end", trip_count.alias("trip_count")
    )
