"""Queries that backfill a streaming job from the stored data and return its table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pedalpost.queries.languages import LANGUAGE_REPORT_FROM_EXPORT_SQL
from pedalpost.queries.riders import HEAVY_USERS_SQL
from pedalpost.queries.shared_sql import (
    CHECKED_POST_LINES_SQL,
    DELIVERED_TRIPS_SQL,
    LANDMARKS_SQL,
    latest_records_sql,
    post_tags_sql,
)
from pedalpost.sources.languages import load_vocabulary
from pedalpost.sources.tables import TRIP_COLUMNS, load_table
from pedalpost.streaming import bikes, demand, intake, posts, turnarounds
from pedalpost.streaming.replay import replay_files, replay_table
from pedalpost.workspace import new_scratch_path

STREAM_LANGUAGE_REPORT_SQL = LANGUAGE_REPORT_FROM_EXPORT_SQL


def stream_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly language ranking, updated incrementally from the post stream."""
    table = posts.report_table(spark, new_scratch_path(spark, "language-report"))
    vocabulary = load_vocabulary(spark, data_dir)
    job = partial(posts.maintain_language_report, vocabulary=vocabulary, table=table)
    replay_table(spark, data_dir, "posts", job)
    return table.read()


STREAM_EXPORT_POST_TAGS_SQL = f"""
WITH arrived AS (FROM ({CHECKED_POST_LINES_SQL}) WHERE well_formed)
{post_tags_sql("arrived", "file_name")}
"""


def stream_export_post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post tags from a stream of dump files, appended exactly once."""
    path = new_scratch_path(spark, "post-tags")
    job = partial(posts.append_post_tags, path=path)
    replay_files(spark, data_dir, "post_lines", job, ordered=False)
    return posts.read_post_tags(spark, path)


STREAM_TRIP_INTAKE_SQL = latest_records_sql(DELIVERED_TRIPS_SQL, "trip_id")


def stream_trip_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each trip, upserted from a stream of trip files."""
    table = intake.ingested_trip_table(spark, new_scratch_path(spark, "trips"))
    replay_files(
        spark, data_dir, "trip_lines", partial(intake.maintain_trips, table=table)
    )
    return table.read().select(*TRIP_COLUMNS)


STREAM_HEAVY_USERS_SQL = HEAVY_USERS_SQL


def stream_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return riders with over three hours of total ride time, updated from the trip stream."""
    table = demand.heavy_user_table(spark, new_scratch_path(spark, "heavy-users"))
    replay_table(
        spark, data_dir, "trips", partial(demand.maintain_heavy_users, table=table)
    )
    return table.read()


STREAM_LANDMARK_DEPARTURES_SQL = f"""
SELECT coalesce(landmark, 'unknown') AS landmark, date_trunc('hour', start_date) AS hour_start,
       count(*) AS departures
FROM trips LEFT JOIN ({LANDMARKS_SQL}) ON station_id = start_terminal
WHERE start_date IS NOT NULL GROUP BY 1, 2
"""


def stream_landmark_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly departure counts per landmark (town), including late-arriving trips."""
    table = demand.departure_table(spark, new_scratch_path(spark, "departures"))
    stations = load_table(spark, data_dir, "stations")
    job = partial(demand.maintain_departures, stations=stations, table=table)
    replay_table(spark, data_dir, "trips", job)
    return table.read()


STREAM_BIKE_POSITIONS_SQL = """
SELECT DISTINCT ON (bike_id) bike_id, end_terminal AS terminal, end_date AS seen_at, trip_id
FROM trips WHERE bike_id IS NOT NULL AND end_date IS NOT NULL AND end_terminal IS NOT NULL
ORDER BY end_date DESC, trip_id DESC, end_terminal DESC
"""


def stream_bike_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's last known terminal, updated from an out-of-order trip stream."""
    table = bikes.position_table(spark, new_scratch_path(spark, "positions"))
    replay_table(
        spark, data_dir, "trips", partial(bikes.maintain_positions, table=table)
    )
    return table.read()


STREAM_BIKE_SESSIONS_SQL = """
WITH paused AS (
    SELECT bike_id, start_date, end_date, start_date - max(end_date) OVER (
               PARTITION BY bike_id ORDER BY start_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pause
    FROM trips WHERE bike_id IS NOT NULL AND start_date <= end_date),
numbered AS (
    SELECT *, count(*) FILTER (pause >= INTERVAL 30 MINUTE)
              OVER (PARTITION BY bike_id ORDER BY start_date) AS session
    FROM paused)
SELECT bike_id, min(start_date) AS session_start, max(end_date) AS session_end,
       count(*) AS trip_count
FROM numbered GROUP BY bike_id, session
"""


def stream_bike_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's usage sessions, merging sessions as late trips arrive."""
    table = bikes.session_table(spark, new_scratch_path(spark, "sessions"))
    replay_table(
        spark, data_dir, "trips", partial(bikes.maintain_sessions, table=table)
    )
    return bikes.read_sessions(table)


STREAM_BIKE_TURNAROUNDS_SQL = """
SELECT DISTINCT a.bike_id, a.end_terminal AS terminal, a.trip_id AS returning_trip,
                b.trip_id AS departing_trip
FROM trips a JOIN trips b ON a.bike_id = b.bike_id AND a.end_terminal = b.start_terminal
WHERE a.trip_id <> b.trip_id
  AND b.start_date BETWEEN a.end_date AND a.end_date + INTERVAL 15 MINUTE
"""


def stream_bike_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of streamed trips where a bike departs within 15 minutes of its return."""
    path = new_scratch_path(spark, "turnarounds")
    job = partial(turnarounds.append_turnarounds, path=path)
    replay_table(spark, data_dir, "trips", job, stateful=False)
    return turnarounds.read_turnarounds(spark, path)
