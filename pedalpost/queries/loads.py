"""Queries that load the archived files into new tables in the shared folder and read them back."""

from pyspark.sql import DataFrame, SparkSession

from pedalpost.jobs import station_register, tag_tables, trip_loads
from pedalpost.plans.tags import post_tags
from pedalpost.queries.shared_sql import (
    CHECKED_TRIP_LINES_SQL,
    DELIVERED_POSTS_SQL,
    DELIVERED_STATIONS_SQL,
    DELIVERED_TRIPS_SQL,
    latest_records_sql,
    post_tags_sql,
)
from pedalpost.sources.archive import unpack, unpack_unordered
from pedalpost.sources.lines import list_files
from pedalpost.sources.tables import load_table
from pedalpost.workspace import new_scratch_path

EXPORT_POST_TAGS_SQL = post_tags_sql(f"({DELIVERED_POSTS_SQL})")


def export_post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dump to Parquet, one (year, tag) row per tag occurrence, and read it back."""
    output_path = new_scratch_path(spark, "post-tags")
    tag_tables.export_post_tags(
        spark, unpack_unordered(spark, data_dir, "post_lines"), output_path
    )
    return tag_tables.read_post_tags(spark, output_path)


REFRESH_POST_TAGS_SQL = f"""
WITH winners AS ({latest_records_sql(DELIVERED_POSTS_SQL, "post_id")}),
refreshed AS (
    FROM winners WHERE post_id IS NOT NULL UNION ALL FROM posts ANTI JOIN winners USING (post_id))
{post_tags_sql("refreshed", "post_id")}
"""


def refresh_post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tag table from stored posts, refresh it from the newer dump and return it."""
    table = tag_tables.open_tag_table(spark, new_scratch_path(spark, "post-tags"))
    table.replace(post_tags(load_table(spark, data_dir, "posts"), "post_id"))
    tag_tables.refresh_post_tags(table, unpack(spark, data_dir, "post_lines"))
    return table.read()


QUARANTINE_TRIP_LINES_SQL = f"""
SELECT file_name, byte_offset, line, reason FROM ({CHECKED_TRIP_LINES_SQL}) WHERE reason IS NOT NULL
"""


def quarantine_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trip files and return quarantined lines with their file, offset and rejection reason."""
    trips_path = new_scratch_path(spark, "trips")
    quarantine_path = new_scratch_path(spark, "quarantine")
    trip_loads.quarantine_trips(
        spark, unpack(spark, data_dir, "trip_lines"), trips_path, quarantine_path
    )
    return spark.read.parquet(quarantine_path)


UPSERT_TRIPS_SQL = f"""
WITH winners AS ({latest_records_sql(DELIVERED_TRIPS_SQL, "trip_id")})
FROM winners UNION ALL FROM trips ANTI JOIN winners USING (trip_id)
"""


def upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected trips into a copy of the trips table and return it."""
    table = trip_loads.open_trip_table(spark, new_scratch_path(spark, "trips"))
    table.replace(load_table(spark, data_dir, "trips"))
    trip_loads.upsert_trips(table, unpack(spark, data_dir, "trip_lines"))
    return table.read()


RESUME_TRIP_LOAD_SQL = f"""
SELECT file_name, count(*) - count(reason) AS loaded, count(reason) AS rejected,
       coalesce(sum(duration) FILTER (reason IS NULL), 0)::BIGINT AS total_duration
FROM ({CHECKED_TRIP_LINES_SQL}) GROUP BY file_name
"""


def resume_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half of the trip files, resume with the rest and return the load ledger."""
    input_dir = unpack(spark, data_dir, "trip_lines")
    output_path = new_scratch_path(spark, "trips")
    trip_loads.load_new_files(
        spark, input_dir, output_path, max_files=len(list_files(spark, input_dir)) // 2
    )
    trip_loads.load_new_files(spark, input_dir, output_path)
    return trip_loads.read_load_ledger(spark, output_path)


SYNC_STATION_REGISTER_SQL = f"""
WITH edition AS ({latest_records_sql(DELIVERED_STATIONS_SQL, "station_id")})
SELECT coalesce(old.station_id, new.station_id) AS station_id,
       CASE WHEN count(old.station_id) = 0 THEN 'added'
            WHEN count(new.station_id) = 0 THEN 'missing'
            WHEN bool_and(old IS NOT DISTINCT FROM new) THEN 'unchanged'
            ELSE 'changed' END AS status,
       new.name, new.lat, new.lon, new.dock_count, new.landmark, new.installation
FROM stations old FULL JOIN edition new ON old.station_id = new.station_id GROUP BY ALL
"""


def sync_station_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the register with the incoming snapshot and return each station's change status."""
    table = station_register.open_register_table(
        spark, new_scratch_path(spark, "stations")
    )
    table.replace(load_table(spark, data_dir, "stations"))
    return station_register.sync_register(
        table, unpack(spark, data_dir, "station_lines")
    )
