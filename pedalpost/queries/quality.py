"""Data quality checks for stored trips and archived files."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpost.plans import quality
from pedalpost.queries.shared_sql import (
    CHECKED_POST_LINES_SQL,
    IS_CANDIDATE_SQL,
    YEAR_SQL,
)
from pedalpost.sources.archive import read_archived_lines
from pedalpost.sources.tables import TRIP_COLUMNS, load_table, load_tables

_ARCHIVE_TABLES = ("trip_lines", "station_lines", "post_lines", "language_lines")

AUDIT_TRIPS_SQL = f"""
WITH versions AS (SELECT DISTINCT * FROM trips)
SELECT 'repeated_row' AS rule, count(*) - (SELECT count(*) FROM versions) AS failures FROM trips
UNION ALL SELECT 'conflicting_id', count(*)
    FROM (SELECT trip_id FROM versions GROUP BY trip_id HAVING count(*) > 1)
UNION ALL SELECT 'null_field', count(*)
    FROM trips WHERE {" OR ".join(f"{column} IS NULL" for column in TRIP_COLUMNS)}
UNION ALL SELECT 'nonpositive_duration', count(*) FROM trips WHERE duration <= 0
UNION ALL SELECT 'end_before_start', count(*) FROM trips WHERE end_date < start_date
UNION ALL SELECT 'duration_mismatch', count(*)
    FROM trips WHERE abs(duration - epoch(end_date - start_date)) >= 60
UNION ALL SELECT 'unknown_terminal', count(*) FROM trips
    WHERE start_terminal IS NOT NULL AND start_terminal NOT IN (SELECT station_id FROM stations)
       OR end_terminal IS NOT NULL AND end_terminal NOT IN (SELECT station_id FROM stations)
"""


def audit_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, nulls, invalid times and unknown terminals in the trips table."""
    return quality.audit_trips(*load_tables(spark, data_dir, "trips", "stations"))


OVERLAPPING_TRIPS_SQL = """
WITH rides AS (FROM trips WHERE start_date < end_date)
SELECT bike_id, a.trip_id AS trip_a, b.trip_id AS trip_b,
       floor(max(epoch(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date))))
           ::BIGINT AS overlap_seconds
FROM rides a JOIN rides b USING (bike_id)
WHERE a.trip_id < b.trip_id AND a.start_date < b.end_date AND b.start_date < a.end_date
GROUP BY ALL
"""


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of trips on the same bike with overlapping time intervals."""
    return quality.overlapping_trips(load_table(spark, data_dir, "trips"))


PEEK_INPUT_FILES_SQL = " UNION ALL ".join(f"""
    SELECT '{archive}' AS source, file_name, arg_min(line, byte_offset) AS first_line,
           count(*) AS line_count
    FROM {archive} GROUP BY file_name
    """ for archive in _ARCHIVE_TABLES)


def peek_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived file's first line and line count, to detect headers before loading."""
    previews = (
        quality.preview_files(read_archived_lines(spark, data_dir, archive)).select(
            F.lit(archive).alias("source"), "*"
        )
        for archive in _ARCHIVE_TABLES
    )
    return functools.reduce(DataFrame.union, previews)


AUDIT_POST_DUMP_SQL = f"""
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (outcome = 'other') AS other_lines,
       count(*) FILTER (outcome = 'ill-formed') AS ill_formed,
       count(*) FILTER (outcome = 'undated') AS undated,
       count(*) FILTER (outcome = 'untagged') AS untagged,
       count(*) FILTER (outcome = 'usable') AS usable,
       regexp_full_match(arg_max(line, byte_offset), ' *</posts> *') AS closed
FROM (SELECT *, CASE WHEN NOT {IS_CANDIDATE_SQL} THEN 'other'
                     WHEN NOT well_formed THEN 'ill-formed'
                     WHEN {YEAR_SQL} IS NULL THEN 'undated'
                     WHEN regexp_matches(tags, '<[^<>]+>') THEN 'usable'
                     ELSE 'untagged' END AS outcome
      FROM ({CHECKED_POST_LINES_SQL}))
GROUP BY file_name
"""


def audit_post_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dump file for completeness and count its lines by validation outcome."""
    return quality.audit_post_dump(read_archived_lines(spark, data_dir, "post_lines"))
