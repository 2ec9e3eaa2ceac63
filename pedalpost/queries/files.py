"""Queries that read raw files from the line archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpost.operators import positions
from pedalpost.queries.shared_sql import (
    DELIVERED_LANGUAGES_SQL,
    DELIVERED_POSTS_SQL,
    DELIVERED_STATIONS_SQL,
    DELIVERED_TRIPS_SQL,
)
from pedalpost.sources import blocks, delimited, languages, posts
from pedalpost.sources.archive import read_archived_lines, unpack, unpack_unordered

READ_TRIPS_SQL = DELIVERED_TRIPS_SQL


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the trip files into typed records."""
    return delimited.read_trips(spark, unpack_unordered(spark, data_dir, "trip_lines"))


READ_STATIONS_SQL = f"SELECT *, NULL::VARCHAR AS notes FROM ({DELIVERED_STATIONS_SQL})"


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the station files into typed records."""
    return delimited.read_stations(
        spark, unpack_unordered(spark, data_dir, "station_lines")
    )


READ_POSTS_SQL = DELIVERED_POSTS_SQL


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed rows of the post dump, with their dates and tags."""
    return posts.read_posts(spark, unpack_unordered(spark, data_dir, "post_lines"))


READ_LANGUAGES_SQL = DELIVERED_LANGUAGES_SQL


def read_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the language list file as a lowercase vocabulary."""
    return languages.read_languages(spark, unpack(spark, data_dir, "language_lines"))


NUMBERED_LINES_SQL = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) - 1 AS line_no,
       line
FROM post_lines
"""


def numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line of the post dump with its zero-based line number within its file."""
    lines = blocks.read_lines_with_offsets(spark, unpack(spark, data_dir, "post_lines"))
    return positions.with_line_numbers(lines).select("file_name", "line_no", "line")


TRIM_LINES_SQL = """
SELECT 'post_lines' AS source, file_name, byte_offset, line FROM post_lines
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) > 3
    AND row_number() OVER (PARTITION BY file_name ORDER BY byte_offset DESC) > 1
UNION ALL
SELECT 'language_lines', file_name, byte_offset, line FROM language_lines
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) > 2
"""


def trim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the first three lines and last line of dump files, and first two of language lists."""

    def read_trimmed(archive: str, head: int, tail: int) -> DataFrame:
        lines = positions.trim_lines(
            read_archived_lines(spark, data_dir, archive), head, tail
        )
        return lines.select(
            F.lit(archive).alias("source"), "file_name", "byte_offset", "line"
        )

    return read_trimmed("post_lines", head=3, tail=1).union(
        read_trimmed("language_lines", head=2, tail=0)
    )
