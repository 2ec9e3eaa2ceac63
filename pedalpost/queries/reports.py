"""Queries that run the report jobs over the archived files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pedalpost.jobs import bike_report, language_reports
from pedalpost.jobs.station_report import write_station_report
from pedalpost.queries.durations import AVG_DURATION_BY_STATION_SQL
from pedalpost.queries.files import read_languages
from pedalpost.queries.fleet import BIKE_COUNT_SQL, TOP_BIKE_ROUTE_SQL, TOP_BIKE_SQL
from pedalpost.queries.geography import FARTHEST_STATIONS_SQL
from pedalpost.queries.riders import HEAVY_USERS_SQL
from pedalpost.queries.shared_sql import (
    CHECKED_POST_LINES_SQL,
    DELIVERED_LANGUAGES_SQL,
    DELIVERED_POSTS_SQL,
    DELIVERED_STATIONS_SQL,
    DELIVERED_TRIPS_SQL,
    IS_CANDIDATE_SQL,
    TAG_SQL,
    TIMED_POSTS_SQL,
    language_ranking_sql,
)
from pedalpost.queries.stations import STATION_TRIP_COUNTS_SQL
from pedalpost.session import run_concurrently
from pedalpost.sources.archive import unpack, unpack_unordered
from pedalpost.workspace import materialize, new_scratch_path

ArchiveExtractor = Callable[[SparkSession, str, str], str]


def _prepare_dump_and_vocabulary(
    spark: SparkSession, data_dir: str, extractor: ArchiveExtractor
) -> list:
    return run_concurrently(
        spark,
        lambda: extractor(spark, data_dir, "post_lines"),
        lambda: materialize(read_languages(spark, data_dir)),
    )


def _extract_trip_and_station_files(
    spark: SparkSession, data_dir: str, extractor: ArchiveExtractor
) -> list[str]:
    return run_concurrently(
        spark,
        lambda: extractor(spark, data_dir, "trip_lines"),
        lambda: extractor(spark, data_dir, "station_lines"),
    )


LANGUAGE_REPORT_SQL = language_ranking_sql(
    f"({DELIVERED_POSTS_SQL})", DELIVERED_LANGUAGES_SQL, years=(2010, 2020), top=10
)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dump's ten most tagged programming languages for each year from 2010 to 2020."""
    dump_path, vocabulary = _prepare_dump_and_vocabulary(
        spark, data_dir, unpack_unordered
    )
    return language_reports.language_report(spark, dump_path, vocabulary)


_BLOCK_HEADS_SQL = f"""
FROM ({CHECKED_POST_LINES_SQL}) WHERE {IS_CANDIDATE_SQL}
QUALIFY well_formed
    AND row_number() OVER (PARTITION BY file_name, byte_offset // 1048576 ORDER BY byte_offset)
        <= 1000
"""
LANGUAGE_REPORT_PREVIEW_SQL = language_ranking_sql(
    f"({_BLOCK_HEADS_SQL})", DELIVERED_LANGUAGES_SQL, years=(2008, 2019), top=5
)


def language_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the yearly top five languages for 2008-2019 from the first 1,000 posts of each MiB."""
    dump_path, vocabulary = _prepare_dump_and_vocabulary(spark, data_dir, unpack)
    return language_reports.language_report_preview(spark, dump_path, vocabulary)


BIKE_SHARE_REPORT_SQL = f"""
WITH trips AS ({DELIVERED_TRIPS_SQL}), stations AS ({DELIVERED_STATIONS_SQL})
(SELECT 'trips_first_line' AS section, 0::BIGINT AS leg, line
 FROM trip_lines ORDER BY file_name, byte_offset LIMIT 1)
UNION ALL (SELECT 'stations_first_line', 0, line
           FROM station_lines ORDER BY file_name, byte_offset LIMIT 1)
UNION ALL SELECT 'top_bike', 0, printf('bikeId = %d, duration = %d', bike_id, total_duration)
          FROM ({TOP_BIKE_SQL})
UNION ALL SELECT 'farthest_stations', 0, printf('Max distance %.6f between %d and %d stations',
                                                distance, station_a, station_b)
          FROM ({FARTHEST_STATIONS_SQL})
UNION ALL SELECT 'top_bike_route', leg,
                 concat_ws(' ', start_station, strftime(start_date, '%Y-%m-%dT%H:%M'), '--->',
                           end_station, strftime(end_date, '%Y-%m-%dT%H:%M'))
          FROM ({TOP_BIKE_ROUTE_SQL})
UNION ALL SELECT 'bike_count', 0, printf('CountOfBikes = %d', bike_count) FROM ({BIKE_COUNT_SQL})
UNION ALL SELECT 'heavy_users', 0, printf('user "%s" spent %d seconds', zip_code, total_duration)
          FROM ({HEAVY_USERS_SQL})
"""


def bike_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a text report of the five fleet analyses from the trip and station files."""
    trips_path, stations_path = _extract_trip_and_station_files(spark, data_dir, unpack)
    return bike_report.write_bike_report(
        spark, trips_path, stations_path, new_scratch_path(spark, "bike-report")
    )


STATION_REPORT_SQL = f"""
WITH trips AS ({DELIVERED_TRIPS_SQL}), stations AS ({DELIVERED_STATIONS_SQL}),
counts AS ({STATION_TRIP_COUNTS_SQL})
SELECT 'start_trips' AS section, printf('startTrips.count() = %d ', start_trips) AS line FROM counts
UNION ALL SELECT 'end_trips', printf('endTrips.count() = %d ', end_trips) FROM counts
UNION ALL SELECT 'avg_duration', printf('(%s,%d)', station, avg_duration)
          FROM ({AVG_DURATION_BY_STATION_SQL})
"""


def station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a text report of matched trips and mean durations from trip and station files."""
    trips_path, stations_path = _extract_trip_and_station_files(
        spark, data_dir, unpack_unordered
    )
    report = write_station_report(
        spark, trips_path, stations_path, new_scratch_path(spark, "station-report")
    )
    return report.drop("leg")


_ASKED_SQL = f"""
WITH timed AS MATERIALIZED ({TIMED_POSTS_SQL}),
asked AS (
    FROM (SELECT DISTINCT post_id, author_id, time, year(time)::INT AS year, {TAG_SQL} AS language
          FROM timed WHERE post_type = 1)
    WHERE language IN ({DELIVERED_LANGUAGES_SQL}))
"""
LANGUAGE_ANSWER_REPORT_SQL = f"""{_ASKED_SQL}
SELECT year, language, count(*) AS questions, count(wait) AS answered,
       list_sort(list(wait))[(count(wait) + 1) // 2] AS median_wait
FROM (SELECT year, language, min(epoch_ms(a.time) - epoch_ms(q.time)) // 1000 AS wait
      FROM asked q
      LEFT JOIN (FROM timed WHERE post_type = 2) a ON a.parent_id = q.post_id AND a.time >= q.time
      GROUP BY year, language, q.post_id)
GROUP BY year, language
"""


def language_answer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report answered question counts and median time to first answer by language and year."""
    dump_path, vocabulary = _prepare_dump_and_vocabulary(spark, data_dir, unpack)
    return language_reports.answer_report(spark, dump_path, vocabulary)


LANGUAGE_MIGRATION_SQL = f"""{_ASKED_SQL},
main AS (
    SELECT author_id, year, language FROM asked WHERE author_id IS NOT NULL
    GROUP BY author_id, year, language
    QUALIFY row_number() OVER (PARTITION BY author_id, year ORDER BY count(*) DESC, language) = 1)
SELECT new.year, old.language AS from_language, new.language AS to_language, count(*) AS authors,
       count(*) / sum(count(*)) OVER (PARTITION BY new.year, old.language) AS share
FROM main old JOIN main new ON new.author_id = old.author_id AND new.year = old.year + 1
GROUP BY new.year, old.language, new.language
"""


def language_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year retention and migration of question authors by primary language."""
    dump_path, vocabulary = _prepare_dump_and_vocabulary(spark, data_dir, unpack)
    return language_reports.build_migration_report(spark, dump_path, vocabulary)
