"""Queries that join trips to the station register."""

from pyspark.sql import DataFrame, SparkSession

from pedalpost.plans import stations
from pedalpost.sources.tables import load_table, load_tables

STATION_TRIP_COUNTS_SQL = """
SELECT (SELECT count(*) FROM trips JOIN stations ON start_terminal = station_id) AS start_trips,
       (SELECT count(*) FROM trips JOIN stations ON end_terminal = station_id) AS end_trips
"""


def station_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trip starts and trip ends that match a row in the station register."""
    return stations.station_trip_counts(
        *load_tables(spark, data_dir, "trips", "stations")
    )


TRIPS_WITH_START_STATION_SQL = """
SELECT trips.*, name AS start_name, landmark AS start_landmark
FROM trips JOIN stations ON station_id = start_terminal
"""


def trips_with_start_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trips with the start station's name and town; the end terminal need not match."""
    return stations.join_station(
        *load_tables(spark, data_dir, "trips", "stations"), "start"
    )


TRIPS_WITH_END_STATION_SQL = """
SELECT trips.*, name AS end_name, landmark AS end_landmark
FROM trips JOIN stations ON station_id = end_terminal
"""


def trips_with_end_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trips with the end station's name and town; the start terminal need not match."""
    return stations.join_station(
        *load_tables(spark, data_dir, "trips", "stations"), "end"
    )


TRIPS_WITH_STATIONS_SQL = """
SELECT trip_id, duration, start_terminal, a.name AS start_name, a.landmark AS start_landmark,
       end_terminal, b.name AS end_name, b.landmark AS end_landmark
FROM trips
JOIN stations a ON a.station_id = start_terminal
JOIN stations b ON b.station_id = end_terminal
"""


def trips_with_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with the name and town of both their start and end stations."""
    return stations.trips_with_stations(
        *load_tables(spark, data_dir, "trips", "stations")
    )


RECONCILE_STATIONS_SQL = """
WITH spelled AS (
    SELECT id, name, count(*) AS n
    FROM (SELECT start_terminal AS id, start_station AS name FROM trips
          UNION ALL SELECT end_terminal, end_station FROM trips)
    WHERE id IS NOT NULL GROUP BY ALL)
SELECT coalesce(id, listed) AS station_id,
       CASE WHEN id IS NULL THEN 'idle' WHEN listed IS NULL THEN 'unregistered'
            ELSE 'active' END AS status,
       coalesce(sum(n), 0)::BIGINT AS mentions, count(name) AS spellings,
       first(name ORDER BY n DESC, name) FILTER (name IS NOT NULL) AS usual_name
FROM spelled FULL JOIN (SELECT DISTINCT station_id AS listed FROM stations) ON id = listed
GROUP BY id, listed
"""


def reconcile_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag idle stations, unregistered terminals and inconsistent station names in trips."""
    return stations.reconcile_stations(
        *load_tables(spark, data_dir, "trips", "stations")
    )


STATION_NAME_HISTORY_SQL = r"""
WITH mentions AS (
    SELECT *, lower(nfc_normalize(regexp_replace(name, '[\s\pZ]', '', 'g'))) AS key
    FROM (SELECT start_terminal AS terminal, start_date::DATE AS day, start_station AS name
          FROM trips UNION ALL SELECT end_terminal, end_date::DATE, end_station FROM trips)
    WHERE terminal IS NOT NULL AND day IS NOT NULL AND name IS NOT NULL),
daily AS (
    SELECT terminal, day, key FROM mentions GROUP BY terminal, day, key
    QUALIFY row_number() OVER (PARTITION BY terminal, day ORDER BY count(*) DESC, min(name)) = 1),
steady AS (
    FROM daily WINDOW days AS (PARTITION BY terminal ORDER BY day)
    QUALIFY (lag(key) OVER days = lead(key) OVER days AND key <> lag(key) OVER days) IS NOT TRUE),
periods AS (
    SELECT terminal, day AS valid_from,
           lead(day) OVER (PARTITION BY terminal ORDER BY day) AS valid_until
    FROM (FROM steady
          QUALIFY key IS DISTINCT FROM lag(key) OVER (PARTITION BY terminal ORDER BY day)))
SELECT DISTINCT ON (terminal, valid_from) terminal, name, valid_from, valid_until
FROM mentions JOIN steady USING (terminal, day, key) JOIN periods USING (terminal)
WHERE day >= valid_from AND (day < valid_until OR valid_until IS NULL)
GROUP BY terminal, name, valid_from, valid_until ORDER BY count(*) DESC, name
"""


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each terminal's name history (SCD Type 2) from trip records."""
    return stations.station_name_history(load_table(spark, data_dir, "trips"))
