"""Queries about the bike fleet."""

from pyspark.sql import DataFrame, SparkSession

from pedalpost.jobs import bike_sketches
from pedalpost.plans import fleet
from pedalpost.queries.shared_sql import DISTANCE_SQL, POINTS_SQL
from pedalpost.sources.tables import load_table, load_tables
from pedalpost.workspace import new_scratch_path

TOP_BIKE_SQL = """
SELECT bike_id, sum(duration)::BIGINT AS total_duration
FROM trips WHERE bike_id IS NOT NULL AND duration IS NOT NULL
GROUP BY bike_id ORDER BY total_duration DESC, bike_id LIMIT 1
"""


def top_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bike with the highest total ride time."""
    return fleet.top_bike(load_table(spark, data_dir, "trips"))


BIKE_ROUTES_SQL = """
SELECT row_number() OVER (
           PARTITION BY bike_id ORDER BY start_date, trip_id, end_date, start_station, end_station
       ) AS leg,
       bike_id, start_station, start_date, end_station, end_date
FROM trips WHERE bike_id IS NOT NULL
"""


def bike_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's trips, numbered chronologically."""
    return fleet.bike_routes(load_table(spark, data_dir, "trips"))


TOP_BIKE_ROUTE_SQL = (
    f"FROM ({BIKE_ROUTES_SQL}) SEMI JOIN ({TOP_BIKE_SQL}) USING (bike_id)"
)


def top_bike_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips of the bike with the highest total ride time, numbered chronologically."""
    return fleet.top_bike_route(load_table(spark, data_dir, "trips"))


BIKE_COUNT_SQL = "SELECT count(DISTINCT bike_id) AS bike_count FROM trips"


def bike_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct bikes with at least one trip."""
    return fleet.bike_count(load_table(spark, data_dir, "trips"))


def approx_bike_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active bike counts per day, per month and overall from stored daily sketches."""
    path = new_scratch_path(spark, "bike-sketches")
    bike_sketches.add_daily_sketches(load_table(spark, data_dir, "trips"), path)
    return bike_sketches.estimate_active_bikes(spark, path)


BIKE_TOTALS_SQL = """
SELECT bike_id, count(*) AS trip_count, coalesce(sum(duration), 0)::BIGINT AS total_duration,
       row_number() OVER (ORDER BY total_duration DESC, bike_id) AS usage_rank
FROM trips WHERE bike_id IS NOT NULL GROUP BY bike_id
"""


def bike_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all bikes by total ride time, for maintenance planning."""
    return fleet.bike_totals(load_table(spark, data_dir, "trips"))


TOP_BIKES_BY_MONTH_SQL = """
SELECT month, row_number() OVER (PARTITION BY month ORDER BY total DESC, bike_id)::INT AS place,
       bike_id, total::BIGINT AS total_duration
FROM (SELECT date_trunc('month', start_date)::DATE AS month, bike_id, sum(duration) AS total
      FROM trips WHERE bike_id IS NOT NULL AND start_date IS NOT NULL AND duration IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= 10
"""


def top_bikes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten bikes by total ride time for each month."""
    return fleet.top_bikes_by_month(load_table(spark, data_dir, "trips"))


BIKE_DISTANCE_TOTALS_SQL = f"""
WITH points AS ({POINTS_SQL})
SELECT bike_id, count({DISTANCE_SQL}) AS measured_trips,
       count(*) - measured_trips AS unmeasured_trips,
       coalesce(sum({DISTANCE_SQL}), 0) AS total_distance
FROM trips
LEFT JOIN points a ON a.station_id = start_terminal
LEFT JOIN points b ON b.station_id = end_terminal
WHERE bike_id IS NOT NULL GROUP BY bike_id
"""


def bike_distance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total straight-line trip distance for each bike."""
    trips, stations = load_tables(spark, data_dir, "trips", "stations")
    return fleet.bike_distance_totals(trips, stations)


_LEGS_SQL = """
SELECT DISTINCT bike_id, start_date, trip_id, start_terminal, end_terminal
FROM trips WHERE bike_id IS NOT NULL AND start_date IS NOT NULL
"""
BIKE_RELOCATIONS_SQL = f"""
SELECT from_terminal, to_terminal, count(*) AS moves, count(DISTINCT bike_id) AS bikes
FROM (SELECT bike_id, start_terminal AS to_terminal, lag(end_terminal) OVER (
                 PARTITION BY bike_id ORDER BY start_date, trip_id, start_terminal, end_terminal
             ) AS from_terminal
      FROM ({_LEGS_SQL}))
WHERE from_terminal <> to_terminal GROUP BY ALL
"""


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bike relocations (moves with no recorded trip) for each pair of terminals."""
    return fleet.bike_relocations(load_table(spark, data_dir, "trips"))


BIKE_ITINERARIES_SQL = f"""
SELECT bike_id, legs,
       [passed[i] FOR i IN range(1, len(passed) + 1)
        IF i = 1 OR passed[i] <> passed[i - 1]] AS stops
FROM (SELECT bike_id, count(*) AS legs,
             flatten(list([start_terminal, end_terminal]
                          ORDER BY start_date, trip_id, start_terminal, end_terminal)) AS passed
      FROM ({_LEGS_SQL}) WHERE start_terminal IS NOT NULL AND end_terminal IS NOT NULL
      GROUP BY bike_id)
"""


def bike_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terminals each bike visited, as an array in chronological order."""
    return fleet.bike_itineraries(load_table(spark, data_dir, "trips"))
