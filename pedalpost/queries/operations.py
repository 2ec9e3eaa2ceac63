"""Operational queries for dispatching field crews."""

from pyspark.sql import DataFrame, SparkSession

from pedalpost.plans import operations
from pedalpost.queries.shared_sql import DISTANCE_SQL, POINTS_SQL
from pedalpost.sources.tables import load_table, load_tables

STATION_STOCK_NEEDS_SQL = """
WITH running AS (
    SELECT terminal, time::DATE AS day,
           sum(change) OVER (PARTITION BY terminal, time::DATE ORDER BY time)::BIGINT AS balance
    FROM (SELECT start_terminal AS terminal, start_date AS time, -1 AS change FROM trips
          UNION ALL SELECT end_terminal, end_date, 1 FROM trips)
    WHERE terminal IS NOT NULL AND time IS NOT NULL),
capacity AS (SELECT station_id AS terminal, max(dock_count) AS docks FROM stations GROUP BY ALL)
SELECT terminal, day, greatest(-min(balance), 0) AS bikes_needed,
       bikes_needed + greatest(max(balance), 0) AS docks_needed,
       if(docks_needed < docks, 0, docks_needed - docks) AS docks_short
FROM running LEFT JOIN capacity USING (terminal) GROUP BY terminal, day, docks
"""


def station_stock_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the required bikes and docks, and the dock shortfall, per terminal and day."""
    return operations.station_stock_needs(
        *load_tables(spark, data_dir, "trips", "stations")
    )


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each town's nightly bike transfers from surplus terminals to deficit terminals."""
    return operations.rebalancing_plan(
        *load_tables(spark, data_dir, "trips", "stations")
    )


MISSING_BIKES_SQL = """
WITH active AS (
    SELECT DISTINCT bike_id, start_date::DATE AS day
    FROM trips WHERE bike_id IS NOT NULL AND start_date IS NOT NULL),
ordinary AS (SELECT day FROM active GROUP BY day QUALIFY 10 * count(*) > max(count(*)) OVER ()),
paused AS (
    SELECT *, day - lag(day) OVER (PARTITION BY bike_id ORDER BY day) AS pause
    FROM (SELECT *, (SELECT max(day) FROM ordinary) AS today FROM active) WHERE day <= today)
SELECT bike_id, max(day) AS last_day, coalesce(max(pause), 0)::INT AS longest_pause,
       (today - last_day)::INT AS silent_days
FROM paused GROUP BY bike_id, today HAVING silent_days >= 14 AND silent_days > longest_pause
"""


def missing_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bikes idle for at least 14 days and for longer than any of their previous gaps."""
    return operations.missing_bikes(load_table(spark, data_dir, "trips"))


MISPLACED_STATIONS_SQL = f"""
WITH points AS ({POINTS_SQL})
SELECT station_id, count(*) AS measured_trips, count(*) FILTER (too_fast) AS impossible_trips
FROM (SELECT unnest([start_terminal, end_terminal]) AS station_id,
             {DISTANCE_SQL} > duration * 0.00025 AS too_fast
      FROM trips
      JOIN points a ON a.station_id = start_terminal
      JOIN points b ON b.station_id = end_terminal
      WHERE duration > 0 AND start_terminal <> end_terminal)
GROUP BY station_id HAVING impossible_trips * 2 > measured_trips
"""


def misplaced_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose coordinates imply impossible speeds for most of their trips."""
    return operations.misplaced_stations(
        *load_tables(spark, data_dir, "trips", "stations")
    )
