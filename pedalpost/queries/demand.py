"""Queries about bike demand by time and location."""

from pyspark.sql import DataFrame, SparkSession

from pedalpost.plans import demand
from pedalpost.queries.shared_sql import LANDMARKS_SQL
from pedalpost.sources.tables import load_table, load_tables

DEMAND_BY_HOUR_OF_WEEK_SQL = """
SELECT coalesce(lower(subscription_type), 'unknown') AS subscription_type,
       isodow(start_date)::INT AS weekday, hour(start_date)::INT AS hour,
       count(*) AS trip_count, (sum(duration) // count(duration))::BIGINT AS avg_duration
FROM trips WHERE start_date IS NOT NULL GROUP BY 1, 2, 3
"""


def demand_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and mean duration by subscription type, weekday and hour."""
    return demand.demand_by_hour_of_week(load_table(spark, data_dir, "trips"))


STATION_DAILY_BALANCE_SQL = """
SELECT terminal, day, count(*) FILTER (change < 0) AS departures,
       count(*) FILTER (change > 0) AS arrivals,
       sum(sum(change)) OVER (PARTITION BY terminal ORDER BY day)::BIGINT AS balance
FROM (SELECT start_terminal AS terminal, start_date::DATE AS day, -1 AS change FROM trips
      UNION ALL SELECT end_terminal, end_date::DATE, 1 FROM trips)
WHERE terminal IS NOT NULL AND day IS NOT NULL GROUP BY terminal, day
"""


def station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily departures, arrivals and the running balance for each terminal."""
    return demand.station_daily_balance(load_table(spark, data_dir, "trips"))


PEAK_RIDES_IN_PROGRESS_SQL = """
WITH rides AS (
    SELECT start_date, end_date,
           unnest(range(start_date::DATE::TIMESTAMP, end_date, INTERVAL 1 DAY)) AS midnight
    FROM trips WHERE start_date < end_date),
instants AS (SELECT DISTINCT midnight, greatest(start_date, midnight) AS instant FROM rides)
SELECT midnight::DATE AS day, count(*) AS peak_rides, instant AS peak_time
FROM instants JOIN rides USING (midnight)
WHERE start_date <= instant AND instant < end_date GROUP BY midnight, instant
QUALIFY row_number() OVER (PARTITION BY midnight ORDER BY peak_rides DESC, instant) = 1
"""


def peak_rides_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent rides per day, for fleet sizing."""
    return demand.peak_rides_in_progress(load_table(spark, data_dir, "trips"))


RIDERSHIP_ROLLUP_SQL = f"""
SELECT ['month', 'landmark', 'total'][1 + grouping(town) + grouping(period)] AS level,
       coalesce(town, 'all') AS landmark, coalesce(period, 'all') AS month,
       count(*) AS trip_count, count(DISTINCT bike_id) AS bike_count,
       coalesce(sum(duration), 0)::BIGINT AS total_duration
FROM (SELECT coalesce(landmark, 'unknown') AS town, bike_id, duration,
             coalesce(strftime(start_date, '%Y-%m'), 'unknown') AS period
      FROM trips LEFT JOIN ({LANDMARKS_SQL}) ON station_id = start_terminal)
GROUP BY ROLLUP (town, period)
"""


def ridership_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips, bikes and ride time by town and month, with subtotals and a grand total."""
    return demand.ridership_rollup(*load_tables(spark, data_dir, "trips", "stations"))
