"""Queries about trip durations."""

from pyspark.sql import DataFrame, SparkSession

from pedalpost.plans import durations
from pedalpost.sources.tables import load_table


def _mean_duration_sql(station_col: str) -> str:
    return f"""
    SELECT {station_col} AS station, (sum(duration) // count(*))::BIGINT AS avg_duration
    FROM trips WHERE station IS NOT NULL AND duration IS NOT NULL GROUP BY station
    """


AVG_DURATION_BY_STATION_SQL = _mean_duration_sql("start_station")


def avg_duration_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip duration in whole seconds for each start station name."""
    return durations.avg_duration_by_station(load_table(spark, data_dir, "trips"))


AVG_DURATION_BY_DESTINATION_SQL = _mean_duration_sql("end_station")


def avg_duration_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip duration in whole seconds for each end station name."""
    return durations.avg_duration_by_station(
        load_table(spark, data_dir, "trips"), "end"
    )


DURATION_PERCENTILES_SQL = """
SELECT start_terminal, n AS trip_count, sorted[(n * 50 + 99) // 100] AS p50,
       sorted[(n * 90 + 99) // 100] AS p90, sorted[(n * 99 + 99) // 100] AS p99
FROM (SELECT start_terminal, count(*) AS n, list(duration ORDER BY duration) AS sorted
      FROM trips WHERE start_terminal IS NOT NULL AND duration IS NOT NULL GROUP BY start_terminal)
"""


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact p50, p90 and p99 trip durations per start terminal."""
    return durations.duration_percentiles(load_table(spark, data_dir, "trips"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trip duration per month and overall."""
    return durations.approx_duration_quantiles(load_table(spark, data_dir, "trips"))


UNUSUAL_TRIPS_SQL = """
SELECT trip_id, start_terminal, end_terminal, duration, median_duration
FROM trips
JOIN (SELECT start_terminal, end_terminal,
             list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_duration
      FROM trips WHERE duration > 0 GROUP BY ALL) USING (start_terminal, end_terminal)
WHERE duration > 5 * median_duration::BIGINT
"""


def unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that took more than five times their route's median duration."""
    return durations.unusual_trips(load_table(spark, data_dir, "trips"))
