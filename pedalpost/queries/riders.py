"""Queries on rider usage and retention."""

from pyspark.sql import DataFrame, SparkSession

from pedalpost.plans import riders
from pedalpost.sources.tables import load_table

HEAVY_USERS_SQL = """
SELECT zip_code, sum(duration)::BIGINT AS total_duration
FROM trips WHERE zip_code IS NOT NULL GROUP BY zip_code HAVING total_duration > 10800
"""


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zip codes whose total trip duration exceeds three hours."""
    return riders.heavy_users(load_table(spark, data_dir, "trips"))


HEAVY_USER_CROSSINGS_SQL = """
SELECT DISTINCT ON (zip_code) *
FROM (SELECT zip_code, start_date AS crossed_at,
             (sum(duration) OVER so_far)::BIGINT AS running_total,
             count(*) OVER so_far AS trip_count
      FROM trips WHERE zip_code IS NOT NULL AND start_date IS NOT NULL AND duration IS NOT NULL
      WINDOW so_far AS (PARTITION BY zip_code ORDER BY start_date))
WHERE running_total > 10800 ORDER BY crossed_at
"""


def heavy_user_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each zip code's cumulative trip duration first exceeded three hours."""
    return riders.heavy_user_crossings(load_table(spark, data_dir, "trips"))


RIDER_RETENTION_SQL = """
WITH cohorts AS (
    SELECT zip_code, date_trunc('month', min(start_date))::DATE AS cohort,
           count(*) OVER (PARTITION BY cohort) AS members
    FROM trips WHERE zip_code IS NOT NULL GROUP BY zip_code)
SELECT cohort, date_diff('month', cohort, start_date)::INT AS months_later,
       count(DISTINCT zip_code) AS riders, riders / members AS share
FROM trips JOIN cohorts USING (zip_code)
WHERE start_date IS NOT NULL GROUP BY cohort, months_later, members
"""


def rider_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention rates for rider cohorts defined by month of first trip."""
    return riders.rider_retention(load_table(spark, data_dir, "trips"))
