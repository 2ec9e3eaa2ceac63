"""Graph queries on the routes between terminals."""

from pyspark.sql import DataFrame, SparkSession

from pedalpost.plans import network
from pedalpost.sources.tables import load_table, load_tables

STATION_FLOWS_SQL = """
SELECT start_terminal, end_terminal, count(*) AS trip_count,
       (sum(duration) // count(duration))::BIGINT AS avg_duration,
       row_number() OVER (PARTITION BY start_terminal ORDER BY trip_count DESC, end_terminal)::INT
           AS destination_rank
FROM trips WHERE start_terminal IS NOT NULL AND end_terminal IS NOT NULL
GROUP BY start_terminal, end_terminal
"""


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination table, ranking each terminal's destinations by trip count."""
    return network.station_flows(load_table(spark, data_dir, "trips"))


STATION_COMPONENTS_SQL = """
WITH RECURSIVE links AS (
    SELECT start_terminal AS a, end_terminal AS b FROM trips
    UNION SELECT end_terminal, start_terminal FROM trips),
reach (terminal, reached) AS (
    SELECT a, a FROM links WHERE a IS NOT NULL
    UNION SELECT terminal, b FROM reach JOIN links ON reached = a WHERE b IS NOT NULL)
SELECT terminal, min(reached) AS component, count(*) AS component_size FROM reach GROUP BY terminal
"""


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the undirected trip graph."""
    return network.station_components(load_table(spark, data_dir, "trips"))


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each terminal's PageRank in the trip graph."""
    return network.station_pagerank(load_table(spark, data_dir, "trips"))


def quickest_times_from_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest ride time to each terminal from any hub (a town's busiest station)."""
    return network.quickest_times_from_hubs(
        *load_tables(spark, data_dir, "trips", "stations")
    )
