"""Geospatial queries on station locations."""

from pyspark.sql import DataFrame, SparkSession

from pedalpost.plans import geography
from pedalpost.queries.shared_sql import DISTANCE_SQL, POINTS_SQL
from pedalpost.sources.tables import load_table

FARTHEST_STATIONS_SQL = f"""
WITH located AS (FROM stations WHERE isfinite(lat) AND isfinite(lon))
SELECT a.station_id AS station_a, b.station_id AS station_b, {DISTANCE_SQL} AS distance
FROM located a JOIN located b ON a.station_id <= b.station_id
ORDER BY distance DESC, station_a, station_b LIMIT 1
"""


def farthest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two stations that are farthest apart."""
    return geography.farthest_stations(load_table(spark, data_dir, "stations"))


NEAREST_STATIONS_SQL = f"""
WITH points AS ({POINTS_SQL})
SELECT a.station_id,
       row_number() OVER (PARTITION BY a.station_id ORDER BY {DISTANCE_SQL}, b.station_id)::INT
           AS place,
       b.station_id AS neighbour_id, {DISTANCE_SQL} AS distance
FROM points a JOIN points b ON a.station_id <> b.station_id
QUALIFY place <= 3
"""


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's three nearest neighbours, as alternatives when it is full or empty."""
    return geography.nearest_stations(load_table(spark, data_dir, "stations"))


STATION_DISTANCES_SQL = f"""
WITH members AS (
    FROM stations WHERE isfinite(lat) AND isfinite(lon)
    QUALIFY row_number() OVER (PARTITION BY landmark, station_id ORDER BY lat, lon) = 1)
SELECT a.landmark, a.station_id AS station_a, b.station_id AS station_b, {DISTANCE_SQL} AS distance
FROM members a JOIN members b ON a.landmark = b.landmark AND a.station_id <= b.station_id
"""


def station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise station distances within each town."""
    return geography.station_distances(load_table(spark, data_dir, "stations"))


STATION_DENSITY_CLUSTERS_SQL = f"""
WITH RECURSIVE points AS ({POINTS_SQL}),
near AS (
    SELECT a.station_id AS id, b.station_id AS other
    FROM points a JOIN points b ON {DISTANCE_SQL} <= 0.005),
core AS (SELECT id FROM near GROUP BY id HAVING count(*) >= 4),
chained (member, reached) AS (
    SELECT id, id FROM core
    UNION SELECT member, other FROM chained JOIN near ON reached = id WHERE other IN (FROM core))
SELECT id AS station_id, id IN (FROM core) AS is_core, min(reached) AS zone
FROM near LEFT JOIN chained ON other = member GROUP BY id
"""


def station_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into service zones with DBSCAN; isolated stations get a null zone."""
    return geography.station_density_clusters(load_table(spark, data_dir, "stations"))
