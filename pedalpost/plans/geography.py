"""Spatial analyses of station locations. Distances are planar and in degrees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpost.functions.geometry import distance
from pedalpost.operators.pairs import generate_member_pairs
from pedalpost.operators.spatial.density import density_clusters
from pedalpost.operators.spatial.farthest import farthest_pair
from pedalpost.operators.spatial.nearest import nearest_neighbours
from pedalpost.plans.stations import stations_with_coordinates, station_points


def farthest_stations(stations: DataFrame) -> DataFrame:
    """Return the two stations farthest apart, considering every listed position of each station."""
    pair = farthest_pair(stations_with_coordinates(stations).drop("landmark"))
    return pair.toDF("station_a", "station_b", "distance")


def nearest_stations(stations: DataFrame, count: int = 3) -> DataFrame:
    """Return each station's nearest neighbours, across all landmarks and with no distance limit."""
    return nearest_neighbours(station_points(stations), count).withColumnRenamed(
        "id", "station_id"
    )


def station_density_clusters(
    stations: DataFrame, radius: float = 0.005, min_stations: int = 4
) -> DataFrame:
    """Cluster stations into service zones with DBSCAN; isolated stations have a null ``zone``."""
    clusters = density_clusters(station_points(stations), radius, min_stations)
    return clusters.toDF("station_id", "is_core", "zone")


def station_distances(stations: DataFrame) -> DataFrame:
    """Return the upper triangle of each landmark's distance matrix, including the diagonal.

    The output is quadratic in the number of stations per landmark (town). Use ``nearest_stations``
    for proximity queries that scale linearly.
    """
    landmark_stations = (
        stations_with_coordinates(stations)
        .dropna(subset="landmark")
        .groupBy("landmark", "id")
        .agg(F.min(F.struct("id", "x", "y")).alias("station"))
    )
    return generate_member_pairs(landmark_stations, "landmark", "station").select(
        "landmark",
        F.col("a.id").alias("station_a"),
        F.col("b.id").alias("station_b"),
        distance(F.col("a"), F.col("b")).alias("distance"),
    )
