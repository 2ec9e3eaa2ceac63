"""Cluster terminals into usage types, such as commuter or leisure, by hourly departure profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpost.workspace import materialize

_HOURS = range(24)


def cluster_terminals(
    trips: DataFrame, num_clusters: int = 3, num_restarts: int = 3
) -> DataFrame:
    """Return ``start_terminal, departures, cluster, distance`` from k-means on hourly shares.

    ``distance`` is the Euclidean distance from a terminal's profile to its cluster centroid. An
    outlier such as a single-trip terminal can end up with its own cluster, so the lowest-cost
    model of ``num_restarts`` runs is used.
    """
    profiles = materialize(_build_hourly_profiles(trips))
    assignments = _assign_clusters(profiles, num_clusters, num_restarts)
    mean_profile = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS))
    centroids = F.broadcast(
        assignments.groupBy("cluster").agg(mean_profile.alias("centre"))
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "cluster").select(
        "start_terminal", "departures", "cluster", distance.alias("distance")
    )


def _build_hourly_profiles(trips: DataFrame) -> DataFrame:
    shares = (F.count_if(F.col("hour") == hour) / F.count("*") for hour in _HOURS)
    return (
        trips.select("start_terminal", F.hour("start_date").alias("hour"))
        .dropna()
        .groupBy("start_terminal")
        .agg(F.count("*").alias("departures"), F.array(*shares).alias("profile"))
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, num_restarts: int
) -> DataFrame:
    if profiles.select("profile").distinct().limit(2).count() < 2:
        return profiles.withColumn("cluster", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    models = (
        KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster").fit(
            vectors
        )
        for seed in range(num_restarts)
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
