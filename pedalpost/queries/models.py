"""Queries that fit a model to the stored tables and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from pedalpost.models import (
    customers,
    demand_forecast,
    post_language,
    ride_time,
    tag_vectors,
    usage_profiles,
)
from pedalpost.sources.languages import load_vocabulary
from pedalpost.sources.tables import load_table, load_tables


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations for the last four weeks, training on earlier trips."""
    return ride_time.predict_held_out_durations(
        *load_tables(spark, data_dir, "trips", "stations")
    )


def subscriber_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent or unlabelled trip was made by a casual customer."""
    return customers.score_customers(load_table(spark, data_dir, "trips"))


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group terminals into three clusters by hourly departure profile."""
    return usage_profiles.cluster_terminals(load_table(spark, data_dir, "trips"))


def landmark_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily departures per town for the last four weeks."""
    trips, stations = load_tables(spark, data_dir, "trips", "stations")
    return demand_forecast.forecast_held_out_demand(trips, stations)


def post_language_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a post's programming language from its other tags."""
    posts = load_table(spark, data_dir, "posts")
    return post_language.predict_languages(posts, load_vocabulary(spark, data_dir))


def similar_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's canonical spelling and most similar tags by co-occurrence profile."""
    return tag_vectors.find_similar_tags(load_table(spark, data_dir, "posts"))
