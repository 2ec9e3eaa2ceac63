"""Rider usage and retention. Trips have no rider ID, so zip code is used as a proxy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalpost.functions.clock import truncate_to_month
from pedalpost.operators.ordered import with_lookbacks, preceding_sum
from pedalpost.operators.ranking import top_n_per_group

# A heavy user has more than three hours of total ride time.
HEAVY_USE_SECONDS = 3 * 60 * 60


def rider_totals(trips: DataFrame) -> DataFrame:
    """Sum ride time per zip code, including the empty string, for batch or streaming input."""
    valid_trips = trips.dropna(subset=["zip_code", "duration"])
    return valid_trips.groupBy("zip_code").agg(
        F.sum("duration").alias("total_duration")
    )


def heavy_users(
    trips: DataFrame, threshold_seconds: int = HEAVY_USE_SECONDS
) -> DataFrame:
    """Return riders whose total ride time is strictly greater than ``threshold_seconds``."""
    return rider_totals(trips).filter(F.col("total_duration") > threshold_seconds)


def heavy_user_crossings(
    trips: DataFrame, threshold_seconds: int = HEAVY_USE_SECONDS
) -> DataFrame:
    """Find when each rider's cumulative ride time first exceeded ``threshold_seconds``.

    Trips with the same start time are added to the running total together.
    """
    totals_by_start = (
        trips.dropna(subset=["zip_code", "start_date", "duration"])
        .groupBy("zip_code", "start_date")
        .agg(F.sum("duration").alias("duration"), F.count("*").alias("trips"))
    )
    running_totals = with_lookbacks(
        totals_by_start,
        ["zip_code"],
        ["start_date"],
        earlier_duration=preceding_sum(F.col("duration")),
        earlier_trips=preceding_sum(F.col("trips")),
    ).select(
        "zip_code",
        F.col("start_date").alias("crossed_at"),
        (F.col("earlier_duration") + F.col("duration")).alias("running_total"),
        (F.col("earlier_trips") + F.col("trips")).alias("trip_count"),
    )
    above_threshold = running_totals.filter(F.col("running_total") > threshold_seconds)
    return top_n_per_group(above_threshold, ["zip_code"], ["crossed_at"], 1).drop(
        "place"
    )


def rider_retention(trips: DataFrame) -> DataFrame:
    """Compute monthly retention by ``cohort``, the month of each rider's first trip."""
    month, riders = F.col("month"), F.col("riders")
    active_months = trips.select(
        "zip_code", truncate_to_month(F.col("start_date")).alias("month")
    ).dropna()
    return (
        active_months.distinct()
        .withColumn("cohort", F.min(month).over(Window.partitionBy("zip_code")))
        .groupBy(
            "cohort",
            F.months_between(month, "cohort").cast("int").alias("months_later"),
        )
        .agg(F.count("*").alias("riders"))
        .withColumn("share", riders / F.max(riders).over(Window.partitionBy("cohort")))
    )
