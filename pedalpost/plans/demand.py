"""Bike demand by time and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalpost.functions.aggregates import total, integer_divide
from pedalpost.functions.clock import (
    truncate_to_day,
    hour_start,
    iso_weekday,
    start_of_day,
    truncate_to_month,
    format_month,
)
from pedalpost.functions.columns import named
from pedalpost.functions.text import lower_case
from pedalpost.operators.intervals import compute_coverage_depth
from pedalpost.operators.ranking import top_n_per_group
from pedalpost.plans.stations import UNKNOWN, explode_trip_ends, with_start_landmark


def demand_by_hour_of_week(trips: DataFrame) -> DataFrame:
    """Return trip count and mean duration per subscription type, weekday (Monday is 1) and hour."""
    start = F.col("start_date")
    totals_by_raw_type = (
        trips.filter(start.isNotNull())
        .groupBy(
            "subscription_type",
            iso_weekday(start).alias("weekday"),
            F.hour(start).alias("hour"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.count("duration").alias("timed_trips"),
            F.sum("duration").alias("seconds"),
        )
    )
    normalized_type = F.coalesce(lower_case(F.col("subscription_type")), F.lit(UNKNOWN))
    return (
        totals_by_raw_type.withColumn("subscription_type", normalized_type)
        .groupBy("subscription_type", "weekday", "hour")
        .agg(
            F.sum("trips").alias("trip_count"),
            integer_divide(F.sum("seconds"), F.sum("timed_trips")).alias(
                "avg_duration"
            ),
        )
    )


def landmark_departures(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count departures per landmark (town) and clock hour."""
    per_terminal = (
        trips.dropna(subset="start_date")
        .groupBy("start_terminal", hour_start(F.col("start_date")).alias("hour_start"))
        .count()
    )
    return (
        with_start_landmark(per_terminal, stations)
        .fillna(UNKNOWN, "landmark")
        .groupBy("landmark", "hour_start")
        .agg(F.sum("count").alias("departures"))
    )


def station_daily_balance(trips: DataFrame) -> DataFrame:
    """Return each terminal's daily departures, arrivals and cumulative net arrivals."""
    is_start = F.col("is_start")
    daily_counts = (
        explode_trip_ends(trips)
        .dropna(subset="time")
        .groupBy("terminal", truncate_to_day(F.col("time")).alias("day"))
        .agg(
            F.count_if(is_start).alias("departures"),
            F.count_if(~is_start).alias("arrivals"),
        )
    )
    # Skew is not a concern: after aggregation, each terminal has at most one row per day.
    running_window = Window.partitionBy("terminal").orderBy("day")
    return daily_counts.withColumn(
        "balance", F.sum(F.col("arrivals") - F.col("departures")).over(running_window)
    )


def peak_rides_in_progress(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent rides and the time it was first reached."""
    start = F.col("start")
    end = F.col("end")
    day = F.col("day")
    rides = (
        trips.select("start_date", "end_date").toDF("start", "end").filter(start < end)
    )
    max_day_offset = F.datediff(truncate_to_day(end), truncate_to_day(start))
    daily_intervals = (
        compute_coverage_depth(rides)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), max_day_offset)))
        .withColumn("day", F.date_add(truncate_to_day(start), "offset"))
        .filter(start_of_day(day) < end)
        .select(day, "depth", F.greatest(start, start_of_day(day)))
        .toDF("day", "peak_rides", "peak_time")
    )
    peak_order = [F.desc("peak_rides"), "peak_time"]
    return top_n_per_group(daily_intervals, ["day"], peak_order, 1).drop("place")


def ridership_rollup(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate trips, distinct bikes and duration by landmark and month, by landmark, and overall."""
    per_bike = (
        with_start_landmark(trips, stations)
        .fillna(UNKNOWN, "landmark")
        .groupBy(
            "landmark", truncate_to_month(F.col("start_date")).alias("month"), "bike_id"
        )
        .agg(F.count("*").alias("trips"), F.sum("duration").alias("seconds"))
    )
    labels = {
        "landmark": F.col("landmark"),
        "month": F.coalesce(format_month(F.col("month")), F.lit(UNKNOWN)),
    }
    measures = {
        "trip_count": total("trips"),
        "bike_count": F.count_distinct("bike_id"),
        "total_duration": total("seconds"),
    }

    def aggregate_level(name: str, *keys: str) -> DataFrame:
        totals = per_bike.groupBy(*keys).agg(*named(measures))
        dimensions = {
            key: label if key in keys else F.lit("all") for key, label in labels.items()
        }
        return totals.select(F.lit(name).alias("level"), *named(dimensions), *measures)

    # The three levels share one shuffle of the trips. Unlike a rollup, they produce the grand
    # total row even when the input is empty.
    subtotals = aggregate_level("month", "landmark", "month").union(
        aggregate_level("landmark", "landmark")
    )
    return subtotals.union(aggregate_level("total"))
