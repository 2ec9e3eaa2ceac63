"""Forecast daily departures per town.

A day's forecast is the town's weekly level times that weekday's share of the week. The level is
an exponentially weighted mean of past weeks. Weekday shares are estimated from the town's full
history and smoothed toward the network-wide shares, which stabilises towns with few trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpost.functions.aggregates import total
from pedalpost.functions.clock import truncate_to_day
from pedalpost.models.training import HELD_OUT_DAYS, first_held_out_day
from pedalpost.plans.stations import with_start_landmark
from pedalpost.workspace import materialize

_WEEKDAYS = range(7)
_PRIOR_TRIPS = 100


def forecast_held_out_demand(
    trips: DataFrame, stations: DataFrame, half_life_weeks: float = 6.0
) -> DataFrame:
    """Forecast the last four weeks from prior data; return ``landmark, day, actual, forecast``."""
    daily_counts = materialize(_count_daily_departures(trips, stations))
    day, actual = F.col("day"), F.col("actual")
    horizon_start = first_held_out_day(daily_counts, day)
    history = daily_counts.filter(day < horizon_start)

    weekday_counts = [
        total(F.when(F.weekday(day) == weekday, actual)) for weekday in _WEEKDAYS
    ]
    global_counts = history.agg(*weekday_counts).first()
    priors = [
        _PRIOR_TRIPS * (count + 1) / (sum(global_counts) + 7) for count in global_counts
    ]
    smoothed_total = F.sum(actual) + _PRIOR_TRIPS
    shares = [
        (count + prior) / smoothed_total for count, prior in zip(weekday_counts, priors)
    ]

    # Days without trips have no row, so compute the total weight as a geometric series.
    decay = F.lit(0.5 ** (1 / half_life_weeks))
    weeks_ago = F.floor((F.datediff(horizon_start, day) - 1) / 7)
    total_weight = (1 - decay ** (F.max(weeks_ago) + 1)) / (1 - decay)
    level = F.sum(actual * decay**weeks_ago) / total_weight

    return (
        history.groupBy("landmark")
        .agg(level.alias("level"), F.array(*shares).alias("shares"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(HELD_OUT_DAYS - 1))))
        .withColumn("day", F.date_add(horizon_start, "ahead"))
        .join(daily_counts, ["landmark", "day"], "left")
        .select(
            "landmark",
            day,
            F.zeroifnull(actual).alias("actual"),
            (F.col("level") * F.get("shares", F.weekday(day))).alias("forecast"),
        )
    )


def _count_daily_departures(trips: DataFrame, stations: DataFrame) -> DataFrame:
    terminal_counts = trips.groupBy(
        "start_terminal", truncate_to_day(F.col("start_date")).alias("day")
    ).count()
    return (
        with_start_landmark(terminal_counts, stations)
        .dropna(subset=["landmark", "day"])
        .groupBy("landmark", "day")
        .agg(F.sum("count").alias("actual"))
    )
