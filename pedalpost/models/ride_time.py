"""Predict ride duration.

Durations are roughly log-normal, so the model is additive in log space. Exponentiating estimates
the median, which minimises absolute error. Straight-line distance and rider type explain most of
the variation. Where a route has history, a per-route effect then corrects for hills, detours and
incorrect coordinates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpost.functions.clock import truncate_to_day
from pedalpost.models.training import GroupEffect, first_held_out_day, is_customer
from pedalpost.plans.network import ROUTE
from pedalpost.plans.stations import with_trip_distance
from pedalpost.workspace import materialize

_BANDS_PER_DOUBLING = 4
# Each effect is fitted to the residuals of the preceding effects.
_EFFECTS = (
    GroupEffect(
        "distance_effect", ["distance_band", "rider"], prior_rows=1, few_groups=True
    ),
    GroupEffect("route_effect", ROUTE, prior_rows=4),
)


def predict_held_out_durations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return ``trip_id, duration, predicted`` for the last four weeks, training on prior trips."""
    rides = trips.filter(F.isnotnull("start_date") & (F.col("duration") > 0))
    rides = materialize(_build_features(rides, stations))
    is_held_out = F.col("day") >= first_held_out_day(rides, F.col("day"))

    log_duration = F.log("duration")
    estimate = F.lit(
        rides.filter(~is_held_out).agg(F.avg(log_duration)).first()[0] or 0.0
    )
    for effect in _EFFECTS:
        effect_df = effect.fit(rides.filter(~is_held_out), log_duration - estimate)
        rides = effect.attach(rides, effect_df)
        estimate = estimate + F.col(effect.name)
    predicted = F.exp(estimate).alias("predicted")
    return rides.filter(is_held_out).select("trip_id", "duration", predicted)


def _build_features(rides: DataFrame, stations: DataFrame) -> DataFrame:
    distance_band = F.floor(
        F.log2(F.col("distance") + 1e-4) * _BANDS_PER_DOUBLING
    ).cast("string")
    is_round_trip = F.col("start_terminal") == F.col("end_terminal")
    return (
        with_trip_distance(rides, stations)
        .select(
            "trip_id",
            "duration",
            *ROUTE,
            truncate_to_day(F.col("start_date")).alias("day"),
            F.when(is_round_trip, "loop")
            .otherwise(distance_band)
            .alias("distance_band"),
            is_customer().cast("string").alias("rider"),
        )
        .fillna("unknown", ["distance_band", "rider"])
    )
