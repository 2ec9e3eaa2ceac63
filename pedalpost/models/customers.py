"""Classify trips as taken by casual customers or subscribers.

A logistic regression combines trip duration and a round-trip flag with target-encoded hour of
week, start terminal and zip code.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpost.functions.clock import truncate_to_day, iso_weekday
from pedalpost.models.training import GroupEffect, first_held_out_day, is_customer
from pedalpost.workspace import materialize

_EFFECTS = (
    GroupEffect("hour_effect", ["hour_of_week"], prior_rows=30, few_groups=True),
    GroupEffect("terminal_effect", ["start_terminal"], prior_rows=30),
    GroupEffect("zip_effect", ["zip_code"], prior_rows=30),
)


def score_customers(trips: DataFrame) -> DataFrame:
    """Return ``trip_id, is_customer, score`` for the last four weeks and for unlabelled trips.

    ``score`` is the predicted probability that the rider is a casual customer. The model is
    trained on all other trips.
    """
    rides = _build_features(trips)
    day = F.col("day")
    label = F.col("is_customer").cast("double")
    is_scored = (day >= first_held_out_day(rides, day)) | F.isnull("is_customer")
    base_rate = rides.filter(~is_scored).agg(F.avg(label)).first()[0]
    if base_rate in (None, 0.0, 1.0):
        default_score = F.lit(0.5 if base_rate is None else base_rate)
        return rides.filter(is_scored).select(
            "trip_id", "is_customer", default_score.alias("score")
        )

    train_df = rides.filter(~is_scored)
    for effect in _EFFECTS:
        rides = effect.attach(rides, effect.fit(train_df, label - base_rate))
    feature_cols = [
        "log_duration",
        "is_timed",
        "is_loop",
        *(effect.name for effect in _EFFECTS),
    ]
    rides = materialize(rides.select("trip_id", "is_customer", day, *feature_cols))
    features = array_to_vector(F.array(*feature_cols)).alias("features")

    # Collapse duplicates into weighted rows to avoid skew over the many training iterations.
    examples = (
        rides.filter(~is_scored).groupBy(label.alias("label"), *feature_cols).count()
    )
    estimator = LogisticRegression(regParam=1e-3, tol=1e-4, weightCol="count")
    model = estimator.fit(examples.select("label", features, "count"))
    scored = model.transform(
        rides.filter(is_scored).select("trip_id", "is_customer", features)
    )
    score = vector_to_array(F.col("probability"))[1].alias("score")
    return scored.select("trip_id", "is_customer", score)


def _build_features(trips: DataFrame) -> DataFrame:
    start = F.col("start_date")
    duration = F.col("duration")
    features = {
        "log_duration": F.when(duration > 0, F.log(duration)),
        "is_timed": duration > 0,
        "is_loop": F.col("start_terminal") == F.col("end_terminal"),
    }
    return trips.filter(start.isNotNull()).select(
        "trip_id",
        "start_terminal",
        "zip_code",
        is_customer().alias("is_customer"),
        truncate_to_day(start).alias("day"),
        (iso_weekday(start) * 24 + F.hour(start)).alias("hour_of_week"),
        *(
            F.zeroifnull(value.cast("double")).alias(name)
            for name, value in features.items()
        ),
    )
