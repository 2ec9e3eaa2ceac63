"""Trip duration statistics and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpost.functions.aggregates import integer_mean
from pedalpost.functions.clock import truncate_to_month, format_month
from pedalpost.operators.joins import lookup_join
from pedalpost.operators.quantiles import exact_percentiles
from pedalpost.plans.network import ROUTE
from pedalpost.plans.stations import TripEnd
from pedalpost.workspace import materialize

_PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}


def avg_duration_by_station(trips: DataFrame, end: TripEnd = "start") -> DataFrame:
    """Return the mean duration in whole seconds per start or end station name, as set by ``end``."""
    valid_trips = trips.select(
        F.col(f"{end}_station").alias("station"), "duration"
    ).dropna()
    return valid_trips.groupBy("station").agg(
        integer_mean("duration").alias("avg_duration")
    )


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Return the exact p50, p90 and p99 trip durations per start terminal."""
    valid_trips = trips.dropna(subset=["start_terminal", "duration"])
    percentiles = exact_percentiles(
        valid_trips, ["start_terminal"], "duration", **_PERCENTILES
    )
    return percentiles.withColumnRenamed("row_count", "trip_count")


def approx_duration_quantiles(
    trips: DataFrame, sketch_size: int = 4000, sketches_per_merge: int = 256
) -> DataFrame:
    """Estimate p50, p90 and p99 durations per month and for ``all`` in one pass with KLL sketches.

    Sketches are randomized: rank error is at most about 3/``sketch_size`` with 99% confidence.
    They are merged in groups of tasks, then by month, then overall, so no task receives them all.
    """
    merged_sketch = F.kll_merge_agg_bigint("sketch", sketch_size).alias("sketch")
    merge_group = F.floor(F.spark_partition_id() / sketches_per_merge).alias("merge")
    probabilities = F.array(
        *(F.lit(percent / 100) for percent in _PERCENTILES.values())
    )
    quantiles = F.kll_sketch_get_quantile_bigint("sketch", probabilities).cast(
        "array<int>"
    )
    return (
        trips.dropna(subset=["start_date", "duration"])
        .select(
            truncate_to_month(F.col("start_date")).alias("month"),
            "duration",
            merge_group,
        )
        .groupBy("month", "merge")
        .agg(F.kll_sketch_agg_bigint("duration", sketch_size).alias("sketch"))
        .groupBy("month")
        .agg(merged_sketch)
        .rollup("month")
        .agg(merged_sketch)
        .select(
            F.coalesce(format_month(F.col("month")), F.lit("all")).alias("period"),
            F.kll_sketch_get_n_bigint("sketch").alias("trip_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_PERCENTILES)),
        )
    )


def unusual_trips(trips: DataFrame, factor: int = 5) -> DataFrame:
    """Return trips over ``factor`` times their route's median duration (lost or undocked bikes)."""
    rides = trips.select("trip_id", *ROUTE, "duration").dropna(subset=ROUTE)
    rides = rides.filter(F.col("duration") > 0)
    route_stats = exact_percentiles(
        rides, ROUTE, "duration", median_duration=50, longest=100
    )
    threshold = F.col("median_duration").cast("bigint") * factor
    outlier_routes = route_stats.filter(F.col("longest") > threshold).select(
        *ROUTE, "median_duration"
    )
    return lookup_join(rides, materialize(outlier_routes), ROUTE).filter(
        F.col("duration") > threshold
    )
