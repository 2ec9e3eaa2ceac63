"""Per-bike usage, routes and relocations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalpost.functions.aggregates import total
from pedalpost.functions.clock import truncate_to_month
from pedalpost.operators.ordered import (
    with_lookbacks,
    number_rows_with_duplicates,
    with_row_numbers,
    previous_value,
    split_by_group_size,
    preceding_sum,
)
from pedalpost.operators.ranking import top_n_per_group
from pedalpost.plans.stations import with_trip_distance

_ROUTE_COLUMNS = ["bike_id", "start_station", "start_date", "end_station", "end_date"]
_ROUTE_ORDER = ["start_date", "trip_id", "end_date", "start_station", "end_station"]
_LEG_ORDER = ["start_date", "trip_id", "start_terminal", "end_terminal"]
_LEGS_PER_CHUNK = 10_000


def _total_duration_order() -> list[Column]:
    return [F.desc("total_duration"), F.asc("bike_id")]


def top_bike(trips: DataFrame) -> DataFrame:
    """Return the bike with the largest total duration, breaking ties by smallest id."""
    valid_trips = trips.dropna(subset=["bike_id", "duration"])
    totals = valid_trips.groupBy("bike_id").agg(
        F.sum("duration").alias("total_duration")
    )
    return totals.orderBy(_total_duration_order()).limit(1)


def bike_count(trips: DataFrame) -> DataFrame:
    """Return the exact number of distinct bikes with at least one trip."""
    return trips.agg(F.count_distinct("bike_id").alias("bike_count"))


def bike_totals(trips: DataFrame) -> DataFrame:
    """Return each bike's trip count, total duration and fleet-wide rank by total duration."""
    totals = (
        trips.dropna(subset="bike_id")
        .groupBy("bike_id")
        .agg(
            F.count("*").alias("trip_count"), total("duration").alias("total_duration")
        )
    )
    return with_row_numbers(totals, [], _total_duration_order(), "usage_rank")


def top_bikes_by_month(trips: DataFrame, count: int = 10) -> DataFrame:
    """Return each month's top bikes by total duration, assigning trips to their start month."""
    totals = (
        trips.dropna(subset=["bike_id", "start_date", "duration"])
        .groupBy(truncate_to_month(F.col("start_date")).alias("month"), "bike_id")
        .agg(F.sum("duration").alias("total_duration"))
    )
    top_bikes = top_n_per_group(totals, ["month"], _total_duration_order(), count)
    return top_bikes.select("month", "place", "bike_id", "total_duration")


def bike_distance_totals(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Sum each bike's straight-line distance in degrees; count trips with and without a distance."""
    has_distance = F.col("distance").isNotNull()
    return (
        with_trip_distance(trips.dropna(subset="bike_id"), stations)
        .groupBy("bike_id")
        .agg(
            F.count_if(has_distance).alias("measured_trips"),
            F.count_if(~has_distance).alias("unmeasured_trips"),
            total("distance").alias("total_distance"),
        )
    )


def bike_routes(trips: DataFrame) -> DataFrame:
    """Return each bike's trips, including duplicates, numbered chronologically from 1 as ``leg``."""
    rides = trips.dropna(subset="bike_id").select("trip_id", *_ROUTE_COLUMNS)
    order = [F.asc_nulls_last(column) for column in _ROUTE_ORDER]
    return number_rows_with_duplicates(rides, ["bike_id"], order, "leg").select(
        "leg", *_ROUTE_COLUMNS
    )


def route_of_bike(trips: DataFrame, bike_id: int) -> DataFrame:
    """Return the route of the given bike."""
    return bike_routes(trips.filter(F.col("bike_id") == bike_id))


def top_bike_route(trips: DataFrame) -> DataFrame:
    """Return the route of the bike with the largest total duration."""
    top_bike_id = F.broadcast(top_bike(trips).select("bike_id"))
    return bike_routes(trips.join(top_bike_id, "bike_id", "left_semi"))


def _build_legs(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate each bike's trips; add a 0-based ``leg`` and previous end terminal ``left_at``.

    The first DataFrame holds the regular bikes and is partitioned by bike. The second holds the
    skewed bikes, which have so many trips that they must be split across tasks.
    """
    rides = trips.dropna(subset=["bike_id", "start_date"]).select(
        "bike_id", *_LEG_ORDER
    )
    regular, skewed = split_by_group_size(rides, "bike_id")
    order = [F.asc_nulls_last(column) for column in _LEG_ORDER]
    lookbacks = {
        "leg": preceding_sum(F.lit(1)),
        "left_at": previous_value(F.col("end_terminal")),
    }
    # Only duplicates tie in this order, so deduplication can reuse the lookback's shuffle and sort.
    # A skewed bike may have too many duplicates for one task; ``distinct`` reduces them map-side.
    bike_window = Window.partitionBy("bike_id").orderBy(*order)
    is_first = F.row_number().over(bike_window) == F.rank().over(bike_window)
    deduplicated = (
        regular.withColumn("is_first", is_first).filter("is_first").drop("is_first")
    )
    return (
        with_lookbacks(
            deduplicated, ["bike_id"], order, small_groups=True, **lookbacks
        ),
        with_lookbacks(skewed.distinct(), ["bike_id"], order, **lookbacks),
    )


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Count relocations, where a bike ends a trip at one terminal and starts its next at another."""
    previous_end = F.col("left_at")
    start = F.col("start_terminal")
    regular, skewed = _build_legs(trips)
    return (
        regular.unionByName(skewed)
        .filter(previous_end != start)
        .groupBy(previous_end.alias("from_terminal"), start.alias("to_terminal"))
        .agg(F.count("*").alias("moves"), F.count_distinct("bike_id").alias("bikes"))
    )


def bike_itineraries(trips: DataFrame) -> DataFrame:
    """Return one row per bike listing the terminals it visited, without consecutive duplicates.

    A skewed bike's list is assembled from chunks sorted by separate tasks. Only the final row, at
    eight bytes per stop, has to fit in a single task; ``bike_routes`` has no such limit.
    """
    regular, skewed = _build_legs(
        trips.dropna(subset=["start_terminal", "end_terminal"])
    )
    # Aggregate before the union so that regular bikes need no extra shuffle.
    return _collect_stops(regular).unionByName(_collect_stops(skewed))


def _collect_stops(legs: DataFrame) -> DataFrame:
    start = F.col("start_terminal")
    end = F.col("end_terminal")
    new_stops = F.array_compact(
        F.array(F.nullif(start, F.col("left_at")), F.nullif(end, start))
    )
    stops = F.flatten(F.sort_array(F.collect_list(F.struct("leg", "stops")))["stops"])
    return (
        legs.withColumn("stops", new_stops)
        .groupBy("bike_id", F.floor(F.col("leg") / _LEGS_PER_CHUNK))
        .agg(F.max("leg").alias("leg"), stops.alias("stops"))
        .groupBy("bike_id")
        .agg((F.max("leg") + 1).alias("legs"), stops.alias("stops"))
    )
