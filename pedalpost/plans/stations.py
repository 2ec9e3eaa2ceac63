"""Station lookups and joins between trips and stations.

The stations table may contain duplicate IDs, so joining to it directly can fan out trips.
``station_points`` and ``terminal_landmarks`` deduplicate to one value per ID.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalpost.functions.aggregates import total
from pedalpost.functions.clock import truncate_to_day
from pedalpost.functions.geometry import distance, is_finite
from pedalpost.functions.text import normalized_name_key
from pedalpost.operators.joins import lookup_join
from pedalpost.operators.ranking import top_n_per_group

TripEnd = Literal["start", "end"]
TRIP_ENDS: tuple[TripEnd, TripEnd] = ("start", "end")
UNKNOWN = "unknown"


def stations_with_coordinates(stations: DataFrame) -> DataFrame:
    """Return station rows with finite coordinates, as ``id, x, y, landmark``."""
    valid = stations.filter(is_finite(F.col("lat")) & is_finite(F.col("lon")))
    return valid.select("station_id", "lat", "lon", "landmark").toDF(
        "id", "x", "y", "landmark"
    )


def station_points(stations: DataFrame) -> DataFrame:
    """Return one ``id, x, y`` row per station, keeping its smallest ``(x, y)`` pair."""
    min_point = F.min(F.struct("x", "y")).alias("point")
    return (
        stations_with_coordinates(stations)
        .groupBy("id")
        .agg(min_point)
        .select("id", "point.*")
    )


def terminal_landmarks(stations: DataFrame) -> DataFrame:
    """Return each station's first non-null landmark (town) in code point order, if it has one."""
    with_landmark = stations.dropna(subset="landmark")
    return with_landmark.groupBy("station_id").agg(F.min("landmark").alias("landmark"))


def with_start_landmark(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the ``landmark`` of each row's ``start_terminal``; null if it has none."""
    landmarks = terminal_landmarks(stations).toDF("start_terminal", "landmark")
    return lookup_join(df, landmarks, ["start_terminal"], "left")


def with_trip_distance(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the ``distance`` between each trip's terminals; null if either lacks coordinates."""
    points = station_points(stations).select("id", F.struct("x", "y"))
    joined = trips
    for end in TRIP_ENDS:
        join_key = f"{end}_terminal"
        joined = lookup_join(
            joined, points.toDF(join_key, f"{end}_point"), [join_key], "left"
        )
    trip_distance = distance(F.col("start_point"), F.col("end_point"))
    return joined.select(*trips.columns, trip_distance.alias("distance"))


def join_station(trips: DataFrame, stations: DataFrame, end: TripEnd) -> DataFrame:
    """Join trips to stations on one endpoint, adding ``{end}_name`` and ``{end}_landmark``."""
    lookup = stations.select("station_id", "name", "landmark")
    lookup = lookup.toDF(f"{end}_terminal", f"{end}_name", f"{end}_landmark")
    return trips.join(lookup, f"{end}_terminal").select(
        *trips.columns, *lookup.columns[1:]
    )


def trips_with_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return trips with the name and landmark of both stations, dropping unmatched trips."""
    joined = join_station(join_station(trips, stations, "start"), stations, "end")
    station_cols = [
        f"{end}_{field}"
        for end in TRIP_ENDS
        for field in ("terminal", "name", "landmark")
    ]
    return joined.select("trip_id", "duration", *station_cols)


def explode_trip_ends(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one ``terminal, name, time, is_start`` row per endpoint with a non-null terminal."""

    def get_endpoint_col(field: str) -> Column:
        return F.when(F.col("is_start"), F.col(f"start_{field}")).otherwise(
            F.col(f"end_{field}")
        )

    return (
        trips.withColumn("is_start", F.explode(F.lit([True, False])))
        .select(
            get_endpoint_col("terminal").alias("terminal"),
            get_endpoint_col("station").alias("name"),
            get_endpoint_col("date").alias("time"),
            "is_start",
            *extra_cols,
        )
        .dropna(subset="terminal")
    )


def station_trip_counts(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the rows produced by joining trips to stations on the start and on the end terminal.

    Per-terminal counts from both sides are multiplied to avoid materializing the joined rows.
    """
    is_start = F.col("is_start")
    station_row_count = F.col("entries")
    trip_counts = (
        explode_trip_ends(trips)
        .groupBy(F.col("terminal").alias("station_id"))
        .agg(F.count_if(is_start).alias("starts"), F.count_if(~is_start).alias("ends"))
    )
    station_counts = stations.groupBy("station_id").agg(F.count("*").alias("entries"))
    return trip_counts.join(station_counts, "station_id").agg(
        total(F.col("starts") * station_row_count).alias("start_trips"),
        total(F.col("ends") * station_row_count).alias("end_trips"),
    )


def reconcile_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Label terminals ``active``, ``idle`` or ``unregistered``, with name statistics from trips."""
    name = F.col("name")
    most_frequent = F.min(F.when(name.isNotNull(), F.struct(-F.col("count"), name)))
    name_stats = (
        explode_trip_ends(trips)
        .groupBy(F.col("terminal").alias("station_id"), name)
        .count()
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("mentions"),
            F.count(name).alias("spellings"),
            most_frequent["name"].alias("usual_name"),
        )
    )
    registered = stations.select(
        "station_id", F.lit(True).alias("registered")
    ).distinct()
    status = (
        F.when(F.col("mentions").isNull(), "idle")
        .when(F.col("registered").isNull(), "unregistered")
        .otherwise("active")
    )
    return (
        name_stats.join(registered, "station_id", "full")
        .select(
            "station_id", status.alias("status"), "mentions", "spellings", "usual_name"
        )
        .fillna(0, ["mentions", "spellings"])
    )


def station_name_history(trips: DataFrame) -> DataFrame:
    """Derive each terminal's name history (SCD type 2), which the stations table does not track.

    Spellings that differ only in case, whitespace or Unicode form are treated as one name, and each
    period reports its most frequent spelling. Each day is assigned its most frequent name, but is
    dropped as an outlier if the previous and next observed days agree on a different one.
    ``valid_until`` is the first day of the next period, or null for the current name.
    """
    name, key = F.col("name"), F.col("key")
    daily_names = (
        explode_trip_ends(trips)
        .dropna()
        .groupBy("terminal", truncate_to_day(F.col("time")).alias("day"), name)
        .count()
        # Skew is not a concern: each terminal has only a few rows per day after aggregation.
        .repartition("terminal")
        .groupBy("terminal", "day", normalized_name_key(name).alias("key"))
        .agg(
            F.struct(-F.sum("count"), F.min(name)).alias("standing"),
            F.collect_list(F.struct(name, "count")).alias("spellings"),
        )
    )
    window = Window.partitionBy("terminal").orderBy("day")
    prev_key = F.col("before")
    next_key = F.col("after")
    valid_until = F.lead("valid_from").over(
        Window.partitionBy("terminal").orderBy("valid_from")
    )
    return (
        top_n_per_group(daily_names, ["terminal", "day"], ["standing"], 1)
        .withColumns(
            {"before": F.lag(key).over(window), "after": F.lead(key).over(window)}
        )
        .filter(~F.coalesce((prev_key == next_key) & (key != prev_key), F.lit(False)))
        .withColumn("before", F.lag(key).over(window))
        .withColumn("renamed_on", F.when(~key.eqNullSafe(prev_key), F.col("day")))
        .withColumn("valid_from", F.max("renamed_on").over(window))
        .select("terminal", "valid_from", F.inline("spellings"))
        .groupBy("terminal", "valid_from", name)
        .agg(F.sum("count").alias("uses"))
        .groupBy("terminal", "valid_from")
        .agg(F.min(F.struct(-F.col("uses"), name))["name"].alias("name"))
        .select("terminal", name, "valid_from", valid_until.alias("valid_until"))
    )
