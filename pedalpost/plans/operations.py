"""Operational reports on station capacity, rebalancing, missing bikes and bad coordinates."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalpost.functions.clock import truncate_to_day
from pedalpost.functions.geometry import distance
from pedalpost.operators.ordered import with_lookbacks, preceding_sum
from pedalpost.operators.ranges import spread
from pedalpost.operators.transport import cheapest_moves
from pedalpost.plans.stations import (
    station_points,
    terminal_landmarks,
    explode_trip_ends,
    with_trip_distance,
)
from pedalpost.workspace import materialize

# About 100 km/h along a meridian.
IMPOSSIBLE_DEGREES_PER_SECOND = 0.00025


def station_stock_needs(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the bikes and docks each terminal needed per day, assuming no rebalancing.

    ``bikes_needed`` is the minimum inventory at midnight that covers every departure, and
    ``docks_needed`` is the resulting peak inventory. ``docks_short`` is how far that peak exceeds
    the terminal's largest dock count in ``stations``, or null if no dock count is available.
    """
    delta = F.when(F.col("is_start"), -1).otherwise(1)
    net_flows = (
        explode_trip_ends(trips)
        .dropna(subset="time")
        .groupBy("terminal", "time")
        .agg(F.sum(delta).alias("net"))
        .withColumn("day", truncate_to_day(F.col("time")))
    )
    running = with_lookbacks(
        net_flows, ["terminal", "day"], ["time"], before=preceding_sum(F.col("net"))
    )
    balance = F.col("before") + F.col("net")
    min_balance = F.least(F.min(balance), F.lit(0))
    max_balance = F.greatest(F.max(balance), F.lit(0))
    requirements = running.groupBy("terminal", "day").agg(
        (-min_balance).alias("bikes_needed"),
        (max_balance - min_balance).alias("docks_needed"),
    )
    docks = stations.groupBy("station_id").max("dock_count").toDF("terminal", "docks")
    shortfall = F.col("docks_needed") - F.col("docks")
    return requirements.join(docks, "terminal", "left").select(
        *requirements.columns,
        F.when(shortfall < 0, 0).otherwise(shortfall).alias("docks_short")
    )


def rebalancing_plan(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Plan nightly moves of ``bikes`` from terminals with a daily surplus to those with a deficit.

    Moves stay within a town. Each town moves the smaller of its total surplus and total deficit,
    minimizing total distance. Trips are pre-aggregated to net flows, so each town's daily plan is
    computed from one row per terminal.
    """

    @F.arrow_udf("array<struct<giver: int, taker: int, bikes: bigint>>")
    def plan_moves(groups: pa.Array) -> pa.Array:
        x, y, net_flows = (
            groups.flatten().field(name).to_numpy() for name in ("x", "y", "net")
        )
        offsets = np.cumsum(groups.value_lengths())[:-1]
        moves = map(
            cheapest_moves, np.split(x + 1j * y, offsets), np.split(net_flows, offsets)
        )
        move_type = pa.struct(
            {"giver": pa.int32(), "taker": pa.int32(), "bikes": pa.int64()}
        )
        return pa.array(moves, pa.list_(move_type))

    landmarks = terminal_landmarks(stations).toDF("terminal", "landmark")
    locations = landmarks.join(
        station_points(stations).toDF("terminal", "x", "y"), "terminal"
    )
    source, destination = (
        F.get("terminals", index_col) for index_col in ("giver", "taker")
    )
    return (
        explode_trip_ends(trips)
        .dropna(subset="time")
        .groupBy("terminal", truncate_to_day(F.col("time")).alias("day"))
        .agg(F.sum(F.when(F.col("is_start"), -1).otherwise(1)).alias("net"))
        .filter("net != 0")
        .join(locations, "terminal")
        .transform(spread, "day", "landmark")
        .groupBy("day", "landmark")
        .agg(
            F.sort_array(F.collect_list(F.struct("terminal", "x", "y", "net"))).alias(
                "terminals"
            )
        )
        .select("*", F.inline(plan_moves("terminals")))
        .select(
            "day",
            "landmark",
            source["terminal"].alias("from_terminal"),
            destination["terminal"].alias("to_terminal"),
            "bikes",
            distance(source, destination).alias("distance"),
        )
    )


def missing_bikes(
    trips: DataFrame, min_days: int = 14, as_of: date | None = None
) -> DataFrame:
    """Find bikes that, on ``as_of``, have been idle for at least ``min_days``.

    The idle period must also exceed the bike's longest previous gap. ``as_of`` defaults to the last
    day with more than 10% of the peak daily active bike count, which is robust to a few misdated
    trips. Trips after ``as_of`` are ignored.
    """
    day = F.col("day")
    bike_days = trips.select(
        "bike_id", truncate_to_day(F.col("start_date")).alias("day")
    )
    active_days = materialize(bike_days.dropna().distinct())
    if as_of is None:
        # An unpartitioned window is safe here: the input has only one row per day.
        peak_count = F.max("count").over(Window.partitionBy()).alias("busiest")
        daily_counts = active_days.groupBy(day).count().select("*", peak_count)
        as_of = daily_counts.filter("10 * count > busiest").agg(F.max(day)).first()[0]
    as_of_date = F.lit(as_of).cast("date")
    idle_days = F.col("silent_days")
    gap_days = F.datediff(
        day, F.lag(day).over(Window.partitionBy("bike_id").orderBy(day))
    )
    return (
        active_days.filter(day <= as_of_date)
        .withColumn("pause", gap_days)
        .groupBy("bike_id")
        .agg(
            F.max(day).alias("last_day"),
            F.zeroifnull(F.max("pause")).alias("longest_pause"),
        )
        .withColumn("silent_days", F.datediff(as_of_date, "last_day"))
        .filter((idle_days >= min_days) & (idle_days > F.col("longest_pause")))
    )


def misplaced_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Find stations with bad coordinates, where most measured trips imply an impossible speed."""
    is_one_way = F.col("start_terminal") != F.col("end_terminal")
    one_way_trips = trips.filter(is_one_way & (F.col("duration") > 0))
    too_fast = F.col("distance") > F.col("duration") * IMPOSSIBLE_DEGREES_PER_SECOND
    flagged_trips = with_trip_distance(one_way_trips, stations).withColumn(
        "too_fast", too_fast
    )
    return (
        explode_trip_ends(flagged_trips, "too_fast")
        .groupBy(F.col("terminal").alias("station_id"))
        .agg(
            F.count("too_fast").alias("measured_trips"),
            F.count_if("too_fast").alias("impossible_trips"),
        )
        .filter(F.col("impossible_trips") * 2 > F.col("measured_trips"))
    )
