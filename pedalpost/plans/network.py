"""Graph analyses of the routes between terminals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpost.functions.aggregates import integer_mean
from pedalpost.operators.graph.components import connected_components
from pedalpost.operators.graph.edges import get_nodes
from pedalpost.operators.graph.pagerank import pagerank
from pedalpost.operators.graph.paths import shortest_paths
from pedalpost.operators.joins import with_group_size
from pedalpost.operators.ordered import with_row_numbers
from pedalpost.operators.ranking import top_n_per_group
from pedalpost.plans.stations import with_start_landmark
from pedalpost.workspace import materialize

ROUTE = ["start_terminal", "end_terminal"]


def routes(trips: DataFrame) -> DataFrame:
    """Return the trip count and mean duration for each observed (start, end) terminal pair."""
    return (
        trips.dropna(subset=ROUTE)
        .groupBy(ROUTE)
        .agg(
            F.count("*").alias("trip_count"),
            integer_mean("duration").alias("avg_duration"),
        )
    )


def station_flows(trips: DataFrame) -> DataFrame:
    """Build the origin-destination table, ranking each terminal's destinations by trip count."""
    order_by = [F.desc("trip_count"), "end_terminal"]
    ranked = with_row_numbers(
        routes(trips), ["start_terminal"], order_by, "destination_rank"
    )
    return ranked.withColumn("destination_rank", F.col("destination_rank").cast("int"))


def station_components(trips: DataFrame) -> DataFrame:
    """Find the route graph's connected components, each labeled by its smallest terminal ID."""
    edges = materialize(trips.select(ROUTE).distinct().toDF("src", "dst"))
    terminals = (
        get_nodes(edges)
        .join(connected_components(edges), "node", "left")
        .select(
            F.col("node").alias("terminal"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    return with_group_size(terminals, "component", "component_size")


def station_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each terminal's PageRank, weighting routes by trip count."""
    edges = routes(trips).select(*ROUTE, "trip_count").toDF("src", "dst", "weight")
    return pagerank(edges, damping).toDF("terminal", "score")


def quickest_times_from_hubs(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the shortest travel time from any hub to each terminal over observed routes.

    A hub is the terminal with the most departures in its town.
    """
    route_stats = materialize(routes(trips.filter(F.col("duration") > 0)))
    departures = route_stats.groupBy("start_terminal").agg(
        F.sum("trip_count").alias("departures")
    )
    candidates = with_start_landmark(departures, stations).dropna(subset="landmark")
    hubs = top_n_per_group(
        candidates, ["landmark"], [F.desc("departures"), "start_terminal"], 1
    )
    return shortest_paths(
        route_stats.select(*ROUTE, "avg_duration").toDF("src", "dst", "cost"),
        hubs.select(F.col("start_terminal").alias("node")),
    ).toDF("terminal", "hub", "seconds")
