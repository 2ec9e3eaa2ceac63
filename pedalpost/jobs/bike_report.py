"""Bike-share text report covering five analyses of trip and station files."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpost.functions.clock import format_minute
from pedalpost.plans import fleet, geography, riders
from pedalpost.session import run_concurrently
from pedalpost.sinks.text import write_report
from pedalpost.sources.blocks import read_first_line
from pedalpost.sources.delimited import read_stations, read_trips
from pedalpost.workspace import materialize

# Line format for each report section, in output order.
LINE_FORMATS = {
    "trips_first_line": "%s",
    "stations_first_line": "%s",
    "top_bike": "bikeId = %d, duration = %d",
    "farthest_stations": "Max distance %.6f between %d and %d stations",
    "top_bike_route": "%s %s ---> %s %s",
    "bike_count": "CountOfBikes = %d",
    "heavy_users": 'user "%s" spent %d seconds',
}


def write_bike_report(
    spark: SparkSession,
    trips_path: str,
    stations_path: str,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Write the report to a new directory and return it as ``section, leg, line``.

    The report starts with the first line of each input, so unexpected headers are easy to spot.
    """

    def build_trip_sections() -> dict[str, DataFrame]:
        # Four analyses read the trips, so parse them once and materialize them in columnar form.
        trips = read_trips(spark, trips_path, strict)
        trips = materialize(
            trips.drop("start_terminal", "end_terminal", "subscription_type")
        )
        formatted_times = {
            column: format_minute(F.col(column))
            for column in ("start_date", "end_date")
        }
        return {
            "top_bike": fleet.top_bike(trips),
            "top_bike_route": fleet.top_bike_route(trips)
            .drop("bike_id")
            .withColumns(formatted_times),
            "bike_count": fleet.bike_count(trips),
            "heavy_users": riders.heavy_users(trips),
        }

    def build_station_sections() -> dict[str, DataFrame]:
        farthest = geography.farthest_stations(
            read_stations(spark, stations_path, strict)
        )
        return {
            "farthest_stations": farthest.select("distance", "station_a", "station_b")
        }

    def build_header_sections() -> dict[str, DataFrame]:
        return {
            "trips_first_line": read_first_line(spark, trips_path).select("line"),
            "stations_first_line": read_first_line(spark, stations_path).select("line"),
        }

    sections = ChainMap(
        *run_concurrently(
            spark, build_trip_sections, build_station_sections, build_header_sections
        )
    )
    return write_report(sections, LINE_FORMATS, output_path)
