"""Station report: counts of trips matching known stations, and mean trip duration per station."""

from pyspark.sql import DataFrame, SparkSession

from pedalpost.plans.durations import avg_duration_by_station
from pedalpost.plans.stations import station_trip_counts
from pedalpost.sinks.text import write_report
from pedalpost.sources.delimited import read_stations, read_trips
from pedalpost.workspace import materialize

# Line format for each report section, in output order.
LINE_FORMATS = {
    "start_trips": "startTrips.count() = %d ",
    "end_trips": "endTrips.count() = %d ",
    "avg_duration": "(%s,%d)",
}


def write_station_report(
    spark: SparkSession,
    trips_path: str,
    stations_path: str,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Write the report to a new directory and return it as ``section, leg, line``."""
    trips = read_trips(spark, trips_path, strict)
    trips = materialize(
        trips.drop("trip_id", "bike_id", "subscription_type", "zip_code")
    )
    counts = materialize(
        station_trip_counts(trips, read_stations(spark, stations_path, strict))
    )
    sections = {
        "start_trips": counts.select("start_trips"),
        "end_trips": counts.select("end_trips"),
        "avg_duration": avg_duration_by_station(trips),
    }
    return write_report(sections, LINE_FORMATS, output_path)
