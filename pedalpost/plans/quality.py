"""Data quality checks for stored trips and raw input files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpost.functions.aggregates import total
from pedalpost.functions.clock import seconds_between
from pedalpost.functions.posts import post_year, parse_tags
from pedalpost.operators.intervals import find_overlaps
from pedalpost.operators.joins import lookup_join
from pedalpost.plans.stations import TRIP_ENDS
from pedalpost.sources.posts import is_candidate_row, with_parsed_post


def audit_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count failures for each of seven validation rules. Comparisons with null are not failures."""
    row_count = F.col("copies")
    duration = F.col("duration")
    start = F.col("start_date")
    end = F.col("end_date")
    distinct_trips = trips.groupBy(trips.columns).agg(F.count("*").alias("copies"))
    station_ids = stations.select("station_id", F.lit(True)).distinct()
    has_unknown_terminal = F.lit(False)
    for side in TRIP_ENDS:
        join_key = f"{side}_terminal"
        match_col = f"{side}_listed"
        distinct_trips = lookup_join(
            distinct_trips, station_ids.toDF(join_key, match_col), [join_key], "left"
        )
        has_unknown_terminal |= F.col(join_key).isNotNull() & F.col(match_col).isNull()

    row_rules = {
        "null_field": F.greatest(*(F.isnull(column) for column in trips.columns)),
        "nonpositive_duration": duration <= 0,
        "end_before_start": end < start,
        "duration_mismatch": F.abs(duration - seconds_between(start, end)) >= 60,
        "unknown_terminal": has_unknown_terminal,
    }
    failures_by_id = distinct_trips.groupBy("trip_id").agg(
        F.sum(row_count - 1).alias("repeated_row"),
        (F.count("*") > 1).cast("bigint").alias("conflicting_id"),
        *(
            F.sum(F.when(fails, row_count)).alias(rule)
            for rule, fails in row_rules.items()
        ),
    )
    rules = failures_by_id.drop("trip_id").columns
    totals = failures_by_id.agg(*(total(rule).alias(rule) for rule in rules))
    return totals.unpivot([], rules, "rule", "failures")


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Return pairs of overlapping trips on the same bike, with the overlap in seconds."""
    intervals = (
        trips.select("bike_id", "trip_id", "start_date", "end_date")
        .toDF("bike_id", "trip_id", "start", "end")
        .filter(F.col("bike_id").isNotNull() & (F.col("start") < F.col("end")))
    )
    ids = (F.col("earlier.trip_id"), F.col("later.trip_id"))
    overlap_seconds = seconds_between(
        F.col("later.start"), F.least("earlier.end", "later.end")
    )
    return (
        find_overlaps(intervals, "bike_id")
        .filter(ids[0] != ids[1])
        .groupBy(
            "bike_id", F.least(*ids).alias("trip_a"), F.greatest(*ids).alias("trip_b")
        )
        .agg(F.max(overlap_seconds.cast("bigint")).alias("overlap_seconds"))
    )


def preview_files(lines: DataFrame) -> DataFrame:
    """Return the first line and line count of each file in ``lines``."""
    return lines.groupBy("file_name").agg(
        F.min_by("line", "position").alias("first_line"),
        F.count("*").alias("line_count"),
    )


def audit_post_dump(lines: DataFrame) -> DataFrame:
    """Count each dump file's lines by validation outcome and check it ends with ``</posts>``."""
    line, post = F.col("line"), F.col("post")
    outcomes = {
        "other_lines": ~is_candidate_row(line),
        "ill_formed": post.isNull(),
        "undated": post_year(post["creation_date"]).isNull(),
        "untagged": F.get(parse_tags(post["tags"]), 0).isNull(),
        "usable": F.lit(True),
    }
    first_match = F.coalesce(
        *(F.when(condition, name) for name, condition in outcomes.items())
    )
    return (
        with_parsed_post(lines)
        .withColumns({"outcome": first_match, "closes": F.trim(line) == "</posts>"})
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes),
            F.max_by("closes", "position").alias("closed"),
        )
    )
