"""Operators on wall-clock time intervals (spans) defined by ``start`` and ``end`` columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalpost.functions.clock import seconds_between, time_bucket
from pedalpost.operators.ordered import with_lookbacks, previous_value, preceding_sum
from pedalpost.operators.ranges import expand_range


def _boundary_events() -> Column:
    """Explode each span into two ``time, change`` rows: +1 at its start and -1 at its end."""
    return F.inline(
        F.array(
            F.struct(F.col("start").alias("time"), F.lit(1).alias("change")),
            F.struct(F.col("end").alias("time"), F.lit(-1).alias("change")),
        )
    )


def compute_coverage_depth(spans: DataFrame) -> DataFrame:
    """Split half-open spans into ``start, end`` segments, each covered by ``depth`` spans."""
    changes = (
        spans.select(_boundary_events())
        .groupBy("time")
        .agg(F.sum("change").alias("change"))
    )
    segments = with_lookbacks(
        changes,
        [],
        ["time"],
        start=previous_value(F.col("time")),
        depth=preceding_sum(F.col("change")),
    )
    return segments.filter(F.col("depth") > 0).select(
        "start", F.col("time").alias("end"), "depth"
    )


def find_overlaps(spans: DataFrame, key: str) -> DataFrame:
    """Return ``key, earlier, later`` for each overlapping pair of distinct, non-empty spans.

    Start events are numbered in time order per key, so a span's later overlaps are exactly those
    numbered between its own start and end. An equi-join on these numbers keeps the cost
    proportional to the output size, regardless of how many spans share a key.
    """
    span = F.struct(*(column for column in spans.columns if column != key)).alias(
        "span"
    )
    is_start = F.col("change") > 0
    events = with_lookbacks(
        spans.distinct().select(key, span, _boundary_events()),
        [key],
        ["time", "change", "span"],
        number=preceding_sum(is_start.cast("int")),
        depth=preceding_sum(F.col("change")),
    )
    overlap_ranges = events.groupBy(key, F.col("span").alias("earlier")).agg(
        (F.min("number") + 1).alias("first"), (F.max("number") - 1).alias("last")
    )
    overlap_starts = events.filter(is_start & (F.col("depth") > 0))
    return (
        expand_range(overlap_ranges, F.col("first"), F.col("last"), "number")
        .join(
            overlap_starts.select(key, "number", F.col("span").alias("later")),
            [key, "number"],
        )
        .select(key, "earlier", "later")
    )


def sessionize_spans(
    spans: DataFrame, key: str, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Aggregate spans into time buckets and label each bucket with its ``session_start``.

    A gap of at least ``gap_seconds`` ends a session. Spans that start in the same bucket of that
    width always share a session, so they are pre-aggregated with ``aggregates``. This leaves at
    most one row per key and bucket, regardless of how many spans the key has.
    """
    start = F.col("start")
    window = Window.partitionBy(key).orderBy(start)
    max_prior_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_same_session = seconds_between(max_prior_end, start) < gap_seconds
    return (
        spans.groupBy(key, time_bucket(start, gap_seconds).alias("slot"))
        .agg(F.min(start).alias("start"), F.max("end").alias("end"), *aggregates)
        .withColumn("opening", F.when(is_same_session, None).otherwise(start))
        .withColumn("session_start", F.max("opening").over(window))
        .drop("slot", "opening")
    )
