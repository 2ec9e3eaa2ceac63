"""Approximate active bike counts for any period, from stored daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpost.functions.clock import truncate_to_day, format_month

# A sketch has 2**14 registers: at most 16 kB, with a standard error of 0.8%.
_REGISTER_BITS = 14


def add_daily_sketches(trips: DataFrame, path: str) -> None:
    """Append one sketch per day of ``trips``. Duplicate trips do not inflate the bike counts."""
    (
        trips.dropna(subset=["bike_id", "start_date"])
        .groupBy(truncate_to_day(F.col("start_date")).alias("day"))
        .agg(F.hll_sketch_agg("bike_id", _REGISTER_BITS).alias("sketch"))
        .write.parquet(path, mode="append")
    )


def estimate_active_bikes(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct bikes per day, per month and overall (``all``) using only the sketches."""
    period = F.coalesce(F.col("day").cast("string"), "month", F.lit("all"))
    return (
        spark.read.schema("day date, sketch binary")
        .parquet(path)
        .withColumn("month", format_month(F.col("day")))
        .rollup("month", "day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("bikes"))
        .select(period.alias("period"), "bikes")
    )
