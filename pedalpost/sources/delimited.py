"""Readers for trip and station files: comma-separated, with no header and no quoting.

Spark's CSV source does not fit this dialect. It reads an empty field as null, treats extra
fields as an error, and validates only the columns that a query happens to use.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpost.functions.columns import evaluate_once
from pedalpost.functions.parsing import require_valid, parse_as
from pedalpost.sources.lines import read_text
from pedalpost.sources.tables import STATION_COLUMNS, TRIP_COLUMNS


def validate_lines(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse each line into a typed ``record`` and add a rejection ``reason`` if it is invalid.

    The reason is ``short_row`` or the name of the first invalid field. Fields beyond ``columns``
    are ignored.
    """
    fields, record = F.col("fields"), F.col("record")
    parsed_fields = [
        parse_as(F.get(fields, index), data_type).alias(name)
        for index, (name, data_type) in enumerate(columns.items())
    ]
    reason = F.coalesce(
        F.when(F.size(fields) < len(columns), "short_row"),
        *(F.when(record[name].isNull(), name) for name in columns),
    )
    return (
        lines.withColumn("fields", F.split("line", ","))
        .withColumn("record", evaluate_once(F.struct(*parsed_fields)))
        .withColumn("reason", reason)
        .drop("fields")
    )


def select_valid_records(
    validated: DataFrame, *extra_columns: str, strict: bool = False
) -> DataFrame:
    """Return the parsed fields of the valid lines, followed by ``extra_columns``.

    Invalid lines are dropped, or fail the job if ``strict`` is set.
    """
    is_valid = F.col("reason").isNull()
    if strict:
        checked_record = require_valid(
            F.col("record"), is_valid, F.col("reason"), F.col("line")
        )
        validated = validated.withColumn("record", checked_record)
    else:
        validated = validated.filter(is_valid)
    return validated.select("record.*", *extra_columns)


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid lines with their source location and rejection ``reason``."""
    return validated.filter(F.col("reason").isNotNull()).drop("record")


def clear_valid_line_text(validated: DataFrame) -> DataFrame:
    """Set ``line`` to null on valid rows, before valid and rejected rows are stored together."""
    return validated.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))


def read_trips(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read trip files into a typed DataFrame."""
    return select_valid_records(
        validate_lines(read_text(spark, path), TRIP_COLUMNS), strict=strict
    )


def read_stations(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read station files into a typed DataFrame. ``notes`` is null, as the files never set it."""
    stations = select_valid_records(
        validate_lines(read_text(spark, path), STATION_COLUMNS), strict=strict
    )
    return stations.withColumn("notes", F.lit(None).cast("string"))
