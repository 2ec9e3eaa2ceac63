"""Date and time arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``timestampdiff`` convert these values through the session time
zone, which shifts timestamps in a daylight-saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_day(timestamp: Column) -> Column:
    """Return the date of a timestamp."""
    return timestamp.cast("date")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def start_of_day(day: Column) -> Column:
    """Return the midnight timestamp at the start of ``day``."""
    return day.cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(truncate_to_day(timestamp)) + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def iso_weekday(timestamp: Column) -> Column:
    """Return the ISO weekday, from 1 for Monday to 7 for Sunday."""
    return F.weekday(truncate_to_day(timestamp)) + 1


def format_month(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring_index(truncate_to_day(timestamp).cast("string"), "-", 2)


def format_minute(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm``."""
    return F.translate(F.substring_index(timestamp.cast("string"), ":", 2), " ", "T")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(20, 6)")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the timestamp's bucket index, counting buckets of width ``seconds`` from the epoch."""
    return F.floor(
        seconds_between(start_of_day(F.lit("1970-01-01")), timestamp) / seconds
    ).cast("bigint")
