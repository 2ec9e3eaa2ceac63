"""Expressions for post creation dates and tag lists, both stored as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def post_year(creation_date: Column) -> Column:
    """Parse the first four characters as a year; return null unless they are ASCII digits."""
    return F.when(
        creation_date.rlike("^[0-9]{4}"), F.substring(creation_date, 1, 4).cast("int")
    )


def post_month(creation_date: Column) -> Column:
    """Return the ``yyyy-MM`` prefix, or null if it is not a valid month."""
    is_month = creation_date.rlike("^[0-9]{4}-(0[1-9]|1[0-2])")
    return F.when(is_month, F.substring(creation_date, 1, 7))


def post_time(creation_date: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.SSS`` as ``timestamp_ntz``; return null for invalid input."""
    pattern = r"^(?!0000)[0-9]{4}(-[0-9]{2}){2}T[0-9]{2}(:[0-9]{2}){2}\.[0-9]{3}\z"
    return F.when(creation_date.rlike(pattern), creation_date.try_cast("timestamp_ntz"))


def parse_tags(tags: Column) -> Column:
    """Split ``<a><b>`` into an array of tags, ignoring empty and unclosed brackets."""
    return F.regexp_extract_all(tags, F.lit("<([^<>]+)>"), 1)


def format_tags(tags: Column) -> Column:
    """Format a non-empty array of tags as ``<a><b>``."""
    return F.concat(F.lit("<"), F.array_join(tags, "><"), F.lit(">"))
