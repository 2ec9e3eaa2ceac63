"""Strict string parsing that returns null for values not in the expected format.

Spark's casts are more permissive: they accept fractions as integers outside ANSI mode, ``NaN``,
hexadecimal doubles and partial timestamps. Each cast is therefore guarded by a format check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalpost.functions.columns import evaluate_once
from pedalpost.functions.geometry import is_finite

_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r" *[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *",
    # yyyy-MM-dd H:m
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{1,2}",
}


def parse_as(text: Column, data_type: str) -> Column:
    """Convert text to ``string``, ``int``, ``bigint``, ``double`` or ``timestamp_ntz``."""
    if data_type == "string":
        return text
    value = text.try_cast(data_type)
    is_valid = text.rlike(rf"^(?:{_TYPE_PATTERNS[data_type]})\z")
    return F.when(
        is_valid & is_finite(value) if data_type == "double" else is_valid, value
    )


def require_valid(
    value: Column, is_valid: Column, reason: Column, line: Column
) -> Column:
    """Return ``value`` if ``is_valid``; otherwise fail the job, reporting ``reason`` and ``line``.

    The check runs regardless of which fields of ``value`` the query selects or filters on.
    """
    message = F.format_string(
        "malformed line in %s (%s): %s", F.input_file_name(), reason, line
    )
    return evaluate_once(F.when(is_valid, value).otherwise(F.raise_error(message)))
