"""Planar geometry. Degrees are treated as Cartesian coordinates, with no wrapping or curvature."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return whether a double is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0. Joins treat them as equal, but windows and array functions do not."""
    return value + 0.0


def length(dx: Column, dy: Column) -> Column:
    """Return the Euclidean length of a vector."""
    return F.sqrt(dx * dx + dy * dy)


def distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two structs with fields ``x`` and ``y``."""
    return length(a["x"] - b["x"], a["y"] - b["y"])
