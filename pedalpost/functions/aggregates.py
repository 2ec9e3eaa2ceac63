"""Sum, integer division and integer mean expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(col: Column | str) -> Column:
    """Sum the non-null values, returning 0 rather than null if there are none."""
    return F.coalesce(F.sum(col), F.lit(0))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide in 64-bit arithmetic, truncating toward zero; return null if the divisor is 0."""
    return F.when(divisor != 0, F.call_function("div", dividend, divisor))


def integer_mean(col: Column | str) -> Column:
    """Average the non-null values, truncating toward zero."""
    return integer_divide(F.sum(col), F.count(col))
