"""Helpers for selecting columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its mapping key."""
    return [column.alias(name) for name, column in columns.items()]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Filter pushdown inlines a projected expression into every predicate that references it, but it
    stops at a generator.
    """
    return F.explode(F.array(expr))
