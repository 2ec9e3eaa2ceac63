"""Shared training utilities for the ride models."""

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpost.workspace import materialize

HELD_OUT_DAYS = 28


def first_held_out_day(
    df: DataFrame, day: Column, num_days: int = HELD_OUT_DAYS
) -> Column:
    """Return the start of the holdout period: the last ``num_days`` calendar days of ``df``."""
    max_date: datetime.date | None = df.agg(F.max(day)).first()[0]
    return F.date_sub(F.lit(max_date).cast("date"), num_days - 1)


def is_customer() -> Column:
    """Return true for a casual customer's trip, false for a subscriber's, and null otherwise."""
    rider_type = F.col("subscription_type")
    return F.when(
        rider_type.rlike(r"(?i)^(customer|subscriber)\z"),
        rider_type.rlike("(?i)^customer"),
    )


class GroupEffect(NamedTuple):
    """An additive per-group effect, fitted by smoothed target encoding of residuals.

    Route and zip code cardinality grows with the data, so effects are stored in a table and joined
    rather than in a coefficient vector that every task has to hold. Set ``few_groups`` to broadcast
    the table when the keys have a small, fixed cardinality, such as hour of week.
    """

    name: str
    keys: Sequence[str]
    prior_rows: float
    few_groups: bool = False

    def fit(self, df: DataFrame, residual: Column) -> DataFrame:
        """Return each group's mean ``residual``, shrunk toward 0 by pseudo-count ``prior_rows``."""
        effect = F.sum(residual) / (F.count("*") + self.prior_rows)
        return materialize(df.groupBy(*self.keys).agg(effect.alias(self.name)))

    def attach(self, df: DataFrame, effect_df: DataFrame) -> DataFrame:
        """Add the effect as a column, defaulting to 0 for null keys and unseen groups."""
        effect_df = F.broadcast(effect_df) if self.few_groups else effect_df
        return df.join(effect_df, list(self.keys), "left").fillna(0.0, self.name)
