"""Running totals, lagged values and row numbers for groups of any size.

A plain window sorts each group in one task. These operators range-partition the rows evenly, so a
large group spans many partitions. Each partition is scanned independently, and the few values that
cross partition boundaries are merged in afterwards. This costs a second shuffle and a materialized
table, which small groups do not need; use ``split_by_group_size`` to separate them.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pedalpost.operators.ranges import expand_range
from pedalpost.operators.ranking import Order
from pedalpost.session import SHUFFLE_PARTITIONS_KEY
from pedalpost.workspace import materialize


class Lookback(NamedTuple):
    """An aggregate over preceding rows that can be computed by combining partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_sum(value: Column) -> Lookback:
    """Build a lookback for the sum of ``value`` over preceding rows (0 for a group's first row)."""
    return Lookback(
        value, F.sum, lambda carry, local: F.zeroifnull(carry) + F.zeroifnull(local)
    )


def previous_value(value: Column) -> Lookback:
    """Build a lookback for the previous row's ``value`` (null for a group's first row)."""
    wrapped = F.struct(value.alias("value"))
    return Lookback(
        wrapped, F.last, lambda carry, local: F.coalesce(local, carry)["value"]
    )


def split_by_group_size(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into small groups and groups larger than the average shuffle partition.

    Group sizes are counted in a separate pass, so ``rows`` should be cheap to rescan.
    """
    num_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    sizes = rows.groupBy(F.col(key).alias("_group")).count()
    threshold = sizes.select(F.sum("count") / num_partitions).scalar()
    # Safe to broadcast: fewer than num_partitions groups can exceed the threshold.
    hot_keys = F.broadcast(
        materialize(sizes.filter(F.col("count") > threshold).select("_group"))
    )
    condition = F.col(key).eqNullSafe(F.col("_group"))
    return rows.join(hot_keys, condition, "left_anti"), rows.join(
        hot_keys, condition, "left_semi"
    )


def with_lookbacks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    *,
    small_groups: bool = False,
    **lookbacks: Lookback,
) -> DataFrame:
    """Add one column per lookback, computed per group of ``keys`` sorted by ``order``.

    Rows with equal keys and sort values land in the same partition, so deduplicate first. With
    ``small_groups``, each group runs in one task and the result stays partitioned by ``keys``.
    """
    values = {name: lookback.value for name, lookback in lookbacks.items()}
    if small_groups:
        group_window = Window.partitionBy(*keys).orderBy(*order)
        aggregated = rows.withColumn(
            "_near", _aggregate_lookbacks(lookbacks, values, group_window, last_row=-1)
        )
        result_cols = [
            lookback.combine(F.lit(None), F.col("_near")[name]).alias(name)
            for name, lookback in lookbacks.items()
        ]
        return aggregated.select(*rows.columns, *result_cols)

    local_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    is_last = F.lead(F.lit(1)).over(local_window).isNull()
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order)
        .withColumn("_slice", F.spark_partition_id())
        .withColumns(
            {
                "_near": _aggregate_lookbacks(
                    lookbacks, values, local_window, last_row=-1
                ),
                "_closing": F.when(
                    is_last,
                    _aggregate_lookbacks(lookbacks, values, local_window, last_row=0),
                ),
            }
        )
    )
    # Safe to broadcast: there are at most two rows per shuffle partition.
    carry = F.broadcast(_summarise_preceding_slices(partitioned, keys, lookbacks))
    result_cols = [
        lookback.combine(F.col("_far")[name], F.col("_near")[name]).alias(name)
        for name, lookback in lookbacks.items()
    ]
    joined = partitioned.join(
        carry, F.struct("_slice", *keys) == F.col("_piece"), "left"
    )
    return joined.select(*rows.columns, *result_cols)


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add 1-based row numbers in ``order`` per group, or globally if ``keys`` is empty."""
    counted = with_lookbacks(rows, keys, order, **{output_col: preceding_sum(F.lit(1))})
    return counted.withColumn(output_col, F.col(output_col) + 1)


def number_rows_with_duplicates(
    rows: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Like ``with_row_numbers``, but for tables that may contain heavily duplicated rows."""
    copies = F.col("_copies")
    offset = F.col("_earlier")
    deduplicated = rows.groupBy(rows.columns).agg(F.count("*").alias("_copies"))
    counted = with_lookbacks(deduplicated, keys, order, _earlier=preceding_sum(copies))
    return expand_range(counted, offset + 1, offset + copies, output_col).drop(
        copies, offset
    )


def _aggregate_lookbacks(
    lookbacks: dict[str, Lookback],
    values: dict[str, Column],
    window: WindowSpec,
    last_row: int,
) -> Column:
    frame = window.rowsBetween(Window.unboundedPreceding, last_row)
    aggregates = {
        name: lookbacks[name].aggregate(value) for name, value in values.items()
    }
    return F.struct(
        *(aggregate.over(frame).alias(name) for name, aggregate in aggregates.items())
    )


def _summarise_preceding_slices(
    partitioned: DataFrame, keys: Sequence[str], lookbacks: dict[str, Lookback]
) -> DataFrame:
    """Aggregate over preceding partitions for each partition's first and last group.

    No other group can cross a partition boundary.
    """
    group = F.struct(*keys, "_closing")
    boundary_groups = (
        partitioned.filter(F.col("_closing").isNotNull())
        .groupBy("_slice")
        .agg(F.array_distinct(F.array(F.min(group), F.max(group))).alias("groups"))
        .select("_slice", F.inline("groups"))
    )
    partial_aggs = {name: F.col("_closing")[name] for name in lookbacks}
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    return boundary_groups.select(
        F.struct("_slice", *keys).alias("_piece"),
        _aggregate_lookbacks(lookbacks, partial_aggs, group_window, last_row=-1).alias(
            "_far"
        ),
    )
