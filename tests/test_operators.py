"""Tests for the relational operators, using groups that span multiple partitions."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pedalpost.operators.itemsets import frequent_itemsets
from pedalpost.operators.joins import lookup_join
from pedalpost.operators.ordered import (
    with_lookbacks,
    number_rows_with_duplicates,
    previous_value,
    split_by_group_size,
    preceding_sum,
)
from pedalpost.operators.pairs import generate_member_pairs
from pedalpost.operators.quantiles import exact_percentiles
from pedalpost.operators.ranges import expand_range
from pedalpost.operators.ranking import top_n_per_group, top_n
from pedalpost.session import settings, get_target_partition_count
from tests.support import (
    get_final_plan,
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
)


@pytest.fixture
def skewed(cluster):
    rng = random.Random(5)
    keys = [None, None, 7, 7, 7, 7, *range(4), 9]
    rows = [
        (rng.choice(keys), step, rng.choice([None, -3, 1, 8])) for step in range(400)
    ]
    return create_dataframe(
        cluster, "key int, step int, value int", rng.sample(rows, len(rows))
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_lookbacks_match_window_functions(cluster, skewed, keys):
    value, order_by = F.col("value"), [F.desc("step")]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_total = F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "*", F.zeroifnull(preceding_total), F.lag(value).over(window)
    )
    with settings(cluster, {"spark.sql.shuffle.partitions": "23"}):
        result = with_lookbacks(
            skewed,
            keys,
            order_by,
            total=preceding_sum(value),
            last=previous_value(value),
        )
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)


def test_small_group_lookbacks_match_sliced_lookbacks(skewed):
    value, order_by = F.col("value"), [F.desc("step")]
    lookbacks = {"total": preceding_sum(value), "last": previous_value(value)}
    unsliced_df = with_lookbacks(
        skewed, ["key"], order_by, small_groups=True, **lookbacks
    )
    sliced_df = with_lookbacks(skewed, ["key"], order_by, **lookbacks)
    assert unsliced_df.dtypes == sliced_df.dtypes
    assert collect_sorted_rows(unsliced_df) == collect_sorted_rows(sliced_df)


@pytest.mark.parametrize(("hot", "rare"), [(7, None), (None, 7)])
def test_group_is_large_only_above_average_partition_size(cluster, hot, rare):
    small_group_rows = [(1,)] * 5 + [(2,), (rare,), (rare,)]
    large_group_rows = [(hot,)] * 6 + [(3,)] * 6
    splits = split_by_group_size(
        create_dataframe(cluster, "key int", small_group_rows + large_group_rows), "key"
    )
    assert [collect_sorted_rows(df) for df in splits] == [
        sort_rows(small_group_rows),
        sort_rows(large_group_rows),
    ]


def test_duplicate_rows_get_consecutive_row_numbers(cluster):
    df = create_dataframe(cluster, "name string", [("b",)] * 25_000 + [("c",), ("a",)])
    numbered_rows = collect_sorted_rows(
        number_rows_with_duplicates(df, [], ["name"], "number")
    )
    assert numbered_rows == [
        ("a", 1),
        *(("b", number) for number in range(2, 25_002)),
        ("c", 25_002),
    ]


def test_expand_range_distributes_long_range_across_all_partitions(cluster):
    ranges = create_dataframe(
        cluster, "first bigint, last bigint", [(1, 500), (3, 3), (5, 4), (None, 1)]
    )
    expanded_df = expand_range(ranges, F.col("first"), F.col("last"), "number", chunk=7)
    assert collect_sorted_rows(expanded_df) == [
        *((1, 500, number) for number in range(1, 501)),
        (3, 3, 3),
    ]
    assert expanded_df.select(
        F.spark_partition_id()
    ).distinct().count() == get_target_partition_count(cluster)


def test_large_group_pairs_are_generated_exactly_once(cluster):
    groups = {"large": range(40), "exact": range(5), "single": range(1)}
    members = create_dataframe(
        cluster, "name string, n int", [(g, n) for g in groups for n in groups[g]]
    )
    expected = [
        (name, *pair)
        for name, member_ids in groups.items()
        for pair in itertools.combinations_with_replacement(member_ids, 2)
    ]
    assert collect_sorted_rows(
        generate_member_pairs(members, "name", "n", block_size=5)
    ) == sort_rows(expected)


def test_exact_percentiles_do_not_interpolate(spark):
    df = create_dataframe(
        spark,
        "key int, value int",
        [(1, 10), (1, 20), *((2, n) for n in range(1, 101))],
    )
    result = exact_percentiles(df, ["key"], "value", median=50, tail=99)
    assert collect_sorted_rows(result) == [(1, 2, 10, 20), (2, 100, 50, 99)]


def test_top_n_per_group_matches_top_n_on_each_group(skewed):
    order_by = [F.desc("value"), "step"]
    expected = [
        row
        for (key,) in collect_sorted_rows(skewed.select("key").distinct())
        for row in collect_sorted_rows(
            top_n(skewed.filter(F.col("key").eqNullSafe(key)), order_by, 3)
        )
    ]
    assert collect_sorted_rows(
        top_n_per_group(skewed, ["key"], order_by, 3)
    ) == sort_rows(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(skewed, how):
    lookup_df = skewed.filter(~F.col("key").eqNullSafe(2)).groupBy("key").count()
    expected = skewed.join(lookup_df, "key", how)
    assert collect_sorted_rows(
        lookup_join(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(expected)


def test_lookup_join_enables_aqe_skew_handling_unlike_regular_join(cluster):
    join_key = (
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    )
    fact_df = cluster.range(0, 100_000, 1, 8).select(
        join_key, F.xxhash64("id").alias("payload")
    )
    lookup_df = fact_df.groupBy("key").count()
    skew_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    agg_expr = F.max(F.col("payload") - F.col("count") * F.signum("payload"))
    with settings(cluster, skew_conf):
        assert "skew=true" not in get_final_plan(
            fact_df.join(lookup_df, "key").agg(agg_expr)
        )
        assert "skew=true" in get_final_plan(
            lookup_join(fact_df, lookup_df, ["key"]).agg(agg_expr)
        )


def test_frequent_itemsets_with_basket_containing_all_items(spark):
    rng = random.Random(2)
    small_baskets = [
        sorted(rng.sample(range(9), rng.randrange(1, 7))) for _ in range(60)
    ]
    small_baskets += [[item] for item in range(9, 900)] * 3
    baskets = enumerate([*small_baskets, range(1000)])
    rows = [(basket_id, item) for basket_id, items in baskets for item in items]
    basket_items = create_dataframe(spark, "basket int, item int", rows)
    support_counts = Counter(
        itemset
        for items in small_baskets
        for size in range(1, 7)
        for itemset in itertools.combinations(items, size)
    )
    expected = [
        (list(items), count + 1)
        for items, count in support_counts.items()
        if count + 1 >= 4
    ]
    assert collect_sorted_rows(frequent_itemsets(basket_items, 4)) == sort_rows(
        expected
    )
