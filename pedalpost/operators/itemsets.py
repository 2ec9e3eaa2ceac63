"""Frequent itemset mining.

Itemsets grow by one item per iteration. For each basket, an itemset keeps only the suffix of items
that can still extend it, and identical suffixes are merged into one weighted row. MLlib's FP-growth
is unsuitable: a single basket with a few hundred frequent items causes a stack overflow.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpost.operators.joins import lookup_join
from pedalpost.workspace import checkpoint_iteration, materialize


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return ``items, baskets`` for each sorted itemset found in at least ``min_baskets`` baskets.

    ``basket_items`` must have distinct ``basket, item`` rows and is scanned twice.
    """
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    item_counts = materialize(item_counts.filter(F.col("baskets") >= min_baskets))
    itemsets = item_counts.select(F.array("item").alias("items"), "baskets")

    # Prune infrequent items first, so basket size is bounded by the number of frequent items.
    suffixes = (
        basket_items.join(item_counts, "item", "left_semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .select(F.slice("rest", 1, 0).alias("items"), "rest", F.lit(1).alias("baskets"))
    )
    state = suffixes
    while True:
        state = checkpoint_iteration(state, _extend_itemsets(suffixes))
        extensions = materialize(
            state.withColumn("item", F.explode("rest"))
            .groupBy("items", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(F.col("baskets") >= min_baskets)
        )
        if extensions.isEmpty():
            return itemsets
        itemsets = itemsets.union(
            extensions.select(F.array_append("items", F.col("item")), "baskets")
        )
        candidates = extensions.groupBy("items").agg(
            F.collect_list("item").alias("viable")
        )
        suffixes = lookup_join(state, candidates, ["items"]).withColumn(
            "rest", F.array_intersect("rest", "viable")
        )


def _extend_itemsets(suffixes: DataFrame) -> DataFrame:
    """Extend ``items`` by each item in ``rest``, keeping the items after it as the new ``rest``."""
    next_index = F.col("index") + 1
    return (
        suffixes.select("*", F.posexplode("rest").alias("index", "item"))
        .filter(next_index < F.size("rest"))
        .groupBy(
            F.array_append("items", F.col("item")).alias("items"),
            F.slice("rest", next_index + 1, F.size("rest")).alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )
