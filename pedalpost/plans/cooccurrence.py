"""Tag co-occurrence analyses.

These analyses work on tag sets: the distinct tags of all rows with the same post id. A set is
stored as rows rather than as an array, since the number of rows per id is unbounded.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpost.functions.posts import format_tags
from pedalpost.operators.graph.communities import communities
from pedalpost.operators.itemsets import frequent_itemsets
from pedalpost.operators.joins import lookup_join, with_group_size
from pedalpost.operators.pairs import generate_member_pairs
from pedalpost.operators.ranking import top_n_per_group
from pedalpost.plans.tags import tag_occurrences
from pedalpost.workspace import materialize


def tag_sets(posts: DataFrame) -> DataFrame:
    """Return the distinct ``post_id, tag`` rows, materialized for reuse."""
    return materialize(tag_occurrences(posts, "post_id").distinct())


def pair_counts(post_tags: DataFrame) -> DataFrame:
    """Return the ``post_count`` of each co-occurring tag pair ``tag_a < tag_b``."""
    return (
        generate_member_pairs(post_tags, "post_id", "tag")
        .filter(F.col("a") != F.col("b"))
        .groupBy(F.col("a").alias("tag_a"), F.col("b").alias("tag_b"))
        .agg(F.count("*").alias("post_count"))
    )


def tag_pairs(posts: DataFrame) -> DataFrame:
    """Return the post count and Jaccard similarity of each co-occurring tag pair."""
    post_tags = tag_sets(posts)
    tag_counts = post_tags.groupBy("tag").count()
    pairs = lookup_join(
        pair_counts(post_tags), tag_counts.toDF("tag_a", "posts_a"), ["tag_a"]
    )
    pairs = lookup_join(pairs, tag_counts.toDF("tag_b", "posts_b"), ["tag_b"])
    intersection_size = F.col("post_count")
    union_size = F.col("posts_a") + F.col("posts_b") - intersection_size
    return pairs.select(
        "tag_a",
        "tag_b",
        intersection_size,
        (intersection_size / union_size).alias("jaccard"),
    )


def language_companion_tags(
    posts: DataFrame, vocabulary: DataFrame, count: int = 10
) -> DataFrame:
    """Return the non-language tags that co-occur most often with each language."""
    post_tags = tag_sets(posts)
    language_tags = vocabulary.toDF("tag")
    languages = lookup_join(
        post_tags, language_tags, ["tag"], "left_semi"
    ).withColumnRenamed("tag", "language")
    counts = (
        lookup_join(
            lookup_join(post_tags, language_tags, ["tag"], "left_anti"),
            languages,
            ["post_id"],
        )
        .groupBy("language", "tag")
        .agg(F.count("*").alias("post_count"))
    )
    top_tags = top_n_per_group(
        counts, ["language"], [F.desc("post_count"), "tag"], count
    )
    return top_tags.select("language", "place", "tag", "post_count")


def tag_communities(posts: DataFrame, large_set_threshold: int = 64) -> DataFrame:
    """Detect communities in the tag co-occurrence graph, each labelled with its first tag.

    Sets with at least ``large_set_threshold`` tags connect their tags like any other set, but are
    not expanded into pairs.
    """
    post_tags = tag_sets(posts)
    large_sets = materialize(
        post_tags.groupBy("post_id")
        .count()
        .filter(F.col("count") >= large_set_threshold)
    )
    edges = pair_counts(post_tags.join(large_sets, "post_id", "left_anti")).toDF(
        "src", "dst", "weight"
    )
    hyperedges = post_tags.join(large_sets, "post_id", "left_semi").toDF(
        "crowd", "node"
    )
    memberships = communities(edges, hyperedges).withColumnRenamed("node", "tag")
    return with_group_size(memberships, "community", "community_size")


def tag_association_rules(
    posts: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Derive association rules with a single-tag consequent from frequent tag itemsets.

    An itemset is frequent if it occurs in at least two tag sets and its support is at least
    ``1 / support_denominator``.
    """
    post_tags = tag_sets(posts)
    set_count = post_tags.select("post_id").distinct().count()
    min_posts = max(2, math.ceil(set_count / support_denominator))
    itemsets = frequent_itemsets(post_tags.toDF("basket", "item"), min_posts)
    rules = (
        itemsets.filter(F.size("items") > 1)
        .withColumn("tag", F.explode("items"))
        .select(F.array_remove("items", F.col("tag")), F.array("tag"), "baskets")
        .toDF("given", "suggested", "post_count")
    )
    rules = lookup_join(rules, itemsets.toDF("given", "given_count"), ["given"])
    rules = lookup_join(
        rules, itemsets.toDF("suggested", "suggested_count"), ["suggested"]
    )
    confidence = F.col("post_count") / F.col("given_count")
    return rules.select(
        format_tags(F.col("given")).alias("antecedent"),
        F.col("suggested")[0].alias("consequent"),
        "post_count",
        confidence.alias("confidence"),
        (confidence * set_count / F.col("suggested_count")).alias("lift"),
    )
