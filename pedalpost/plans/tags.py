"""Tag frequency analyses. Duplicate posts and duplicate tags within a post are all counted."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalpost.functions.columns import evaluate_once
from pedalpost.functions.posts import post_year, parse_tags
from pedalpost.operators.ranking import top_n_per_group, top_n
from pedalpost.workspace import materialize

_SKETCHES_PER_MERGE = 512


def tag_occurrences(posts: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per tag occurrence, with ``extra_cols`` followed by ``tag``."""
    tags = F.col("tags")
    return posts.filter(tags.isNotNull()).select(
        *extra_cols, F.explode(parse_tags(tags)).alias("tag")
    )


def post_tags(posts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``extra_cols`` and ``year, tag`` per tag occurrence in posts with a valid year."""
    year = evaluate_once(post_year(F.col("creation_date")))
    dated_posts = posts.withColumn("year", year).dropna(subset="year")
    return tag_occurrences(dated_posts, *extra_cols, "year")


def tag_uses(posts: DataFrame) -> DataFrame:
    """Count the all-time ``uses`` of each tag."""
    return tag_occurrences(posts).groupBy("tag").agg(F.count("*").alias("uses"))


def top_tags(posts: DataFrame, vocabulary: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most frequent tags, flagging those that are programming languages."""
    return (
        top_n(tag_uses(posts), [F.desc("uses"), "tag"], limit)
        .join(vocabulary, F.col("tag") == F.col("language"), "left")
        .select(
            "tag", "place", "uses", F.col("language").isNotNull().alias("is_language")
        )
    )


def rising_tags(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each year's top tags by increase in uses, if the previous year has any tags."""
    year = F.col("year")
    yearly = post_tags(posts).groupBy(year, "tag").agg(F.count("*").alias("uses"))
    prev_year_window = Window.partitionBy("tag").orderBy(year).rangeBetween(-1, -1)
    with_previous = yearly.withColumn(
        "previous_uses", F.zeroifnull(F.sum("uses").over(prev_year_window))
    )
    gain = F.col("uses") - F.col("previous_uses")
    # Every year with tags has rows in the top N, so this small result also identifies those years.
    top_per_year = top_n_per_group(with_previous, ["year"], [gain.desc(), "tag"], limit)
    has_prev_year = F.count("*").over(Window.orderBy(year).rangeBetween(-1, -1)) > 0
    return (
        top_per_year.withColumn("comparable", has_prev_year)
        .filter(F.col("comparable") & (gain > 0))
        .select(year, "place", "tag", "uses", "previous_uses")
    )


def approx_frequent_tags(posts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find tags with at least ``min_share`` of all uses in one pass, using a fixed-size sketch.

    Count error is at most ``min_share / 20`` of all uses, and tags slightly below ``min_share`` may
    be included. Per-task sketches are merged in groups first, so no single task receives them all.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(60 / min_share)
    sketch = F.expr(f"approx_top_k_accumulate(tag, {max_items_tracked})")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})")
    frequent_tags = F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    # Merging fails if there are no sketches, so add a null tag to produce an empty one.
    null_tag_row = posts.sparkSession.range(1).select("id", F.lit(None))
    return (
        tag_occurrences(
            posts, F.expr(f"spark_partition_id() div {_SKETCHES_PER_MERGE} AS merge")
        )
        .union(null_tag_row)
        .groupBy("merge")
        .agg(sketch.alias("sketch"), F.count("tag").alias("uses"))
        .agg(merged_sketch.alias("sketch"), F.sum("uses").alias("all_uses"))
        .select(F.inline(frequent_tags).alias("tag", "uses"), "all_uses")
        .filter(F.isnotnull("tag") & (F.col("uses") >= F.col("all_uses") * threshold))
        .drop("all_uses")
    )


def tag_changes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the posts that gained or lost each tag between ``existing`` and ``updates``.

    Posts present in only one input are not edits and are ignored.
    """

    def get_matched_post_tags(
        posts: DataFrame, other_posts: DataFrame, is_new: bool
    ) -> DataFrame:
        matched_posts = posts.join(
            other_posts.select("post_id"), "post_id", "left_semi"
        )
        return tag_occurrences(matched_posts, "post_id", F.lit(is_new).alias("is_new"))

    updates = materialize(updates.select("post_id", "tags"))
    return (
        get_matched_post_tags(existing, updates, is_new=False)
        .union(
            get_matched_post_tags(
                updates, existing.select("post_id").distinct(), is_new=True
            )
        )
        .groupBy("post_id", "tag")
        .agg(
            F.bool_and("is_new").alias("added"), (~F.bool_or("is_new")).alias("removed")
        )
        .filter(F.col("added") | F.col("removed"))
        .groupBy("tag")
        .agg(F.count_if("added").alias("added"), F.count_if("removed").alias("removed"))
    )
