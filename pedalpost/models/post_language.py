"""Predict a post's programming language from its non-language tags.

The model is naive Bayes. Tag cardinality is unbounded, so counts are stored in a sparse table with
one row per observed (tag, language) pair.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalpost.functions.posts import post_year, parse_tags
from pedalpost.operators.joins import lookup_join
from pedalpost.operators.ranking import top_n_per_group
from pedalpost.session import get_target_partition_count
from pedalpost.workspace import materialize

# Pseudo-count, in posts, that smooths each tag's language distribution toward the class priors.
_PRIOR_POSTS = 5.0

# Target votes per task, where a vote is one (post, tag, candidate language) row.
_VOTES_PER_TASK = 500_000


def predict_languages(
    posts: DataFrame, vocabulary: DataFrame, broadcast_limit: int = 200_000
) -> DataFrame:
    """Return ``post_id, language, predicted`` for unlabelled posts and those of the latest year.

    Eligible posts have at least one non-language tag and at most one language tag, used as the
    label. The model is trained on labelled posts from earlier years. At most ``broadcast_limit``
    model rows are broadcast and the rest are joined by tag; the limit does not affect the result.
    """
    features = materialize(_extract_tag_features(posts, vocabulary))
    latest_year = features.agg(F.max("year")).first()[0]
    is_training = F.isnotnull("language") & (F.col("year") < latest_year)
    weights = materialize(_fit_tag_weights(features.filter(is_training)))
    majority_class = weights.orderBy(F.desc("prior"), "predicted").first()

    inference_df = features.filter(~is_training)
    scores = (
        _join_tag_weights(inference_df, weights, broadcast_limit)
        .groupBy("post_id", "language", "predicted")
        .agg((F.log(F.max("prior")) + F.sum("weight")).alias("score"))
    )
    top_scores = top_n_per_group(
        scores, ["post_id"], [F.desc_nulls_last("score"), "predicted"], 1
    )
    predicted = F.coalesce(
        "predicted", F.lit(majority_class.predicted if majority_class else None)
    )
    return top_scores.select("post_id", "language", predicted.alias("predicted"))


def _join_tag_weights(
    features: DataFrame, weights: DataFrame, broadcast_limit: int
) -> DataFrame:
    """Left join features to their tag weights and partition the result by post.

    Frequent tags co-occur with nearly every language. Their weights are broadcast so that the join
    fans out after the shuffle, in the task that aggregates the rows.
    """
    fanouts = weights.groupBy("tag").agg(F.count("*").alias("width"))
    tag_counts = (
        features.groupBy("tag").count().join(fanouts, "tag", "left").fillna(1, "width")
    )
    join_sizes = materialize(
        tag_counts.withColumn("votes", F.col("count") * F.col("width"))
    )
    num_tasks = math.ceil(
        (join_sizes.agg(F.sum("votes")).first()[0] or 0) / _VOTES_PER_TASK
    )
    order_by = [F.desc("count"), "tag"]
    common_tags = materialize(
        join_sizes.filter(F.col("width") > 1)
        .orderBy(*order_by)
        .limit(broadcast_limit)
        .withColumn("total", F.sum("width").over(Window.orderBy(*order_by)))
        .filter(F.col("total") <= broadcast_limit)
        .select("tag")
    )
    weight_structs = weights.select("tag", F.struct("predicted", "prior", "weight"))
    rare_weights = weight_structs.join(common_tags, "tag", "left_anti").toDF(
        "tag", "rare"
    )
    common_weights = weight_structs.join(common_tags, "tag", "left_semi").toDF(
        "tag", "common"
    )
    return (
        lookup_join(features, rare_weights, ["tag"], "left")
        .repartition(
            max(num_tasks, get_target_partition_count(features.sparkSession)), "post_id"
        )
        .join(F.broadcast(common_weights), "tag", "left")
        .withColumn("vote", F.coalesce("rare", "common"))
        .select("post_id", "language", "vote.*")
    )


def _extract_tag_features(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``post_id, tag, year, language`` for each non-language tag of an eligible post."""
    post_tags = (
        posts.withColumn("year", post_year(F.col("creation_date")))
        .dropna(subset=["year", "tags"])
        .withColumn("tag", F.explode_outer(parse_tags(F.col("tags"))))
        .groupBy("post_id", "tag")
        .agg(F.min("year").alias("year"))
    )
    language_tags = vocabulary.withColumn("tag", F.col("language"))
    post_tags = lookup_join(post_tags, language_tags, ["tag"], "left")
    labels = (
        post_tags.groupBy("post_id")
        .agg(
            F.min("year").alias("year"),
            F.min("language").alias("language"),
            F.count("language").alias("languages"),
        )
        .filter(F.col("languages") <= 1)
    )
    features = post_tags.filter(F.isnotnull("tag") & F.isnull("language")).select(
        "post_id", "tag"
    )
    return lookup_join(features, labels.drop("languages"), ["post_id"])


def _fit_tag_weights(train_df: DataFrame) -> DataFrame:
    """Compute each tag's contribution to the log odds of each language it co-occurs with.

    Unobserved (tag, language) pairs have zero weight and are omitted.
    """
    priors = (
        train_df.groupBy("language")
        .agg(F.count_distinct("post_id").alias("posts"))
        .withColumn("prior", F.col("posts") / F.sum("posts").over(Window.partitionBy()))
    )
    weight = F.log1p(F.col("count") / (F.col("prior") * _PRIOR_POSTS))
    return lookup_join(
        train_df.groupBy("tag", "language").count(), priors, ["language"]
    ).select(
        "tag", F.col("language").alias("predicted"), "prior", weight.alias("weight")
    )
