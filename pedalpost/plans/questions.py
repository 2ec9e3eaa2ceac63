"""Analyses of questions, answers and authors by programming language.

The input must have one row per post ID. Posts are included only if their creation time is a valid
timestamp with millisecond precision.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalpost.functions.clock import seconds_between
from pedalpost.functions.posts import post_time, post_year, parse_tags
from pedalpost.operators.joins import lookup_join
from pedalpost.operators.ordered import with_lookbacks, preceding_sum
from pedalpost.workspace import materialize

QUESTION_POST_TYPE = 1
ANSWER_POST_TYPE = 2


def answer_rates(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``questions`` and ``answered`` counts and ``median_wait`` per year and language.

    Wait time is the whole seconds from a question to its earliest answer, ignoring answers that
    predate it. The median is the smallest wait with at least half of all waits at or below it.
    """
    posts = materialize(_parse_post_timestamps(posts))
    group_keys = ["year", "language"]
    questions = posts.filter(F.col("post_type") == QUESTION_POST_TYPE)
    answers = posts.filter(F.col("post_type") == ANSWER_POST_TYPE).select(
        "parent_id", "time"
    )
    wait_seconds = F.floor(F.min(seconds_between(F.col("asked"), F.col("time")))).cast(
        "bigint"
    )
    wait_times = (
        lookup_join(
            answers,
            questions.select("post_id", "time").toDF("parent_id", "asked"),
            ["parent_id"],
        )
        .filter(F.col("time") >= F.col("asked"))
        .groupBy(F.col("parent_id").alias("post_id"))
        .agg(wait_seconds.alias("wait"))
    )
    by_language = _with_language(
        questions.join(wait_times, "post_id", "left"), vocabulary
    )
    histogram = materialize(by_language.groupBy(*group_keys, "wait").count())
    totals = histogram.groupBy(group_keys).agg(
        F.sum("count").alias("questions"),
        F.sum(F.when(F.isnull("wait"), 0).otherwise(F.col("count"))).alias("answered"),
    )
    cumulative = with_lookbacks(
        histogram.dropna(), group_keys, ["wait"], faster=preceding_sum(F.col("count"))
    )
    medians = (
        lookup_join(cumulative, totals, group_keys)
        .filter(2 * (F.col("faster") + F.col("count")) >= F.col("answered"))
        .groupBy(group_keys)
        .agg(F.min("wait").alias("median_wait"))
    )
    return totals.join(medians, group_keys, "left")


def language_migration(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count ``authors`` for each year-over-year transition in primary language.

    An author's primary language is the one tagged most often on their questions that year, with
    ties broken by name. ``share`` is the fraction of authors with that year and ``from_language``.
    """
    questions = (
        _parse_post_timestamps(posts)
        .filter(F.col("post_type") == QUESTION_POST_TYPE)
        .dropna(subset="author_id")
    )
    primary_language = F.min(F.struct(-F.col("count"), "language"))["language"]
    # Skew is not a concern: this window's input has only one row per author and year.
    author_window = Window.partitionBy("author_id").orderBy("year")
    origin_keys = ["year", "from_language"]
    previous_language = F.when(
        F.lag("year").over(author_window) == F.col("year") - 1,
        F.lag("main").over(author_window),
    )
    return (
        _with_language(questions, vocabulary)
        .groupBy("author_id", "year", "language")
        .count()
        .groupBy("author_id", "year")
        .agg(primary_language.alias("main"))
        .select(
            "year",
            previous_language.alias("from_language"),
            F.col("main").alias("to_language"),
        )
        .dropna()
        .groupBy(*origin_keys, "to_language")
        .agg(F.count("*").alias("authors"))
        .withColumn(
            "share",
            F.col("authors") / F.sum("authors").over(Window.partitionBy(origin_keys)),
        )
    )


def _parse_post_timestamps(posts: DataFrame) -> DataFrame:
    creation_date = F.col("creation_date")
    parsed = posts.withColumns(
        {"time": post_time(creation_date), "year": post_year(creation_date)}
    )
    return parsed.dropna(subset="time").drop(creation_date)


def _with_language(questions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    exploded = questions.withColumn(
        "language", F.explode(F.array_distinct(parse_tags(F.col("tags"))))
    )
    return lookup_join(exploded, materialize(vocabulary), ["language"], "left_semi")
