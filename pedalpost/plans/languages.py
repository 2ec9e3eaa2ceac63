"""Programming language popularity, measured by tag usage.

A tag counts only if it exactly matches a vocabulary entry. Tags are aggregated before the join, so
the most popular language cannot cause join skew, and every window below runs over at most one row
per language and period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalpost.functions.columns import named
from pedalpost.functions.posts import post_month
from pedalpost.functions.text import normalize_spelling
from pedalpost.operators.ranking import top_n_per_group
from pedalpost.plans.tags import post_tags, tag_occurrences, tag_uses

# The standard report's inclusive year range and number of languages per year.
REPORT_YEARS = (2010, 2020)
REPORT_TOP = 10


def count_languages(
    occurrences: DataFrame, vocabulary: DataFrame, period: str = "year"
) -> DataFrame:
    """Count the ``uses`` of each ``language`` per period, given one row per ``tag`` occurrence."""
    return (
        occurrences.groupBy(period, F.col("tag").alias("language"))
        .agg(F.count("*").alias("uses"))
        .join(vocabulary, "language", "left_semi")
        .select(period, "language", "uses")
    )


def language_counts(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count the uses of each language per year."""
    return count_languages(post_tags(posts), vocabulary)


def rank_languages(counts: DataFrame, top_n: int = REPORT_TOP) -> DataFrame:
    """Return each year's ``top_n`` languages as ``Year, Language, Count``, breaking ties by name."""
    top_languages = top_n_per_group(
        counts, ["year"], [F.desc("uses"), "language"], top_n
    )
    return top_languages.select("year", "language", "uses").toDF(
        "Year", "Language", "Count"
    )


def language_ranking(
    occurrences: DataFrame,
    vocabulary: DataFrame,
    years: tuple[int, int] = REPORT_YEARS,
    top_n: int = REPORT_TOP,
) -> DataFrame:
    """Rank the top languages per year in the inclusive range ``years``, from ``year, tag`` rows."""
    in_range = occurrences.filter(F.col("year").between(*years))
    ranking = rank_languages(count_languages(in_range, vocabulary), top_n)
    return ranking.orderBy("Year", F.desc("Count"), "Language")


def sampled_language_counts(
    posts: DataFrame, vocabulary: DataFrame, rate: float = 0.1, seed: int = 1
) -> DataFrame:
    """Estimate yearly language counts from posts randomly sampled at ``rate``."""
    counts = language_counts(posts.sample(fraction=float(rate), seed=seed), vocabulary)
    return counts.withColumn("uses", F.rint(F.col("uses") / rate).cast("bigint"))


def _language_shares(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    share = F.col("uses") / F.sum("uses").over(Window.partitionBy("year"))
    return language_counts(posts, vocabulary).withColumn("share", share)


def language_rank_changes(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each language's yearly share, rank and year-over-year rank gain."""
    rank_window = Window.partitionBy("year").orderBy(F.desc("uses"), "language")
    previous_year_window = (
        Window.partitionBy("language").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        _language_shares(posts, vocabulary)
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn(
            "places_gained", F.max("place").over(previous_year_window) - F.col("place")
        )
    )


def language_share_trend_fit(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Fit the least-squares ``slope`` of each language's yearly share and forecast the next year.

    Both are weighted sums of the shares, with weights that depend only on the years. Years in
    which a language is missing therefore count as 0 without needing a row.
    """
    year, share = F.col("year"), F.col("share")
    per_year = (
        _language_shares(posts, vocabulary)
        .groupBy(year)
        .agg(F.collect_list(F.struct("language", share)).alias("shares"))
    )
    all_years = Window.partitionBy()
    num_years = F.count("*").over(all_years)
    mean_year = F.avg(year).over(all_years)
    slope_weight = F.try_divide(
        year - mean_year, F.var_pop(year).over(all_years) * num_years
    )
    forecast_weight = 1 / num_years + slope_weight * (
        F.max(year).over(all_years) + 1 - mean_year
    )
    weights = {"slope": slope_weight, "next_share": forecast_weight}
    fitted = {name: _snap_to_zero(F.sum(share * F.col(name))) for name in weights}
    return (
        per_year.withColumns(weights)
        .select(*weights, F.inline("shares"))
        .groupBy("language")
        .agg(*named(fitted))
    )


def _snap_to_zero(value: Column) -> Column:
    """Replace near-zero values with 0 so that a flat trend shows no floating-point error."""
    return F.when(F.abs(value) < 1e-12, 0.0).otherwise(value)


def language_monthly_trend(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each language's monthly uses, with gaps zero-filled, and a trailing 12-month total."""
    month = F.col("month")
    month_index = F.col("number")
    dated_posts = posts.withColumn("month", post_month(F.col("creation_date"))).dropna(
        subset="month"
    )
    counts = count_languages(tag_occurrences(dated_posts, month), vocabulary, "month")

    month_index_expr = (
        month.substr(1, 4).cast("int") * 12 + month.substr(6, 2).cast("int") - 1
    )
    language_window = Window.partitionBy("language").orderBy(month_index)
    gap_months = F.zeroifnull(
        F.lead(month_index).over(language_window) - month_index - 1
    )
    gap_filled = (
        counts.withColumn("number", month_index_expr)
        .withColumn("idle_after", gap_months)
        .withColumn("step", F.explode(F.sequence(F.lit(0), "idle_after")))
        .withColumn("number", month_index + F.col("step"))
        .withColumn("uses", F.when(F.col("step") == 0, F.col("uses")).otherwise(0))
    )
    return gap_filled.select(
        "language",
        F.format_string(
            "%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1
        ).alias("month"),
        "uses",
        F.sum("uses").over(language_window.rowsBetween(-11, 0)).alias("trailing_uses"),
    )


def unmatched_languages(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return vocabulary entries with no exact tag match and their most used similarly spelled tag."""
    language = F.col("language")
    tag = F.col("tag")
    uses = F.col("uses")
    languages = vocabulary.filter(language != "").withColumn(
        "folded", normalize_spelling(language)
    )
    tags = tag_uses(posts).withColumn("folded", normalize_spelling(tag))
    return (
        languages.join(tags, "folded", "left")
        .groupBy(language)
        .agg(
            F.min_by(tag, F.struct(-uses, tag)).alias("similar_tag"),
            F.zeroifnull(F.max(uses)).alias("similar_uses"),
            F.bool_or(language.eqNullSafe(tag)).alias("matched"),
        )
        .filter(~F.col("matched"))
        .drop("matched")
    )
