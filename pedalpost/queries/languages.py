"""Queries on programming language usage in the posts table."""

from pyspark.sql import DataFrame, SparkSession

from pedalpost.jobs import tag_tables
from pedalpost.plans import languages
from pedalpost.queries.shared_sql import (
    TAG_SQL,
    TAG_USES_SQL,
    VOCABULARY_SQL,
    language_ranking_sql,
    post_tags_sql,
)
from pedalpost.sources.languages import load_vocabulary
from pedalpost.sources.tables import load_table
from pedalpost.workspace import new_scratch_path

LANGUAGE_COUNTS_SQL = f"""
SELECT year, tag AS language, count(*) AS uses
FROM ({post_tags_sql("posts")}) WHERE tag IN ({VOCABULARY_SQL}) GROUP BY ALL
"""


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag occurrences by language and year."""
    posts = load_table(spark, data_dir, "posts")
    return languages.language_counts(posts, load_vocabulary(spark, data_dir))


def sampled_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly language counts from a 10% random sample of posts."""
    posts = load_table(spark, data_dir, "posts")
    return languages.sampled_language_counts(posts, load_vocabulary(spark, data_dir))


LANGUAGE_REPORT_FROM_EXPORT_SQL = language_ranking_sql(
    "posts", VOCABULARY_SQL, years=(2010, 2020), top=10
)


def language_report_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank languages per year from a year-partitioned export, using partition pruning."""
    export_path = new_scratch_path(spark, "post-tags")
    tag_tables.write_post_tags(
        load_table(spark, data_dir, "posts"), export_path, by_year=True
    )
    occurrences = tag_tables.read_post_tags(spark, export_path)
    return languages.language_ranking(occurrences, load_vocabulary(spark, data_dir))


LANGUAGE_RANK_CHANGES_SQL = f"""
WITH ranked AS (
    SELECT *, uses / sum(uses) OVER (PARTITION BY year) AS share,
           row_number() OVER (PARTITION BY year ORDER BY uses DESC, language)::INT AS place
    FROM ({LANGUAGE_COUNTS_SQL}))
SELECT this.*, prior.place - this.place AS places_gained
FROM ranked this
LEFT JOIN ranked prior ON prior.language = this.language AND prior.year = this.year - 1
"""


def language_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's yearly share and year-over-year rank change."""
    posts = load_table(spark, data_dir, "posts")
    return languages.language_rank_changes(posts, load_vocabulary(spark, data_dir))


LANGUAGE_SHARE_TREND_FIT_SQL = f"""
WITH counts AS ({LANGUAGE_COUNTS_SQL}),
shares AS (
    SELECT language, year, coalesce(uses, 0) / all_uses AS share
    FROM (SELECT DISTINCT language, unnest((SELECT list(DISTINCT year) FROM counts)) AS year
          FROM counts)
    JOIN (SELECT year, sum(uses) AS all_uses FROM counts GROUP BY year) USING (year)
    LEFT JOIN counts USING (language, year)),
lines AS (
    SELECT language, if(count(*) > 1, regr_slope(share, year), NULL) AS rise,
           avg(share) + rise * (max(year) + 1 - avg(year)) AS ahead
    FROM shares GROUP BY language)
SELECT language, if(abs(rise) < 1e-12, 0, rise) AS slope,
       if(abs(ahead) < 1e-12, 0, ahead) AS next_share
FROM lines
"""


def language_share_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each language's yearly share and forecast next year's share."""
    posts = load_table(spark, data_dir, "posts")
    return languages.language_share_trend_fit(posts, load_vocabulary(spark, data_dir))


LANGUAGE_MONTHLY_TREND_SQL = f"""
WITH counts AS (
    SELECT language, first_day, count(*) AS n
    FROM (SELECT {TAG_SQL} AS language,
                 TRY_CAST(creation_date[:7] || '-01' AS TIMESTAMP) AS first_day
          FROM posts WHERE regexp_matches(creation_date, '^[0-9]{{4}}-(0[1-9]|1[0-2])'))
    WHERE language IN ({VOCABULARY_SQL}) GROUP BY ALL),
calendar AS (
    SELECT language,
           unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM counts GROUP BY language)
SELECT language, strftime(first_day, '%Y-%m') AS month, coalesce(n, 0) AS uses,
       sum(uses) OVER (PARTITION BY language ORDER BY first_day ROWS 11 PRECEDING)::BIGINT
           AS trailing_uses
FROM calendar LEFT JOIN counts USING (language, first_day)
"""


def language_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled monthly counts per language, with a rolling 12-month total."""
    posts = load_table(spark, data_dir, "posts")
    return languages.language_monthly_trend(posts, load_vocabulary(spark, data_dir))


UNMATCHED_LANGUAGES_SQL = f"""
WITH used AS ({TAG_USES_SQL})
SELECT language, tag AS similar_tag, coalesce(uses, 0) AS similar_uses
FROM ({VOCABULARY_SQL})
LEFT JOIN used ON translate(lower(tag), ' -', '') = translate(language, ' -', '')
WHERE language <> '' AND language NOT IN (SELECT tag FROM used)
QUALIFY row_number() OVER (PARTITION BY language ORDER BY uses DESC, tag) = 1
"""


def unmatched_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vocabulary languages with no exact tag match and suggest similarly spelled tags."""
    posts = load_table(spark, data_dir, "posts")
    return languages.unmatched_languages(posts, load_vocabulary(spark, data_dir))
