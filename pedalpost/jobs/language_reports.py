"""Yearly reports on programming languages, from a post dump and a language list."""

from pyspark.sql import DataFrame, SparkSession

from pedalpost.plans import questions
from pedalpost.plans.languages import REPORT_TOP, REPORT_YEARS, language_ranking
from pedalpost.plans.tags import post_tags
from pedalpost.sources.blocks import read_block_heads
from pedalpost.sources.lines import read_text
from pedalpost.sources.posts import (
    CANDIDATE_ROW_PATTERN,
    parse_tagged_posts,
    read_latest_posts,
)

# Preview defaults: year range, languages per year and sampling parameters.
PREVIEW_YEARS = (2008, 2019)
PREVIEW_TOP = 5
PREVIEW_BLOCK_BYTES = 1024 * 1024
PREVIEW_LINES_PER_BLOCK = 1000


def language_report(
    spark: SparkSession,
    posts_path: str,
    vocabulary: DataFrame,
    years: tuple[int, int] = REPORT_YEARS,
    top_n: int = REPORT_TOP,
    strict: bool = False,
) -> DataFrame:
    """Rank the languages in one pass over the dump; only partial counts are shuffled."""
    posts = parse_tagged_posts(read_text(spark, posts_path), strict=strict)
    return language_ranking(post_tags(posts), vocabulary, years, top_n)


def language_report_preview(
    spark: SparkSession,
    posts_path: str,
    vocabulary: DataFrame,
    years: tuple[int, int] = PREVIEW_YEARS,
    top_n: int = PREVIEW_TOP,
    block_bytes: int = PREVIEW_BLOCK_BYTES,
    lines_per_block: int = PREVIEW_LINES_PER_BLOCK,
    strict: bool = False,
) -> DataFrame:
    """Rank the languages from a sample, reading only the first posts of each block.

    Blocks are defined by byte offset, so the sample does not depend on Spark's input splits.
    Counts cover only the sample and are not extrapolated.
    """
    sample = read_block_heads(
        spark, posts_path, block_bytes, lines_per_block, CANDIDATE_ROW_PATTERN
    )
    posts = parse_tagged_posts(sample, strict=strict)
    return language_ranking(post_tags(posts), vocabulary, years, top_n)


def answer_report(
    spark: SparkSession, posts_path: str, vocabulary: DataFrame
) -> DataFrame:
    """Report the answer rate and time to answer for each language in a dump."""
    posts = read_latest_posts(spark, posts_path, "post_type", "parent_id")
    return questions.answer_rates(posts, vocabulary)


def build_migration_report(
    spark: SparkSession, posts_path: str, vocabulary: DataFrame
) -> DataFrame:
    """Report year-over-year migration of question authors between languages in a dump."""
    posts = read_latest_posts(spark, posts_path, "post_type", "author_id")
    return questions.language_migration(posts, vocabulary)


def show_report(report: DataFrame, years: tuple[int, int], top_n: int) -> None:
    """Print the full ranking, which has at most ``top_n`` rows per year in the ``years`` range."""
    first_year, last_year = years
    report.show((last_year - first_year + 1) * top_n, truncate=False)
