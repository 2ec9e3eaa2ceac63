"""Streaming jobs that process incoming posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pedalpost import filesystem
from pedalpost.plans.languages import REPORT_TOP, REPORT_YEARS, rank_languages
from pedalpost.plans.tags import post_tags
from pedalpost.sinks.keyed_table import KeyedTable
from pedalpost.sources.posts import parse_tagged_posts
from pedalpost.streaming.runs import for_each_batch, checkpointed_writer


def report_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the ranking table written by ``maintain_language_report``."""
    return KeyedTable(
        spark, path, "Year int, Language string, Count bigint", ["Year", "Language"]
    )


def maintain_language_report(
    posts: DataFrame,
    vocabulary: DataFrame,
    table: KeyedTable,
    years: tuple[int, int] = REPORT_YEARS,
    top: int = REPORT_TOP,
) -> DataStreamWriter:
    """Overwrite the ranking after each batch. The state is one count per year and language."""
    counts = (
        post_tags(posts)
        .filter(F.col("year").between(*years))
        .withColumnRenamed("tag", "language")
        .join(vocabulary, "language", "left_semi")
        .groupBy("year", "language")
        .agg(F.count("*").alias("uses"))
    )

    def overwrite_report(all_counts: DataFrame, _batch_id: int) -> None:
        table.replace(rank_languages(all_counts, top))

    return for_each_batch(counts, table.path, overwrite_report, "complete")


def append_post_tags(lines: DataFrame, path: str) -> DataStreamWriter:
    """Append each tag occurrence in incoming dump files exactly once, skipping malformed lines."""
    occurrences = post_tags(parse_tagged_posts(lines, "file_name"), "file_name")
    return checkpointed_writer(occurrences, path).format("parquet").option("path", path)


def read_post_tags(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``append_post_tags``, which is empty before the first run."""
    paths = [path] if filesystem.list_names(spark, path) else []
    return spark.read.schema("file_name string, year int, tag string").parquet(*paths)
