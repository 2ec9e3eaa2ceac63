"""Parquet tables with one row per tag occurrence, so that reports avoid reparsing XML."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpost.functions.posts import post_year, parse_tags
from pedalpost.plans.tags import post_tags
from pedalpost.sinks.keyed_table import KeyedTable
from pedalpost.sources.lines import read_text
from pedalpost.sources.posts import parse_tagged_posts, read_latest_posts
from pedalpost.workspace import materialize


def write_post_tags(posts: DataFrame, target: str, by_year: bool = False) -> None:
    """Write ``year, tag`` without a shuffle, optionally partitioned by year.

    Fails before writing anything if ``target`` exists.
    """
    partition_columns = ["year"] if by_year else None
    post_tags(posts).write.parquet(
        target, mode="errorifexists", partitionBy=partition_columns
    )


def export_post_tags(
    spark: SparkSession,
    posts_path: str,
    target: str,
    by_year: bool = False,
    strict: bool = False,
) -> None:
    """Export all tags in a dump, without filtering by year or language."""
    posts = parse_tagged_posts(read_text(spark, posts_path), strict=strict)
    # In strict mode, fail before creating the target, since an existing target blocks a retry.
    write_post_tags(materialize(posts) if strict else posts, target, by_year)


def read_post_tags(spark: SparkSession, path: str) -> DataFrame:
    """Read exported tags. If partitioned by year, filters on ``year`` use partition pruning."""
    return spark.read.schema("year int, tag string").parquet(path).select("year", "tag")


def open_tag_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the tag table keyed by ``post_id``. Unlike an export, it can be refreshed."""
    return KeyedTable(spark, path, "post_id bigint, year int, tag string", ["post_id"])


def refresh_post_tags(table: KeyedTable, posts_path: str) -> None:
    """Upsert the tags from each post's last record in a newer dump.

    Rows are deleted for posts that no longer have a year or have no tags left.
    """
    changes = read_latest_posts(table.spark, posts_path).select(
        "post_id",
        post_year(F.col("creation_date")).alias("year"),
        F.explode_outer(parse_tags(F.col("tags"))).alias("tag"),
    )
    table.merge(changes, deleted=F.isnull("year") | F.isnull("tag"))
