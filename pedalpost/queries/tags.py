"""Queries about all the tags in the stored posts."""

from pyspark.sql import DataFrame, SparkSession

from pedalpost.plans import cooccurrence, tags
from pedalpost.queries.shared_sql import (
    DELIVERED_POSTS_SQL,
    TAG_SETS_SQL,
    TAG_SQL,
    TAG_USES_SQL,
    VOCABULARY_SQL,
    latest_records_sql,
    post_tags_sql,
)
from pedalpost.sources.archive import unpack
from pedalpost.sources.languages import load_vocabulary
from pedalpost.sources.posts import read_latest_posts
from pedalpost.sources.tables import load_table

POST_TAGS_SQL = post_tags_sql("posts")


def post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tag occurrence, with the year of its post."""
    return tags.post_tags(load_table(spark, data_dir, "posts"))


TAG_CHANGES_SQL = f"""
WITH newer AS ({latest_records_sql(DELIVERED_POSTS_SQL, "post_id")}),
old AS (SELECT post_id, {TAG_SQL} AS tag FROM posts SEMI JOIN newer USING (post_id)),
new AS (SELECT post_id, {TAG_SQL} AS tag FROM newer SEMI JOIN posts USING (post_id))
SELECT tag, count(*) FILTER (is_new) AS added, count(*) FILTER (NOT is_new) AS removed
FROM (SELECT tag, true AS is_new FROM (FROM new EXCEPT FROM old)
      UNION ALL SELECT tag, false FROM (FROM old EXCEPT FROM new))
GROUP BY tag
"""


def tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the newer dump adds each tag to, or removes it from, stored posts."""
    latest_posts = read_latest_posts(spark, unpack(spark, data_dir, "post_lines"))
    return tags.tag_changes(load_table(spark, data_dir, "posts"), latest_posts)


TOP_TAGS_SQL = f"""
SELECT tag, row_number() OVER (ORDER BY uses DESC, tag)::INT AS place, uses,
       tag IN ({VOCABULARY_SQL}) AS is_language
FROM ({TAG_USES_SQL}) QUALIFY place <= 100
"""


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most used tags, flagging those that are programming languages."""
    return tags.top_tags(
        load_table(spark, data_dir, "posts"), load_vocabulary(spark, data_dir)
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent tags with approximate counts, without counting every rare tag."""
    return tags.approx_frequent_tags(load_table(spark, data_dir, "posts"))


RISING_TAGS_SQL = f"""
WITH yearly AS (SELECT year, tag, count(*) AS uses FROM ({post_tags_sql("posts")}) GROUP BY ALL),
compared AS (
    SELECT this.*, coalesce(prior.uses, 0) AS previous_uses
    FROM yearly this LEFT JOIN yearly prior ON prior.tag = this.tag AND prior.year = this.year - 1)
SELECT year,
       row_number() OVER (PARTITION BY year ORDER BY uses - previous_uses DESC, tag)::INT AS place,
       tag, uses, previous_uses
FROM compared WHERE uses > previous_uses AND year - 1 IN (SELECT year FROM yearly)
QUALIFY place <= 10
"""


def rising_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's ten tags with the largest year-over-year increase in uses."""
    return tags.rising_tags(load_table(spark, data_dir, "posts"))


TAG_PAIRS_SQL = f"""
WITH sets AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM ({TAG_SETS_SQL}))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS post_count,
       post_count / (a.n + b.n - post_count) AS jaccard
FROM sets a JOIN sets b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
"""


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring tag pairs with their post count and Jaccard similarity."""
    return cooccurrence.tag_pairs(load_table(spark, data_dir, "posts"))


LANGUAGE_COMPANION_TAGS_SQL = f"""
WITH sets AS (SELECT *, tag IN ({VOCABULARY_SQL}) AS is_language FROM ({TAG_SETS_SQL}))
SELECT a.tag AS language,
       row_number() OVER (PARTITION BY a.tag ORDER BY count(*) DESC, b.tag)::INT AS place,
       b.tag, count(*) AS post_count
FROM sets a JOIN sets b USING (post_id) WHERE a.is_language AND NOT b.is_language
GROUP BY a.tag, b.tag QUALIFY place <= 10
"""


def language_companion_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten non-language tags that co-occur most often with each language."""
    posts = load_table(spark, data_dir, "posts")
    return cooccurrence.language_companion_tags(posts, load_vocabulary(spark, data_dir))


TAG_ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE sets AS ({TAG_SETS_SQL}),
total AS (SELECT count(DISTINCT post_id) FROM sets),
held (post_id, combination) AS (
    SELECT post_id, [tag] FROM sets
    UNION ALL
    SELECT post_id, list_append(combination, tag)
    FROM held JOIN sets USING (post_id) WHERE tag > combination[-1]
    QUALIFY count(*) OVER (PARTITION BY combination, tag) >= greatest(2, (FROM total) / 1000)),
counted AS (SELECT combination, count(*) AS n FROM held GROUP BY combination),
rules AS (SELECT *, unnest(combination) AS consequent FROM counted WHERE len(combination) > 1)
SELECT '<' || array_to_string(given.combination, '><') || '>' AS antecedent, consequent,
       rules.n AS post_count, rules.n / given.n AS confidence,
       confidence * (FROM total) / suggested.n AS lift
FROM rules
JOIN counted given ON given.combination = [t FOR t IN rules.combination IF t <> consequent]
JOIN counted suggested ON suggested.combination = [consequent]
"""


def tag_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules that suggest another tag from a post's existing tags."""
    return cooccurrence.tag_association_rules(load_table(spark, data_dir, "posts"))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all tags into technology communities by co-occurrence."""
    return cooccurrence.tag_communities(load_table(spark, data_dir, "posts"))
