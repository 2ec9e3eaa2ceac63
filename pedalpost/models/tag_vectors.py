"""Tag embeddings built from co-occurrence counts.

Two tags are similar if they co-occur with the same other tags, even if they never share a post.
A tag's vector holds its positive pointwise mutual information (PPMI) with each co-occurring tag,
reduced to a fixed number of dimensions by feature hashing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpost.functions.posts import parse_tags
from pedalpost.functions.text import normalize_spelling
from pedalpost.operators.graph.edges import symmetrize_edges
from pedalpost.operators.joins import lookup_join
from pedalpost.operators.neighbours import find_cosine_neighbours
from pedalpost.operators.ordered import with_row_numbers
from pedalpost.operators.pairs import generate_member_pairs
from pedalpost.operators.ranking import top_n_per_group
from pedalpost.workspace import materialize

DIMENSIONS = 256

# Tag lists up to this length are paired without a shuffle; longer ones are tiled across tasks.
_SHORT_LIST = 64


def find_similar_tags(posts: DataFrame, top_k: int = 5) -> DataFrame:
    """Find alternatives for each tag; return ``tag, relation, place, similar_tag, similarity``.

    The ``substitute`` relation lists the ``top_k`` tags with the highest positive cosine
    similarity, regardless of frequency. The ``spelling`` relation links a canonical spelling with
    variants that differ in case, spaces or hyphens.
    """
    tags = materialize(build_tag_vectors(posts))
    neighbours = find_cosine_neighbours(
        tags.select(F.col("tag").alias("name"), "vector").dropna(), top_k
    )
    substitutes = neighbours.withColumnsRenamed({"name": "tag", "other": "similar_tag"})
    matches = substitutes.withColumn("relation", F.lit("substitute"))
    matches = matches.unionByName(
        _match_spelling_variants(tags).withColumn("relation", F.lit("spelling"))
    )
    return matches.select("tag", "relation", "place", "similar_tag", "similarity")


def build_tag_vectors(posts: DataFrame) -> DataFrame:
    """Return each tag's ``uses`` and unit ``vector``, which is null if no tag co-occurs with it.

    Each distinct tag list of a post is a separate context in which every pair of tags co-occurs.
    """
    distinct_tags = F.array_distinct(parse_tags(F.col("tags"))).alias("listed")
    tag_lists = posts.dropna(subset="tags").select("post_id", distinct_tags).distinct()
    tag_lists = materialize(
        tag_lists.select(F.monotonically_increasing_id().alias("list_id"), "listed")
    )
    occurrences = tag_lists.select(F.explode("listed").alias("tag"))
    pairs = symmetrize_edges(_cooccurrence_pairs(tag_lists))
    edges = materialize(pairs.groupBy("src", "dst").agg(F.count("*").alias("together")))
    total_weight = edges.agg(F.sum("together")).first()[0]
    degrees = edges.groupBy("src").sum("together")
    edges = lookup_join(edges, degrees.toDF("src", "src_degree"), ["src"])
    edges = lookup_join(edges, degrees.toDF("dst", "dst_degree"), ["dst"])

    pmi = F.log(
        F.col("together") / F.col("src_degree") / F.col("dst_degree") * total_weight
    )
    # Down-weight rare pairs: a single co-occurrence is weak evidence, even with a high PMI.
    weighted_pmi = pmi * F.log1p("together")
    sign = F.when(F.xxhash64("dst") < 0, -1).otherwise(1)
    dimension = F.pmod(F.hash("dst"), F.lit(DIMENSIONS))
    unit_vector = F.transform(
        F.sequence(F.lit(0), F.lit(DIMENSIONS - 1)),
        lambda index: F.zeroifnull(F.try_element_at("values", index)) / F.col("norm"),
    ).cast("array<float>")
    vectors = (
        edges.filter(pmi > 0)
        .groupBy(F.col("src").alias("tag"), dimension.alias("dimension"))
        .agg(F.sum(sign * weighted_pmi).alias("value"))
        .groupBy("tag")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("dimension", "value"))).alias(
                "values"
            ),
            F.sqrt(F.sum(F.col("value") ** 2)).alias("norm"),
        )
        .select("tag", F.when(F.col("norm") > 0, unit_vector).alias("vector"))
    )
    return (
        occurrences.groupBy("tag")
        .agg(F.count("*").alias("uses"))
        .join(vectors, "tag", "left")
    )


def _cooccurrence_pairs(tag_lists: DataFrame) -> DataFrame:
    """Return one ``src, dst`` row per unordered pair of tags in each list."""
    is_short = F.size("listed") <= _SHORT_LIST
    exploded = tag_lists.filter(is_short).select(
        "listed", F.posexplode("listed").alias("place", "tag")
    )
    later_tag = F.explode(F.slice("listed", F.col("place") + 2, F.size("listed")))
    members = tag_lists.filter(~is_short).select(
        "list_id", F.explode("listed").alias("tag")
    )
    tiled_pairs = generate_member_pairs(members, "list_id", "tag").filter(
        F.col("a") != F.col("b")
    )
    return (
        exploded.select("tag", later_tag)
        .union(tiled_pairs.select("a", "b"))
        .toDF("src", "dst")
    )


def _match_spelling_variants(tags: DataFrame) -> DataFrame:
    """Link variants to and from their canonical (most frequent) spelling, ranked by frequency."""
    normalized = tags.withColumn("folded", normalize_spelling(F.col("tag")))
    canonical = top_n_per_group(normalized, ["folded"], [F.desc("uses"), "tag"], 1)
    canonical = canonical.select("folded", "tag", "vector").toDF(
        "folded", "dst", "usual_vector"
    )
    cosine = _dot(F.col("vector"), F.col("usual_vector"))
    variants = (
        lookup_join(normalized, canonical, ["folded"])
        .filter(F.col("tag") != F.col("dst"))
        .select(F.col("tag").alias("src"), "dst", "uses", cosine.alias("similarity"))
    )
    edges = symmetrize_edges(variants).withColumnsRenamed(
        {"src": "tag", "dst": "similar_tag"}
    )
    return with_row_numbers(
        edges, ["tag"], [F.desc("uses"), "similar_tag"], "place"
    ).drop("uses")


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )
