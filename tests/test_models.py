"""The models return the expected rows and outperform naive baselines on held-out data."""

import itertools
import math
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pedalpost.models.customers import score_customers
from pedalpost.models.demand_forecast import forecast_held_out_demand
from pedalpost.models.post_language import predict_languages
from pedalpost.models.ride_time import predict_held_out_durations
from pedalpost.models.tag_vectors import (
    DIMENSIONS,
    find_similar_tags,
    build_tag_vectors,
)
from pedalpost.models.usage_profiles import cluster_terminals
from pedalpost.operators.neighbours import find_cosine_neighbours
from pedalpost.queries import models
from pedalpost.queries.shared_sql import (
    LANDMARKS_SQL,
    TAG_SQL,
    VOCABULARY_SQL,
    YEAR_SQL,
)
from pedalpost.sources.tables import load_table, load_tables
from pedalpost.workspace import materialize
from tests.support import (
    run_sql,
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
    count_shuffled_rows,
)

POSTS_SCHEMA = "post_id bigint, creation_date string, tags string"
TRIP_STARTS_SCHEMA = "start_terminal int, start_date timestamp_ntz"
HOLDOUT_PREDICATE = "start_date::DATE > max(start_date::DATE) OVER () - 28"


def test_trip_duration_model(spark, data_dir, sample_dir):
    valid_trips_sql = "FROM trips WHERE start_date IS NOT NULL AND duration > 0"
    trips = run_sql(
        data_dir, f"SELECT trip_id, duration, {HOLDOUT_PREDICATE} {valid_trips_sql}"
    )
    result = collect_sorted_rows(models.trip_duration_model(spark, data_dir))
    assert [row[:2] for row in result] == sort_rows(
        trip[:2] for trip in trips if trip[2]
    )
    assert all(0 < predicted < math.inf for _, _, predicted in result)
    if data_dir == sample_dir:
        train_median = np.median(
            [duration for _, duration, held_out in trips if not held_out]
        )
        _, actual, predicted = np.array(result).T
        assert (
            np.abs(predicted - actual).mean()
            < 0.7 * np.abs(train_median - actual).mean()
        )


def test_duration_predictions_ignore_held_out_labels(spark, messy_dir):
    trips, stations = load_tables(spark, messy_dir, "trips", "stations")
    is_recent = (F.month("start_date") == 3) & (F.col("duration") > 0)
    modified_trips = trips.withColumn(
        "duration", F.when(is_recent, 1).otherwise(F.col("duration"))
    )
    before, after = (
        collect_sorted_rows(predict_held_out_durations(df, stations).drop("duration"))
        for df in (trips, modified_trips)
    )
    np.testing.assert_allclose(after, before)


def test_customer_scores(spark, data_dir, sample_dir):
    expected_sql = f"""
        SELECT trip_id, CASE lower(subscription_type) WHEN 'customer' THEN true
                                                      WHEN 'subscriber' THEN false END AS label
        FROM trips WHERE start_date IS NOT NULL QUALIFY {HOLDOUT_PREDICATE} OR label IS NULL"""
    result = collect_sorted_rows(models.subscriber_classifier(spark, data_dir))
    assert [row[:2] for row in result] == sort_rows(run_sql(data_dir, expected_sql))
    assert all(0 <= score <= 1 for _, _, score in result)
    if data_dir == sample_dir:
        customer_scores = np.array(
            [score for _, label, score in result if label is True]
        )
        subscriber_scores = np.array(
            [score for _, label, score in result if label is False]
        )
        assert (customer_scores[:, None] > subscriber_scores).mean() > 0.8


def test_customer_scores_are_zero_without_positive_labels(spark, messy_dir):
    trips = load_table(spark, messy_dir, "trips")
    scores = score_customers(trips.withColumn("subscription_type", F.lit("Subscriber")))
    assert collect_sorted_rows(scores.select("score").distinct()) == [(0.0,)]


def test_terminal_clusters(spark, data_dir, sample_dir):
    trip_starts = pd.DataFrame(
        run_sql(
            data_dir,
            "SELECT start_terminal t, hour(start_date) h FROM trips WHERE t + h >= 0",
        )
    )
    counts = pd.crosstab(trip_starts[0], trip_starts[1])
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    result = collect_sorted_rows(models.station_usage_clusters(spark, data_dir))
    assert [row[:2] for row in result] == list(counts.sum(axis=1).items())

    cluster_ids = np.array([row[2] for row in result])
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(3)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        [row[3] for row in result], distances.min(axis=1), atol=1e-12
    )
    if data_dir == sample_dir:
        total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
        assert (distances.min(axis=1) ** 2).sum() < 0.5 * total_sum_of_squares


def test_single_terminal_forms_one_cluster(spark):
    trips = create_dataframe(spark, TRIP_STARTS_SCHEMA, [(5, datetime(2023, 1, 1))])
    assert collect_sorted_rows(cluster_terminals(trips)) == [(5, 1, 0, 0.0)]


def test_demand_forecast(spark, data_dir, sample_dir):
    trip_starts_sql = f"""
        SELECT landmark, start_date::DATE
        FROM trips JOIN ({LANDMARKS_SQL}) ON station_id = start_terminal
        WHERE start_date IS NOT NULL"""
    daily_counts = Counter(run_sql(data_dir, trip_starts_sql))
    holdout_start = max(day for _, day in daily_counts) - timedelta(27)
    landmarks = sorted(
        {landmark for landmark, day in daily_counts if day < holdout_start}
    )
    expected_keys = [
        (landmark, holdout_start + timedelta(offset))
        for landmark in landmarks
        for offset in range(28)
    ]
    result = collect_sorted_rows(models.landmark_demand_forecast(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*key, daily_counts[key]) for key in expected_keys
    ]
    assert all(0 <= row[3] < math.inf for row in result)
    if data_dir == sample_dir:
        seasonal_naive_error = sum(
            abs(
                daily_counts[
                    landmark,
                    holdout_start + timedelta((day - holdout_start).days % 7 - 7),
                ]
                - actual
            )
            for landmark, day, actual, _ in result
        )
        assert sum(abs(row[3] - row[2]) for row in result) < 0.8 * seasonal_naive_error


def test_constant_demand_yields_constant_forecast(spark):
    trip_starts = [
        (1, datetime(2023, 1, 1, 9) + timedelta(day)) for day in range(70)
    ] * 3
    trips = create_dataframe(spark, TRIP_STARTS_SCHEMA, trip_starts)
    stations = create_dataframe(
        spark, "station_id int, landmark string", [(1, "North")]
    )
    forecasts = [
        row.forecast for row in forecast_held_out_demand(trips, stations).collect()
    ]
    assert forecasts == pytest.approx([3.0] * 28)


def test_post_languages(spark, data_dir, sample_dir):
    post_labels_sql = f"""
        WITH dated AS (SELECT *, {YEAR_SQL} AS year
                       FROM posts WHERE year IS NOT NULL AND tags IS NOT NULL),
        sets AS (SELECT *, tag IN ({VOCABULARY_SQL}) AS listed
                 FROM (SELECT DISTINCT post_id, {TAG_SQL} AS tag FROM dated))
        SELECT post_id, min(tag) FILTER (listed), min(year) FROM sets JOIN dated USING (post_id)
        GROUP BY post_id HAVING count(DISTINCT tag) FILTER (listed) <= 1 AND NOT bool_and(listed)"""
    posts = run_sql(data_dir, post_labels_sql)
    holdout_year = max(year for _, _, year in posts)
    train_label_counts = Counter(
        language for _, language, year in posts if language and year < holdout_year
    )
    result = collect_sorted_rows(models.post_language_classifier(spark, data_dir))
    assert [row[:2] for row in result] == sort_rows(
        (post_id, label)
        for post_id, label, year in posts
        if not label or year == holdout_year
    )
    assert {predicted for _, _, predicted in result} <= train_label_counts.keys()
    if data_dir == sample_dir:
        actual, predicted = np.array([row[1:] for row in result if row[1]]).T
        assert (predicted == actual).mean() > (
            actual == train_label_counts.most_common(1)[0][0]
        ).mean() + 0.3


def test_common_tag_does_not_inflate_shuffled_row_count(spark):
    languages = [f"language{i:03d}" for i in range(100)]
    rows = [
        (-n, "2010", f"<{language}><common>")
        for n, language in enumerate([*languages, languages[7]], 1)
    ]
    rows += [(n, "2011", "<common>") for n in range(1000)]
    posts = create_dataframe(spark, POSTS_SCHEMA, rows)
    vocabulary = create_dataframe(spark, "language string", zip(languages))
    result = []
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: result.extend(
            collect_sorted_rows(predict_languages(posts, vocabulary))
        ),
    )
    assert result == [(n, None, languages[7]) for n in range(1000)]
    assert shuffled_rows < 15 * len(rows)


@pytest.mark.parametrize("broadcast_rows", [0, 2, 100])
def test_predictions_combine_broadcast_and_joined_tags(cluster, broadcast_rows):
    train_tags = (
        ["<c><x>"] * 4 + ["<go><x>"] * 3 + ["<go><y>"] * 3 + ["<r><y>"] * 4 + ["<r><z>"]
    )
    holdout_tags = ["<x>", "<y>", "<x><y>", "<x><new>", "<new>", "<c><z>"]
    rows = [(-n, "2010", tags) for n, tags in enumerate(train_tags + ["<c><w>"], 1)]
    rows += [(n, "2011", tags) for n, tags in enumerate(holdout_tags)]
    vocabulary = create_dataframe(cluster, "language string", [("c",), ("go",), ("r",)])
    result = predict_languages(
        create_dataframe(cluster, POSTS_SCHEMA, rows), vocabulary, broadcast_rows
    )
    assert [row[2] for row in collect_sorted_rows(result)] == [
        "c",
        "r",
        "go",
        "c",
        "go",
        "r",
    ]


def test_tags_with_same_cooccurring_tags_are_substitutes(spark):
    tag_lists = [
        *(
            f"<{db}><{topic}>"
            for db in ("pg-sql", "pg-sql", "mysql")
            for topic in ("join", "key")
        ),
        *(f"<{ui}><{topic}>" for ui in ("react", "vue") for topic in ("css", "dom")),
        "<PG SQL>",
        "<hermit>",
        None,
    ]
    result = collect_sorted_rows(
        find_similar_tags(
            create_dataframe(spark, "post_id int, tags string", enumerate(tag_lists))
        )
    )
    top_matches = {
        (tag, relation): similar_tag
        for tag, relation, rank, similar_tag, _ in result
        if rank == 1
    }
    assert top_matches["mysql", "substitute"] == "pg-sql"
    assert top_matches["react", "substitute"] == "vue"
    assert (top_matches["PG SQL", "spelling"], top_matches["pg-sql", "spelling"]) == (
        "pg-sql",
        "PG SQL",
    )
    assert all(
        tag not in (similar_tag, "hermit") for tag, _, _, similar_tag, _ in result
    )


def test_tag_vectors_count_all_cooccurrences_regardless_of_distance(spark):
    spans = [
        (0, 2),
        (1, 10),
        (5, 30),
        (20, 64),
        (50, 65),
        (100, 300),
        (100, 70),
        (395, 12),
    ]
    tag_lists = [[f"t{i}" for i in range(start, start + size)] for start, size in spans]
    pair_counts = Counter(
        pair for tags in tag_lists for pair in itertools.permutations(tags, 2)
    )
    degrees = Counter(tag for tag, _ in pair_counts.elements())
    total_pairs = pair_counts.total()

    rows = [(i // 2, f"<{'><'.join(tags)}>") for i, tags in enumerate(tag_lists)]
    vectors = build_tag_vectors(
        create_dataframe(spark, "post_id int, tags string", rows)
    )
    result = vectors.select("tag", "vector", F.hash("tag"), F.xxhash64("tag")).collect()
    hashed_features = {
        tag: (index_hash % DIMENSIONS, -1 if sign_hash < 0 else 1)
        for tag, _, index_hash, sign_hash in result
    }
    expected = {tag: np.zeros(DIMENSIONS) for tag in degrees}
    for (tag, context_tag), count in pair_counts.items():
        ppmi = max(
            math.log(count * total_pairs / degrees[tag] / degrees[context_tag]), 0
        )
        dimension, sign = hashed_features[context_tag]
        expected[tag][dimension] += sign * ppmi * math.log1p(count)
    for tag, vector, *_ in result:
        np.testing.assert_allclose(
            vector, expected[tag] / np.linalg.norm(expected[tag]), atol=1e-6
        )


def test_cosine_neighbours_have_high_recall_against_brute_force(spark, sample_dir):
    tags_df = materialize(
        build_tag_vectors(load_table(spark, sample_dir, "posts")).dropna()
    )
    tags_pdf = tags_df.toArrow().to_pandas().set_index("tag")
    vectors = np.stack(tags_pdf["vector"])
    similarities = pd.DataFrame(
        vectors @ vectors.T * (1 - np.eye(len(tags_pdf))),
        tags_pdf.index,
        tags_pdf.index,
    )
    top3_thresholds = pd.Series(np.sort(similarities.to_numpy())[:, -3], tags_pdf.index)

    # Scale leaf_size down so a leaf holds as small a fraction of the tags as the default does of 20,000.
    result = find_cosine_neighbours(
        tags_df.withColumnRenamed("tag", "name"), 3, leaf_size=len(tags_pdf) // 20
    )
    result = result.toArrow().to_pandas()
    exact_similarities = [
        similarities.at[tag, neighbour]
        for tag, neighbour in zip(result["name"], result["other"])
    ]
    np.testing.assert_allclose(result["similarity"], exact_similarities, atol=1e-5)
    assert (
        exact_similarities >= top3_thresholds[result["name"]] - 1e-5
    ).sum() >= 0.9 * 3 * len(tags_pdf)


def test_rare_tags_can_be_mutual_nearest_neighbours(spark):
    common_df = spark.range(30_000).selectExpr(
        "id", "concat('<a', id % 7, '><b', id % 11, '>')"
    )
    rare_df = create_dataframe(
        spark, "post_id bigint, tags string", [(-1, "<x><a1><b1>"), (-2, "<y><a1><b1>")]
    )
    top_matches = find_similar_tags(rare_df.union(common_df)).where(
        "place = 1 AND tag IN ('x', 'y')"
    )
    assert collect_sorted_rows(top_matches.select("tag", "similar_tag")) == [
        ("x", "y"),
        ("y", "x"),
    ]
