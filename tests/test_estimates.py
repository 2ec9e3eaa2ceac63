"""Test that approximate queries stay within their documented error bounds."""

import bisect
import math
from collections import Counter

import pytest

from pedalpost.jobs.bike_sketches import add_daily_sketches, estimate_active_bikes
from pedalpost.plans.durations import approx_duration_quantiles
from pedalpost.plans.languages import sampled_language_counts
from pedalpost.plans.tags import approx_frequent_tags
from pedalpost.queries import durations, fleet, languages, tags
from pedalpost.queries.shared_sql import TAG_USES_SQL
from pedalpost.sources.languages import load_vocabulary
from pedalpost.sources.tables import load_table
from tests.support import run_sql, create_dataframe, sort_rows, collect_sorted_rows

MONTH = "strftime(start_date, '%Y-%m')"
DAY = "strftime(start_date, '%Y-%m-%d')"


def test_active_bikes(spark, data_dir):
    exact_counts_sql = f"""
        SELECT period, count(DISTINCT bike_id)
        FROM (SELECT bike_id, unnest([{DAY}, {MONTH}, 'all']) AS period FROM trips
              WHERE bike_id IS NOT NULL AND start_date IS NOT NULL)
        GROUP BY period"""
    estimated = dict(fleet.approx_bike_counts(spark, data_dir).collect())
    assert estimated == pytest.approx(
        dict(run_sql(data_dir, exact_counts_sql)), rel=0.03
    )


def test_reprocessing_trips_does_not_change_sketch_estimates(
    spark, messy_dir, tmp_path
):
    trips = load_table(spark, messy_dir, "trips")
    path = str(tmp_path / "sketches")
    add_daily_sketches(trips, path)
    initial_estimates = collect_sorted_rows(estimate_active_bikes(spark, path))
    add_daily_sketches(trips, path)
    assert collect_sorted_rows(estimate_active_bikes(spark, path)) == initial_estimates


def test_duration_quantiles(spark, data_dir):
    sorted_durations_sql = f"""
        SELECT period, list(duration ORDER BY duration)
        FROM (SELECT duration, unnest([{MONTH}, 'all']) AS period FROM trips
              WHERE duration IS NOT NULL AND start_date IS NOT NULL)
        GROUP BY period"""
    exact = dict(run_sql(data_dir, sorted_durations_sql))
    estimated = collect_sorted_rows(
        durations.approx_duration_quantiles(spark, data_dir)
    )
    assert [row[:2] for row in estimated] == [
        (period, len(exact[period])) for period in sorted(exact)
    ]
    for period, count, *values in estimated:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in exact[period]
            assert bisect.bisect_left(exact[period], value) <= math.ceil(
                (quantile + 0.002) * count
            )
            assert bisect.bisect_right(exact[period], value) >= math.floor(
                (quantile - 0.002) * count
            )


def test_duration_quantiles_with_multiple_merge_groups_beyond_sketch_capacity(spark):
    trips = spark.range(0, 200_000, numPartitions=7).selectExpr(
        "int(id) AS duration",
        "make_timestamp_ntz(2023, int(1 + id % 2), 1, 0, 0, 0) AS start_date",
    )
    estimated = collect_sorted_rows(
        approx_duration_quantiles(trips, sketches_per_merge=2)
    )
    expected_counts = [("2023-01", 100_000), ("2023-02", 100_000), ("all", 200_000)]
    assert [row[:2] for row in estimated] == expected_counts
    for row in estimated:
        assert row[2:] == pytest.approx((100_000, 180_000, 198_000), abs=400)


def check_frequent_tags(estimated: dict, exact: dict):
    total = sum(exact.values())
    assert {
        tag for tag, count in exact.items() if count >= 0.005 * total
    } <= estimated.keys()
    for tag, count in estimated.items():
        assert exact[tag] >= 0.004 * total
        assert abs(count - exact[tag]) <= 0.00025 * total


def test_frequent_tags(spark, data_dir):
    estimated = dict(tags.approx_frequent_tags(spark, data_dir).collect())
    check_frequent_tags(estimated, dict(run_sql(data_dir, TAG_USES_SQL)))


def test_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark):
    exact = Counter({"hot": 33_000, "just in": 500, "just out": 399})
    exact.update(f"rare{number}" for number in range(100_000 - exact.total()))
    posts = create_dataframe(
        spark, "tags string", [(f"<{tag}>",) for tag in exact.elements()]
    )
    check_frequent_tags(
        dict(approx_frequent_tags(posts.repartition(3)).collect()), exact
    )


def test_sampled_language_counts(spark, data_dir):
    def roll_up_counts(rows):
        counts = Counter()
        for year, language, count in rows:
            counts.update({(year, language): count, language: count, None: count})
        return counts

    exact = roll_up_counts(run_sql(data_dir, languages.LANGUAGE_COUNTS_SQL))
    estimated = roll_up_counts(
        languages.sampled_language_counts(spark, data_dir).collect()
    )
    assert estimated.keys() <= exact.keys()
    assert all(
        abs(estimated[key] - n) <= 30 + 15 * math.sqrt(n) for key, n in exact.items()
    )


def test_sampling_respects_rate_and_seed(spark, messy_dir):
    def get_sampled_counts(rate, seed):
        posts = load_table(spark, messy_dir, "posts")
        vocabulary = load_vocabulary(spark, messy_dir)
        return collect_sorted_rows(
            sampled_language_counts(posts, vocabulary, rate, seed)
        )

    assert get_sampled_counts(1, seed=1) == sort_rows(
        run_sql(messy_dir, languages.LANGUAGE_COUNTS_SQL)
    )
    assert (
        get_sampled_counts(0.5, seed=1)
        == get_sampled_counts(0.5, seed=1)
        != get_sampled_counts(0.5, seed=2)
    )
