"""Tests for physical plan properties that matter at scale but are not visible in small results."""

import re
from datetime import datetime, timedelta

import pytest

from pedalpost.queries import files, fleet, languages, loads, reports, tags
from pedalpost.queries.demand import ridership_rollup
from pedalpost.session import settings
from tests.support import get_final_plan, count_shuffled_rows, write_tables

FLEET_TRIP_COUNT = 4000


@pytest.fixture
def plan_of(spark, messy_dir):
    def get_plan(query):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return get_final_plan(query(spark, messy_dir))

    return get_plan


@pytest.fixture
def fleet_dir(tmp_path):
    """Return a data directory with trips distributed evenly across 40 bikes."""
    start_times = (
        datetime(2023, 1, 1) + timedelta(minutes=n) for n in range(FLEET_TRIP_COUNT)
    )
    trips = [
        (n, 60, time, "A", 1, time, "B", 2, n % 40, "", "z")
        for n, time in enumerate(start_times)
    ]
    return write_tables(tmp_path, trips=trips)


def test_language_report_parses_each_post_once_in_jvm(plan_of):
    plan = plan_of(reports.language_report)
    assert plan.count("from_xml(") == 1
    assert "Python" not in plan
    assert re.search(r"partial_count.*\n.*BroadcastHashJoin \[tag.*LeftSemi", plan)


def test_tags_are_aggregated_before_join_when_vocabulary_is_not_broadcast(
    cluster, plan_of
):
    plan = plan_of(languages.language_counts)
    assert plan.index("SortMergeJoin") < plan.index("partial_count")


@pytest.mark.parametrize(
    "query", [files.read_trips, files.trim_lines, loads.upsert_trips]
)
def test_bulk_rows_are_not_shuffled(plan_of, query):
    assert not re.search(r"\bExchange ", plan_of(query))


def test_line_numbering_shuffles_only_block_metadata(plan_of):
    post_read_plan, pre_read_plan = plan_of(files.numbered_lines).split("MapInArrow")
    assert not re.search(r"\bExchange ", post_read_plan)
    assert len(re.findall(r"\bExchange ", pre_read_plan)) == 1


def test_tag_sketches_are_merged_in_two_levels(plan_of):
    exchanges = re.findall(r"\bExchange (\w+)", plan_of(tags.approx_frequent_tags))
    assert exchanges == ["SinglePartition", "hashpartitioning"]


def test_read_trips_splits_each_line_once(plan_of):
    assert plan_of(files.read_trips).count("split(") == 1


def test_top_bike_prunes_columns_and_avoids_full_sort(plan_of):
    plan = plan_of(fleet.top_bike)
    assert "ReadSchema: struct<duration:int,bike_id:bigint>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "Sort " not in plan


def test_report_from_export_prunes_year_partitions(plan_of):
    plan = plan_of(languages.language_report_from_export)
    assert re.search(r"PartitionFilters: \[[^]]*>= 2010[^]]*<= 2020", plan)


def test_top_bikes_by_month_applies_group_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of(fleet.top_bikes_by_month)


def test_rollup_levels_share_one_scan(plan_of):
    assert plan_of(ridership_rollup).count("trips.parquet") == 1


def test_itineraries_are_not_sliced_without_skew(spark, fleet_dir):
    shuffled_rows = count_shuffled_rows(
        spark, lambda: fleet.bike_itineraries(spark, fleet_dir).collect()
    )
    assert shuffled_rows < 2.1 * FLEET_TRIP_COUNT


@pytest.mark.parametrize("query", [fleet.bike_relocations, fleet.bike_itineraries])
def test_unskewed_trips_are_sorted_and_deduplicated_in_one_shuffle(
    spark, fleet_dir, query
):
    assert (
        count_shuffled_rows(spark, lambda: query(spark, fleet_dir).collect())
        < 1.1 * FLEET_TRIP_COUNT
    )
