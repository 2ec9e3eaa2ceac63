"""Streaming jobs handle late-arriving rows and restart without data loss or duplicates.

The malformed lines and the failures in these tests are synthetic.
"""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pedalpost.sinks.keyed_table import KeyedTable
from pedalpost.sources.lines import stream_lines
from pedalpost.sources.tables import table_schema
from pedalpost.streaming import bikes, demand, intake, posts, turnarounds
from pedalpost.streaming.runs import process_available_data, stream_table
from tests.support import (
    create_dataframe,
    make_post_line,
    collect_sorted_rows,
    count_scanned_rows,
    count_shuffled_rows,
    make_trip_line,
    write_files,
)

MINUTES_PER_WEEK = 7 * 24 * 60


def at(minute):
    return datetime(2023, 3, 12, 1) + timedelta(minutes=minute)


def make_trip(trip_id, start, end, duration=60, terminal=1):
    return (
        trip_id,
        duration,
        at(start),
        "A",
        terminal,
        at(end),
        "A",
        terminal,
        7,
        "Customer",
        "z",
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def deliver(spark, tmp_path):
    """Append trips to the source directory and return a streaming DataFrame that reads it."""

    def append_trips(*trips):
        source_dir = str(tmp_path / "inbox")
        if trips:
            create_dataframe(spark, table_schema("trips"), trips).coalesce(
                1
            ).write.parquet(source_dir, "append")
        return stream_table(spark, source_dir, "trips")

    return append_trips


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Run a streaming query that fails after writing its table but before committing the batch."""
    original_merge = KeyedTable.merge

    def merge_then_fail(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise OSError("power cut")

    def run_with_failure(writer):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(KeyedTable, "merge", merge_then_fail)
            process_available_data(writer)

    return run_with_failure


def test_heavy_user_is_removed_after_duration_correction(
    spark, target, deliver, crash_after_writing
):
    table = demand.heavy_user_table(spark, target)
    crash_after_writing(
        demand.maintain_heavy_users(deliver(make_trip(1, 0, 1, 10_801)), table)
    )
    process_available_data(demand.maintain_heavy_users(deliver(), table))
    assert collect_sorted_rows(table.read()) == [("z", 10_801)]
    process_available_data(
        demand.maintain_heavy_users(deliver(make_trip(2, 0, 1, -1)), table)
    )
    assert collect_sorted_rows(table.read()) == []


def test_departure_counts_are_idempotent_on_batch_retry(
    spark, target, deliver, crash_after_writing
):
    table = demand.departure_table(spark, target)
    stations_df = create_dataframe(
        spark, "station_id bigint, landmark string", [(1, "North"), (1, "South")]
    )
    crash_after_writing(
        demand.maintain_departures(deliver(make_trip(1, 60, 61)), stations_df, table)
    )
    late_trips_df = deliver(make_trip(2, 119, 120), make_trip(3, 59, 60, terminal=2))
    process_available_data(
        demand.maintain_departures(late_trips_df, stations_df, table)
    )
    assert collect_sorted_rows(table.read()) == [
        ("North", at(60), 2),
        ("unknown", at(0), 1),
    ]


def test_out_of_order_trip_does_not_overwrite_latest_bike_position(
    spark, target, deliver
):
    table = bikes.position_table(spark, target)
    process_available_data(
        bikes.maintain_positions(deliver(make_trip(1, 50, 60, terminal=5)), table)
    )
    process_available_data(
        bikes.maintain_positions(deliver(make_trip(2, 0, 10, terminal=6)), table)
    )
    assert collect_sorted_rows(table.read()) == [(7, 5, at(60), 1)]


def test_late_trip_merges_two_sessions(spark, target, deliver, crash_after_writing):
    table = bikes.session_table(spark, target)
    initial_trips_df = deliver(
        make_trip(1, 0, 10), make_trip(2, 40, 50), make_trip(3, 200, 210)
    )
    process_available_data(bikes.maintain_sessions(initial_trips_df, table))
    assert table.read().count() == 3
    crash_after_writing(bikes.maintain_sessions(deliver(make_trip(4, -5, 11)), table))
    process_available_data(bikes.maintain_sessions(deliver(), table))
    assert collect_sorted_rows(bikes.read_sessions(table)) == [
        (7, at(-5), at(50), 3),
        (7, at(200), at(210), 1),
    ]


def test_turnaround_is_appended_once_regardless_of_arrival_order(
    spark, target, deliver
):
    departures = [make_trip(2, 25, 100), make_trip(3, 26, 100), make_trip(4, 9, 100)]
    process_available_data(turnarounds.append_turnarounds(deliver(*departures), target))
    process_available_data(
        turnarounds.append_turnarounds(deliver(make_trip(1, 0, 10)), target)
    )
    process_available_data(
        turnarounds.append_turnarounds(
            deliver(make_trip(2, 24, 100), make_trip(5, 10, 100)), target
        )
    )
    assert collect_sorted_rows(turnarounds.read_turnarounds(spark, target)) == [
        (7, 1, 1, 2),
        (7, 1, 1, 5),
    ]


def test_batch_shuffles_history_once_and_only_for_affected_weeks(
    spark, target, deliver
):
    def run_and_count_shuffled_rows(*trips):
        writer = turnarounds.append_turnarounds(deliver(*trips), target)
        return count_shuffled_rows(spark, lambda: process_available_data(writer))

    run_and_count_shuffled_rows(*(make_trip(n, 0, 5, terminal=n) for n in range(250)))
    run_and_count_shuffled_rows(
        *(
            make_trip(
                n,
                n // 500 * MINUTES_PER_WEEK,
                n // 500 * MINUTES_PER_WEEK + 5,
                terminal=n,
            )
            for n in range(250, 1000)
        )
    )
    weekly_event_count = 2 * 500
    assert (
        run_and_count_shuffled_rows(make_trip(1000, 10, 20, terminal=3))
        < 1.1 * weekly_event_count
    )
    assert collect_sorted_rows(turnarounds.read_turnarounds(spark, target)) == [
        (7, 3, 3, 1000)
    ]


def test_batch_scans_history_once_for_returns_and_departures(spark, target, deliver):
    def run_and_count_scanned_rows(*trips):
        writer = turnarounds.append_turnarounds(deliver(*trips), target)
        return count_scanned_rows(spark, lambda: process_available_data(writer))

    run_and_count_scanned_rows(*(make_trip(n, 0, 5, terminal=n) for n in range(500)))
    stored_event_count = 2 * 500
    assert (
        stored_event_count
        <= run_and_count_scanned_rows(make_trip(500, 10, 20, terminal=3))
        < 1.1 * stored_event_count
    )
    assert collect_sorted_rows(turnarounds.read_turnarounds(spark, target)) == [
        (7, 3, 3, 500)
    ]


def test_finds_all_turnarounds_in_skewed_time_window(spark, target, deliver):
    few_ids, many_ids = range(2), range(10, 2510)
    trips, expected = [], []
    for terminal, return_ids, departure_ids in [
        (1, few_ids, many_ids),
        (2, many_ids, few_ids),
    ]:
        trips += [make_trip(n, -100, 5, terminal=terminal) for n in return_ids]
        trips += [make_trip(n, 10, 200, terminal=terminal) for n in departure_ids]
        expected += [
            (7, terminal, return_id, departure_id)
            for return_id in return_ids
            for departure_id in departure_ids
        ]
    process_available_data(
        turnarounds.append_turnarounds(deliver(*trips, *trips), target)
    )
    assert collect_sorted_rows(turnarounds.read_turnarounds(spark, target)) == expected


def test_duplicate_trips_match_once_after_failure_between_history_and_match_writes(
    spark, target, deliver, crash_after_writing
):
    process_available_data(
        turnarounds.append_turnarounds(deliver(*[make_trip(1, 0, 55)] * 50), target)
    )
    crash_after_writing(
        turnarounds.append_turnarounds(deliver(*[make_trip(2, 70, 80)] * 50), target)
    )
    process_available_data(
        turnarounds.append_turnarounds(deliver(make_trip(1, 0, 55)), target)
    )
    assert collect_sorted_rows(turnarounds.read_turnarounds(spark, target)) == [
        (7, 1, 1, 2)
    ]


def test_upsert_prefers_last_file_by_name_regardless_of_arrival_order(
    spark, tmp_path, target, crash_after_writing
):
    table = intake.ingested_trip_table(spark, target)
    source_dir = write_files(
        tmp_path / "inbox",
        {"2.csv": [make_trip_line(1, 20), make_trip_line(1, 21), "x"]},
    )
    crash_after_writing(intake.maintain_trips(stream_lines(spark, source_dir), table))
    write_files(
        tmp_path / "inbox", {"1.csv": [make_trip_line(1, 10), make_trip_line(2, 10)]}
    )
    process_available_data(
        intake.maintain_trips(stream_lines(spark, source_dir), table)
    )
    assert collect_sorted_rows(table.read().select("trip_id", "duration")) == [
        (1, 21),
        (2, 10),
    ]
    assert collect_sorted_rows(intake.read_quarantine(table)) == [
        ("2.csv", "x", "short_row")
    ]


def test_each_dump_file_is_exported_once(spark, tmp_path, target):
    for files in (
        {"b.xml": [make_post_line(1, 2011, "<x>"), "<row"]},
        {},
        {"a.xml": ["<posts>"]},
    ):
        source_dir = write_files(tmp_path / "inbox", files)
        process_available_data(
            posts.append_post_tags(stream_lines(spark, source_dir), target)
        )
        assert collect_sorted_rows(posts.read_post_tags(spark, target)) == [
            ("b.xml", 2011, "x")
        ]


def test_session_merges_trips_from_any_week_it_spans(spark, target, deliver):
    table = bikes.session_table(spark, target)
    process_available_data(
        bikes.maintain_sessions(deliver(make_trip(1, 0, 3 * MINUTES_PER_WEEK)), table)
    )
    process_available_data(
        bikes.maintain_sessions(
            deliver(make_trip(2, 3 * MINUTES_PER_WEEK + 29, 4 * MINUTES_PER_WEEK)),
            table,
        )
    )
    process_available_data(
        bikes.maintain_sessions(deliver(make_trip(3, -MINUTES_PER_WEEK, 0)), table)
    )
    process_available_data(
        bikes.maintain_sessions(
            deliver(make_trip(4, 2 * MINUTES_PER_WEEK, 2 * MINUTES_PER_WEEK)), table
        )
    )
    assert collect_sorted_rows(bikes.read_sessions(table)) == [
        (7, at(-MINUTES_PER_WEEK), at(4 * MINUTES_PER_WEEK), 4)
    ]


@pytest.mark.parametrize("job", ["departures", "sessions", "turnarounds", "intake"])
def test_late_row_reads_only_affected_partitions(
    spark, tmp_path, target, deliver, monkeypatch, job
):
    def run_job(*trips):
        if job == "intake":
            lines_by_file = {
                f"{len(trips)}.csv": [make_trip_line(trip[0], 60) for trip in trips]
            }
            lines_df = stream_lines(
                spark, write_files(tmp_path / "files", lines_by_file)
            )
            process_available_data(
                intake.maintain_trips(
                    lines_df, intake.ingested_trip_table(spark, target)
                )
            )
        elif job == "departures":
            stations_df = create_dataframe(
                spark, "station_id bigint, landmark string", []
            )
            table = demand.departure_table(spark, target)
            process_available_data(
                demand.maintain_departures(deliver(*trips), stations_df, table)
            )
        elif job == "sessions":
            process_available_data(
                bikes.maintain_sessions(
                    deliver(*trips), bikes.session_table(spark, target)
                )
            )
        else:
            process_available_data(
                turnarounds.append_turnarounds(deliver(*trips), target)
            )

    def read_and_record_partitions(table, partitions=None):
        df = original_read(table, partitions)
        partitions_per_read.append(
            {re.search(r"_part=\d+", path)[0] for path in df.inputFiles()}
        )
        return df

    run_job(
        *(
            make_trip(
                n * 10**8 + k, n * MINUTES_PER_WEEK + 5 * k, n * MINUTES_PER_WEEK + 5
            )
            for n in range(6)
            for k in (0, 1)
        )
    )
    original_read = KeyedTable.read
    partitions_per_read = []
    monkeypatch.setattr(KeyedTable, "read", read_and_record_partitions)
    run_job(
        make_trip(2 * 10**8 + 2, 2 * MINUTES_PER_WEEK + 9, 2 * MINUTES_PER_WEEK + 99)
    )
    assert partitions_per_read and all(
        len(partitions) == 1 for partitions in partitions_per_read
    )
