"""Table loads are idempotent and recover from interrupted writes.

The malformed lines and the failures in these tests are synthetic.
"""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pedalpost import filesystem
from pedalpost.jobs import station_register, tag_tables, trip_loads
from pedalpost.sinks.commits import commits, new_commit
from pedalpost.sinks.keyed_table import KeyedTable
from pedalpost.sources.tables import table_schema
from tests.support import (
    create_dataframe,
    make_post_line,
    collect_sorted_rows,
    make_trip_line,
    write_files,
)

KEY_VALUE_SCHEMA = "key int, value string"


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a runner that interrupts a job between writing its data and its commit marker."""

    def interrupt(*_):
        raise KeyboardInterrupt

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(filesystem, "create_marker", interrupt)
            job(*args)

    return run


def test_commits_are_listed_newest_first(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pedalpost.sinks.commits._MARKERS_PER_FOLDER", 5)
    for _ in range(12):
        with new_commit(spark, str(tmp_path), "load"):
            pass
    assert [commit.number for commit in commits(spark, str(tmp_path))] == list(
        range(12, 0, -1)
    )


@pytest.mark.parametrize(
    ("compact_after", "partition"), [(2, None), (32, None), (1, "key"), (2, "key")]
)
def test_merge_upserts_and_deletes_by_key(spark, tmp_path, compact_after, partition):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after, partition
    )
    assert collect_sorted_rows(table.read()) == []
    table.seed(
        create_dataframe(
            spark,
            KEY_VALUE_SCHEMA,
            [(1, "a"), (1, "b"), (2, "a"), (3, None), (3, None)],
        )
    )
    table.seed(create_dataframe(spark, KEY_VALUE_SCHEMA, [(9, "ignored")]))
    snapshot_df = table.read()
    table.merge(
        create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "c"), (4, "a"), (5, "a")])
    )
    table.merge(
        create_dataframe(spark, KEY_VALUE_SCHEMA, [(2, None), (4, None)]),
        deleted=F.isnull("value"),
    )
    table.merge(create_dataframe(spark, KEY_VALUE_SCHEMA, [(4, "b"), (4, "b")]))
    assert collect_sorted_rows(table.read()) == [
        (1, "c"),
        (3, None),
        (3, None),
        (4, "b"),
        (4, "b"),
        (5, "a"),
    ]
    assert snapshot_df.count() == 5


def test_compaction_rewrites_only_modified_partitions_and_reports_obsolete_folders(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        compact_after=2,
        partition="key",
    )
    table.seed(create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "a")]))
    unmodified_files = table.read([2]).inputFiles()
    for value in "bc":
        table.merge(create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, value)]))
    assert table.read([2]).inputFiles() == unmodified_files
    assert collect_sorted_rows(table.read()) == [(1, "c"), (2, "a")]

    obsolete_folders = table.obsolete_folders()
    active_files = table.read().inputFiles()
    assert (len(obsolete_folders), len(active_files)) == (3, 2)
    assert not any(
        folder in path for folder in obsolete_folders for path in active_files
    )


def test_merge_skips_replayed_batch_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=1)
    table.merge(create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "first")]), batch_id=0)
    table.merge(create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "retry")]), batch_id=0)
    assert collect_sorted_rows(table.read()) == [(1, "first")]


def test_interrupted_upsert_preserves_data_and_completes_on_retry(
    spark, tmp_path, stop_before_commit
):
    files = {
        "1.csv": [make_trip_line(1, 10), make_trip_line(2, 20)],
        "2.csv": [make_trip_line(2, 21), "2,bad"],
    }
    input_dir = write_files(tmp_path / "inbox", files)
    table = trip_loads.open_trip_table(spark, str(tmp_path / "table"))

    def read_durations():
        return collect_sorted_rows(table.read().select("trip_id", "duration"))

    trip_loads.upsert_trips(table, f"{input_dir}/1.csv")
    stop_before_commit(trip_loads.upsert_trips, table, f"{input_dir}/2.csv")
    assert read_durations() == [(1, 10), (2, 20)]
    trip_loads.upsert_trips(table, f"{input_dir}/2.csv")
    assert read_durations() == [(1, 10), (2, 21)]
    trip_loads.upsert_trips(table, input_dir)
    assert read_durations() == [(1, 10), (2, 21)]


def test_restarted_load_ingests_each_file_exactly_once(
    spark, tmp_path, stop_before_commit
):
    files = {
        "a.csv": [make_trip_line(1, 10)] * 2,
        "b [1].csv": ["", make_trip_line(2, 5)],
        "empty.csv": [],
    }
    input_dir = write_files(tmp_path / "inbox", files)
    target_dir = str(tmp_path / "table")
    assert trip_loads.load_new_files(spark, input_dir, target_dir, max_files=1) == [
        "a.csv"
    ]
    stop_before_commit(trip_loads.load_new_files, spark, input_dir, target_dir)
    assert trip_loads.load_new_files(spark, input_dir, target_dir, None, 1) == [
        "b [1].csv",
        "empty.csv",
    ]
    assert trip_loads.load_new_files(spark, input_dir, target_dir) == []

    expected_ledger = [
        ("a.csv", 2, 0, 20),
        ("b [1].csv", 1, 1, 5),
        ("empty.csv", 0, 0, 0),
    ]
    assert (
        collect_sorted_rows(trip_loads.read_load_ledger(spark, target_dir))
        == expected_ledger
    )
    loaded_df = trip_loads.read_loaded_trips(spark, target_dir).select(
        "file_name", "trip_id"
    )
    assert collect_sorted_rows(loaded_df) == [
        ("a.csv", 1),
        ("a.csv", 1),
        ("b [1].csv", 2),
    ]


def test_every_line_is_loaded_or_quarantined(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "inbox", {"a.csv": ["x", make_trip_line(1, 10), "x"]}
    )
    trips_dir = str(tmp_path / "trips")
    quarantine_dir = str(tmp_path / "quarantine")
    trip_loads.quarantine_trips(spark, input_dir, trips_dir, quarantine_dir)
    assert collect_sorted_rows(spark.read.parquet(trips_dir).select("trip_id")) == [
        (1,)
    ]
    assert collect_sorted_rows(spark.read.parquet(quarantine_dir)) == [
        ("a.csv", 0, "x", "short_row"),
        ("a.csv", len(make_trip_line(1, 10)) + 3, "x", "short_row"),
    ]


def test_sync_register_retains_missing_stations_and_is_idempotent(spark, tmp_path):
    def make_station(station_id, name):
        return (station_id, name, 1.0, 2.0, 9, "North", "2020")

    register = station_register.open_register_table(spark, str(tmp_path / "table"))
    register.seed(
        create_dataframe(
            spark,
            table_schema("stations"),
            [make_station(1, "Gone"), make_station(2, "Old")],
        )
    )
    lines = ["2,New,1,2,9,North,2020", "3,Added,1,2,9,North,2020"]
    snapshot_dir = write_files(tmp_path / "edition", {"a.csv": lines})
    expected = [
        make_station(1, "Gone"),
        make_station(2, "New"),
        make_station(3, "Added"),
    ]
    for expected_statuses in (
        ["missing", "changed", "added"],
        ["missing", "unchanged", "unchanged"],
    ):
        changes = station_register.sync_register(register, snapshot_dir)
        assert [row[1] for row in collect_sorted_rows(changes)] == expected_statuses
        assert collect_sorted_rows(register.read()) == expected


def test_refresh_post_tags_is_idempotent(spark, tmp_path, stop_before_commit):
    table = tag_tables.open_tag_table(spark, str(tmp_path / "table"))
    table.seed(
        create_dataframe(
            spark, table.schema, [(post_id, 2010, "old") for post_id in (1, 1, 2, 3)]
        )
    )
    lines = [
        make_post_line(1, 2011, "<x>"),
        make_post_line(1, 2012, "<a><a>"),
        make_post_line(2, 2012, ""),
    ]
    dump_dir = write_files(tmp_path / "dump", {"a.xml": lines})
    stop_before_commit(tag_tables.refresh_post_tags, table, dump_dir)
    for _ in range(2):
        tag_tables.refresh_post_tags(table, dump_dir)
        assert collect_sorted_rows(table.read()) == [
            (1, 2012, "a"),
            (1, 2012, "a"),
            (3, 2010, "old"),
        ]


def test_export_does_not_overwrite_existing_target(spark, tmp_path):
    dump_dir = write_files(
        tmp_path / "dump", {"a.xml": [make_post_line(1, 2011, "<x>")]}
    )
    target_dir = write_files(tmp_path / "target", {"precious.txt": ["keep me"]})
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        tag_tables.export_post_tags(spark, dump_dir, target_dir)
    assert filesystem.list_names(spark, target_dir) == ["precious.txt"]
