"""Test named queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from pedalpost.plans.operations import missing_bikes
from pedalpost.queries.catalog import all_queries, get_reference_sql
from pedalpost.sources.tables import TRIP_COLUMNS, table_schema
from tests.support import (
    make_archive_rows,
    assert_matches_sql,
    create_dataframe,
    collect_sorted_rows,
    write_tables,
)

QUERIES = all_queries()
MINUTES_PER_DAY = 24 * 60


def at(minute):
    return datetime(2023, 1, 1) + timedelta(minutes=minute)


def day(offset):
    return at(offset * MINUTES_PER_DAY).date()


def make_trip(trip_id, start, end=None, **overrides):
    """Build a trip row, by default for bike 7 from terminal 1 to 2. Times are minutes since 2023-01-01."""
    defaults = (
        trip_id,
        60,
        at(start),
        "A",
        1,
        at(start + 1 if end is None else end),
        "B",
        2,
        7,
        "",
        "z",
    )
    return tuple((dict(zip(TRIP_COLUMNS, defaults)) | overrides).values())


def station(station_id, lat=0.0, lon=0.0, docks=None, landmark="Town"):
    return (station_id, "S", lat, lon, docks, landmark, "")


@pytest.fixture
def answer(spark, tmp_path):
    """Run a named query on the given tables, check it against any reference SQL, and return sorted rows."""

    def run_query(name, **tables):
        data_dir = write_tables(tmp_path, **tables)
        result_df = QUERIES[name](spark, data_dir)
        if sql := get_reference_sql(QUERIES[name]):
            assert_matches_sql(result_df, sql, data_dir)
        return collect_sorted_rows(result_df)

    return run_query


def test_stock_needs_net_simultaneous_trips_and_reset_daily(answer):
    reverse_route = {"start_terminal": 2, "end_terminal": 1}
    trips = [
        make_trip(1, 0, 5),
        make_trip(2, 1, 6),
        make_trip(3, 7, 9, **reverse_route),
        make_trip(4, 9, 12),
    ]
    trips += [make_trip(5, MINUTES_PER_DAY, end_date=None)]
    stations = [station(1, docks=1), station(1, docks=None)]
    assert answer("station_stock_needs", trips=trips, stations=stations) == [
        (1, day(0), 2, 2, 1),
        (1, day(1), 1, 1, 0),
        (2, day(0), 0, 2, None),
    ]


def test_outlier_trip_date_does_not_flag_fleet_as_missing(spark, answer):
    days_by_bike = {bike_id: [0, 39, 40] for bike_id in range(100, 112)}
    days_by_bike |= {
        1: [25, 26],
        2: [26, 27],
        3: [0, 20],
        4: [0],
        100: [0, 40, 405],
        None: [1],
    }
    trips = [
        make_trip(1, offset * MINUTES_PER_DAY, bike_id=bike_id)
        for bike_id in days_by_bike
        for offset in days_by_bike[bike_id]
    ]
    assert answer("missing_bikes", trips=trips) == [
        (1, day(26), 1, 14),
        (4, day(0), 0, 40),
    ]
    missing_next_day_df = missing_bikes(
        create_dataframe(spark, table_schema("trips"), trips), as_of=day(41)
    )
    assert collect_sorted_rows(missing_next_day_df.select("bike_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_flags_misplaced_station_but_not_its_neighbour(answer):
    stations = [station(1, 40.0), station(2, 40.001), station(3, 0.0), station(4, None)]
    trips = [
        make_trip(1, 0),
        make_trip(2, 0),
        make_trip(3, 0, end_terminal=3),
        make_trip(4, 0, end_terminal=3),
    ]
    trips += [
        make_trip(5, 0, end_terminal=3, duration=0),
        make_trip(6, 0, end_terminal=4),
    ]
    trips += [make_trip(7, 0, start_terminal=3, end_terminal=3)] * 3
    assert answer("misplaced_stations", trips=trips, stations=stations) == [(3, 2, 2)]


def test_name_history_tracks_renames_and_ignores_spelling_variants(answer):
    daily_names = [["Café "], ["Café", "Café"], ["CAFÉ", "Cafe\u0301", "Abbey"], [None]]
    daily_names += [["Cafe"], ["Slip of one day"], ["cafe"]]
    trips = [
        make_trip(1, offset * MINUTES_PER_DAY, start_station=name, end_terminal=None)
        for offset, spellings in enumerate(daily_names)
        for name in spellings
    ]
    assert answer("station_name_history", trips=trips) == [
        (1, "Cafe", day(4), None),
        (1, "Café", day(0), day(4)),
    ]


def test_retention_counts_each_rider_once_per_month(answer):
    days_by_rider = {"a": [0, 1, 60], "": [30, 31], "b": [31], None: [0]}
    trips = [
        make_trip(1, offset * MINUTES_PER_DAY, zip_code=rider)
        for rider in days_by_rider
        for offset in days_by_rider[rider]
    ]
    january = date(2023, 1, 1)
    february = date(2023, 2, 1)
    assert answer(
        "rider_retention", trips=[*trips, make_trip(2, 0, start_date=None)]
    ) == [
        (january, 0, 2, 1.0),
        (january, 1, 1, 0.5),
        (january, 2, 1, 0.5),
        (february, 0, 1, 1.0),
    ]


def dump(*rows):
    def format_xml_row(attributes):
        serialized = " ".join(f'{name}="{value}"' for name, value in attributes.items())
        return f"<row {serialized.replace('<', '&lt;')} />"

    return make_archive_rows({"a.xml": [format_xml_row(row) for row in rows]})


def test_tag_changes_compare_latest_version_with_all_stored_rows(answer):
    posts = [
        (1, None, "<a><b>"),
        (1, None, "<c>"),
        (2, None, "<a>"),
        (3, None, None),
        (4, None, "<z>"),
    ]
    lines = dump(
        {"Id": 1, "Tags": "<old>"},
        {"Id": 1, "Tags": "<c><d><d>"},
        {"Id": 2},
        {"Id": 3, "Tags": "<a>"},
        {"Id": 5, "Tags": "<new>"},
    )
    assert answer("tag_changes", posts=posts, post_lines=lines) == [
        ("a", 1, 2),
        ("b", 0, 1),
        ("d", 1, 0),
    ]


def test_overlaps_include_nonconsecutive_trips_and_exclude_adjacent_intervals(answer):
    trips = [
        make_trip(9, 0, 100),
        make_trip(2, 10, 20),
        make_trip(2, 10, 25),
        make_trip(3, 25, 30),
        make_trip(4, 100, 110),
    ]
    trips += [
        make_trip(5, 50, 50),
        make_trip(6, 0, 9, bike_id=None),
        make_trip(7, 0, 9, bike_id=8),
        trips[0],
    ]
    assert answer("overlapping_trips", trips=trips) == [(7, 2, 9, 900), (7, 3, 9, 300)]


def test_peak_concurrency_uses_earliest_timestamp_and_includes_multiday_trips(answer):
    trips = [
        make_trip(1, 10, 20),
        make_trip(1, 10, 20),
        make_trip(2, 20, 40),
        make_trip(3, 30, 3 * MINUTES_PER_DAY),
    ]
    trips += [
        make_trip(4, 15, 15),
        make_trip(5, 15, end_date=None),
        make_trip(6, 2 * MINUTES_PER_DAY + 5),
    ]
    assert answer("peak_rides_in_progress", trips=trips) == [
        (day(0), 2, at(10)),
        (day(1), 1, at(MINUTES_PER_DAY)),
        (day(2), 2, at(2 * MINUTES_PER_DAY + 5)),
    ]


def test_heavy_user_crossing_requires_over_three_hours_and_groups_tied_start_times(
    answer,
):
    rides_by_rider = {
        "": [(0, 10_800), (5, 1), (9, -9000)],
        "exact": [(0, 5400), (0, 5400), (1, None)],
        "undone": [(0, 20_000), (0, -15_000)],
        None: [(0, 20_000)],
    }
    trips = [
        make_trip(1, start, zip_code=rider, duration=seconds)
        for rider in rides_by_rider
        for start, seconds in rides_by_rider[rider]
    ]
    assert answer("heavy_user_crossings", trips=trips) == [("", at(5), 10_801, 2)]


def test_relocations_skip_duplicates_and_null_terminals(answer):
    trips = [
        make_trip(1, 0),
        make_trip(1, 0),
        make_trip(2, 10),
        make_trip(3, 20, end_terminal=None),
        make_trip(4, 30),
    ]
    trips += [
        make_trip(6, 0, bike_id=8, end_terminal=5),
        make_trip(5, 0, bike_id=8),
        make_trip(7, 9, start_date=None),
    ]
    assert answer("bike_relocations", trips=trips) == [(2, 1, 3, 2)]


@pytest.mark.parametrize("other_trips", [1, 200], ids=["busy bike", "ordinary bike"])
def test_relocations_deduplicate_trips_and_sort_null_terminals_last(
    answer, other_trips
):
    routes = [(None, 5), (None, 5), (3, None), (3, 4), (3, 4), (1, 2), (1, 2)]
    trips = [
        make_trip(1, 0, start_terminal=start, end_terminal=end) for start, end in routes
    ]
    trips += [
        make_trip(1, 10),
        make_trip(1, 10, duration=5),
        make_trip(2, 5, bike_id=None),
    ]
    trips += [make_trip(3, 6, bike_id=None), make_trip(4, 5, start_date=None)]
    trips += [make_trip(n, n, bike_id=8, end_terminal=1) for n in range(other_trips)]
    assert answer("bike_relocations", trips=trips) == [
        (2, 3, 1, 1),
        (4, 3, 1, 1),
        (5, 1, 1, 1),
    ]


@pytest.mark.parametrize("other_trips", [1, 200], ids=["busy bike", "ordinary bike"])
def test_itinerary_skips_duplicates_and_nulls_and_breaks_ties(answer, other_trips):
    trips = [
        make_trip(1, 0),
        make_trip(1, 0, duration=5),
        make_trip(1, 0, end_terminal=3),
    ]
    trips += [
        make_trip(3, 10, start_terminal=4),
        make_trip(2, 10, start_terminal=3, end_terminal=3),
    ]
    required_columns = ("bike_id", "start_date", "start_terminal", "end_terminal")
    trips += [make_trip(4, 5, **{column: None}) for column in required_columns]
    trips += [make_trip(n, n, bike_id=8) for n in range(other_trips)]
    assert answer("bike_itineraries", trips=trips) == [
        (7, 4, [1, 2, 1, 3, 4, 2]),
        (8, other_trips, [1, 2] * other_trips),
    ]


def test_turnarounds_match_each_pair_in_window_once_and_skip_null_join_keys(answer):
    returns = [make_trip(1, 0, 50)] * 3 + [make_trip(2, 0, 59), make_trip(2, 0, 60)]
    returns += [
        make_trip(3, 0, 55, **{column: None})
        for column in ("bike_id", "end_terminal", "end_date")
    ]
    departures = [
        make_trip(trip_id, start, 500, start_terminal=2)
        for trip_id, start in [
            (4, 49),
            (5, 50),
            (2, 61),
            (6, 65),
            (6, 65),
            (7, 75),
            (8, 76),
        ]
    ]
    departures += [
        make_trip(9, 60, 500, start_terminal=2, bike_id=None),
        make_trip(9, 60, 500, start_terminal=None),
        make_trip(9, 60, 500, start_terminal=2, start_date=None),
    ]
    matches = answer("stream_bike_turnarounds", trips=returns + departures)
    assert matches == [
        (7, 2, *pair) for pair in [(1, 2), (1, 5), (1, 6), (2, 6), (2, 7)]
    ]


def test_each_audit_rule_at_its_boundary(answer):
    trips = [make_trip(1, 0, duration=None)] * 3 + [
        make_trip(2, 0, duration=119),
        make_trip(2, 0, duration=120),
    ]
    trips += [
        make_trip(3, 5, 5, duration=0),
        make_trip(4, 5, 4, end_terminal=9),
        make_trip(5, 0, end_terminal=None),
    ]
    stations = [station(1), station(2), station(2)]
    assert dict(answer("audit_trips", trips=trips, stations=stations)) == {
        "repeated_row": 2,
        "conflicting_id": 1,
        "null_field": 4,
        "nonpositive_duration": 1,
        "end_before_start": 1,
        "duration_mismatch": 2,
        "unknown_terminal": 1,
    }


def test_rising_tags_require_prior_year_data_and_count_increase(answer):
    posts = [
        (1, "2010", "<a><flat>"),
        (2, "2011-01", "<a><a><B><flat><c><c>"),
        (3, "2013", "<a>"),
    ]
    assert answer(
        "rising_tags", posts=[*posts, (4, "201", "<a>"), (5, "2012", None)]
    ) == [
        (2011, 1, "c", 2, 0),
        (2011, 2, "B", 1, 0),
        (2011, 3, "a", 2, 1),
    ]


def test_trend_treats_missing_language_as_zero_and_is_not_clipped(answer):
    posts = [
        (1, "2010", "<c><c><go><go>"),
        (2, "2012", "<go><r><other>"),
        (3, "2015", "<other>"),
    ]
    languages = [("C", None), ("Go", None), ("GO", None), ("R", None), (None, None)]
    assert answer("language_share_trend_fit", posts=posts, languages=languages) == [
        ("c", -0.25, pytest.approx(-0.25)),
        ("go", 0, pytest.approx(0.5)),
        ("r", 0.25, pytest.approx(0.75)),
    ]
    single_year_rows = answer(
        "language_share_trend_fit", posts=posts[:1], languages=languages
    )
    assert single_year_rows == [("c", None, None), ("go", None, None)]


LANGUAGE_ARCHIVE_ROWS = make_archive_rows({"l.csv": ["name,link", "C,x", "Go,x"]})


def test_response_times_round_down_and_use_lower_median(answer):
    def make_post(post_id, time_suffix, **overrides):
        # This hour does not exist in the test session's time zone (daylight saving time gap).
        return {
            "Id": post_id,
            "CreationDate": f"2021-03-14T02:{time_suffix}",
            "PostTypeId": 2,
        } | overrides

    lines = dump(
        make_post(1, "00:00.500", PostTypeId=1, Tags="<c><c><x>"),
        make_post(2, "10:00.000", PostTypeId=1, Tags="<c>"),
        make_post(3, "10:00.000", PostTypeId=1, Tags="<c><go>"),
        make_post(4, "10:00.000", PostTypeId=1, Tags="<c>"),
        make_post(4, "10:60.000", PostTypeId=1, Tags="<c>"),
        make_post(11, "00:03.499", ParentId=1),
        make_post(12, "30:00.000", ParentId=1),
        make_post(13, "09:59.999", ParentId=2),
        make_post(14, "11:00.000", ParentId=2),
        make_post(15, "11:00", ParentId=3),
        make_post(16, "11:00.000", ParentId=3, PostTypeId=5),
    )
    assert answer(
        "language_answer_report", post_lines=lines, language_lines=LANGUAGE_ARCHIVE_ROWS
    ) == [
        (2021, "c", 3, 2, 2),
        (2021, "go", 1, 0, None),
    ]


def test_migration_tracks_primary_language_across_consecutive_years(answer):
    questions = [
        (1, 2010, "<go><c>"),
        (1, 2011, "<go>"),
        (1, 2011, "<go>"),
        (1, 2011, "<c><c><c>"),
    ]
    questions += [
        (2, 2010, "<c>"),
        (2, 2011, "<c>"),
        (2, 2012, "<x>"),
        (2, 2013, "<go>"),
    ]
    questions += [("", 2010, "<c>"), ("", 2011, "<c>")]
    lines = dump(
        *(
            {"Id": n, "PostTypeId": 1, "OwnerUserId": author, "Tags": tags}
            | {"CreationDate": f"{year}-01-01T00:00:00.000"}
            for n, (author, year, tags) in enumerate(questions)
        )
    )
    assert answer(
        "language_migration", post_lines=lines, language_lines=LANGUAGE_ARCHIVE_ROWS
    ) == [
        (2011, "c", "c", 1, 0.5),
        (2011, "c", "go", 1, 0.5),
    ]


def test_rebalancing_plan_is_globally_optimal_rather_than_greedy(answer):
    stations = [
        station(station_id, lat)
        for station_id, lat in enumerate([0.0, 2.0, 3.0, 5.0, 90.0], 1)
    ]
    stations += [station(6, 2.0, landmark="Elsewhere"), station(7, None)]
    routes = [(1, 2), (3, 4), (5, 6), (6, 7), (6, 7)]
    trips = [
        make_trip(1, 0, start_terminal=start, end_terminal=end) for start, end in routes
    ]
    assert answer("rebalancing_plan", trips=trips, stations=stations) == [
        (day(0), "Town", 2, 1, 1, 2.0),
        (day(0), "Town", 4, 3, 1, 2.0),
    ]
