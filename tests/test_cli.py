"""End-to-end CLI tests using small handwritten inputs with manually verifiable results."""

import re
from pathlib import Path

import pytest

from pedalpost.cli import build_parser
from pedalpost.jobs.tag_tables import open_tag_table
from pedalpost.jobs.trip_loads import open_trip_table
from pedalpost.sinks.commits import commits
from tests.support import make_post_line, collect_sorted_rows, write_files

FILES = {
    "trips.csv": [
        "1,600,2013-08-29 9:8,Alpha,1,2013-08-29 9:18,Beta,2,10,Subscriber,94107",
        "2,10200,2013-08-29 8:0,Beta,2,2013-08-29 10:50,Alpha,1,11,Subscriber,94107",
        "3,10801,2013-08-30 14:13,Alpha,1,2013-08-30 17:13,Gamma,3,10,Customer,02139",
        "4,11000,2013-08-28 7:5,Gamma,3,2013-08-28 10:8,Nowhere,99,10,Customer,",
        "5,61,2013-08-31 23:59,Beta,2,2013-09-01 0:0,Beta,2,12,Subscriber,94105",
    ],
    "stations.csv": [
        "1,Alpha,37.0,-122.0,15,North,2013-08-06",
        "2,Beta,37.5,-121.5,19,North,2013-08-05",
        "3,Gamma,40.0,-118.0,11,South,2013-08-07",
    ],
    "posts.xml": [
        '<?xml version="1.0" encoding="utf-8"?>',
        "<posts>",
        make_post_line(1, 2010, "<python>"),
        make_post_line(2, 2010, "<java><spring>"),
        make_post_line(3, 2010, "<java><python><ada>"),
        '  <row Id="5" Tags="&lt;java&gt;" />',
        make_post_line(6, 2009, "<java>"),
        make_post_line(7, 2020, "<c++><go><r><perl>"),
        make_post_line(8, 2021, "<python>"),
        "</posts>",
    ],
    "questions.xml": [
        f'<row Id="{year}" PostTypeId="1" OwnerUserId="7" Tags="&lt;{tag}&gt;" '
        f'CreationDate="{year}-06-01T12:00:00.000" />'
        for year, tag in ((2010, "ada"), (2011, "r"))
    ],
    "languages.csv": "name,url Ada,a Java,a JAVA,b Python,a C++,a Go,a,b R,a,, Perl,".split(),
    # A synthetic row, deliberately truncated.
    "cut.xml": ['<row Id="1'],
}
EXPECTED_REPORT = [
    "2010 java 2",
    "2010 python 2",
    "2010 ada 1",
    "2020 c++ 1",
    "2020 r 1",
]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that returns stdout; ``./`` maps to a directory containing ``FILES``."""
    write_files(tmp_path, FILES)

    def run_command(command: str) -> str:
        options = build_parser().parse_args(
            command.replace("./", f"{tmp_path}/").split()
        )
        options.run(spark, options)
        return capsys.readouterr().out

    return run_command


def parse_table_rows(output: str) -> list[str]:
    rows = (line for line in output.splitlines() if line.startswith("|"))
    return [re.sub(r"[ |]+", " ", row).strip() for row in rows][1:]


def test_parses_master_and_conf_options():
    options = build_parser().parse_args(
        "--master spark://host:7077 --conf a=b=c peek x".split()
    )
    assert (options.master, options.conf) == ("spark://host:7077", [("a", "b=c")])


def test_bike_report(run, tmp_path):
    output_lines = run(
        "bike-report ./trips.csv ./stations.csv ./report --strict"
    ).splitlines()
    assert (
        output_lines[2] == "bikeId = 10, duration = 22401"
        and "CountOfBikes = 3" in output_lines
    )
    assert output_lines[-1].endswith(f"{tmp_path}/report")
    report_text = "".join(
        map(Path.read_text, sorted((tmp_path / "report").glob("part-*")))
    )
    assert report_text.splitlines() == [
        "[trips_first_line]",
        FILES["trips.csv"][0],
        "[stations_first_line]",
        FILES["stations.csv"][0],
        "[top_bike]",
        "bikeId = 10, duration = 22401",
        "[farthest_stations]",
        "Max distance 5.000000 between 1 and 3 stations",
        "[top_bike_route]",
        "Gamma 2013-08-28T07:05 ---> Nowhere 2013-08-28T10:08",
        "Alpha 2013-08-29T09:08 ---> Beta 2013-08-29T09:18",
        "Alpha 2013-08-30T14:13 ---> Gamma 2013-08-30T17:13",
        "[bike_count]",
        "CountOfBikes = 3",
        "[heavy_users]",
        'user "" spent 11000 seconds',
        'user "02139" spent 10801 seconds',
    ]


def test_station_report(run, tmp_path):
    counts = ["startTrips.count() = 5 ", "endTrips.count() = 4 "]
    means = ["(Alpha,5700)", "(Beta,5130)", "(Gamma,11000)"]
    output = run("station-report ./trips.csv ./stations.csv ./report --strict")
    assert output.splitlines()[:-1] == counts + means
    report_text = "".join(
        map(Path.read_text, sorted((tmp_path / "report").glob("part-*")))
    )
    expected_lines = [
        "[start_trips]",
        counts[0],
        "[end_trips]",
        counts[1],
        "[avg_duration]",
        *means,
    ]
    assert report_text.splitlines() == expected_lines


def test_bike_route_uses_given_bike_or_defaults_to_top_bike(run):
    assert len(parse_table_rows(run("bike-route ./trips.csv"))) == 3
    (leg,) = parse_table_rows(run("bike-route ./trips.csv --bike 12"))
    assert "2013-08-31 23:59" in leg


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("answer-report", ["2010 ada 1 0 NULL", "2011 r 1 0 NULL"]),
        ("language-migration", ["2011 ada r 1 1.0"]),
    ],
)
def test_question_reports(run, command, expected):
    assert (
        parse_table_rows(run(f"{command} ./questions.xml ./languages.csv")) == expected
    )


def test_language_report(run):
    assert (
        parse_table_rows(run("language-report ./posts.xml ./languages.csv --strict"))
        == EXPECTED_REPORT
    )
    filtered_output = run(
        "language-report ./posts.xml ./languages.csv --years 2009 2010 --top 1"
    )
    assert parse_table_rows(filtered_output) == ["2009 java 1", "2010 java 2"]


def test_language_preview(run):
    output = run("language-preview ./posts.xml ./languages.csv --lines-per-block 2")
    assert parse_table_rows(output) == ["2010 java 1", "2010 python 1"]


@pytest.mark.parametrize("layout", ["", "--by-year"])
def test_report_from_export_matches_report_from_dump(run, layout):
    run(f"export-tags ./posts.xml ./tags {layout}")
    assert (
        parse_table_rows(run("report-from-export ./tags ./languages.csv"))
        == EXPECTED_REPORT
    )


@pytest.mark.parametrize(
    "command",
    [
        "bike-report ./trips.csv ./languages.csv ./report",
        "station-report ./trips.csv ./languages.csv ./report",
        "language-report ./cut.xml ./languages.csv",
        "language-preview ./cut.xml ./languages.csv",
        "export-tags ./cut.xml ./tags",
    ],
)
def test_strict_mode_fails_on_malformed_line_without_writing_output(
    run, tmp_path, command
):
    with pytest.raises(Exception, match="malformed line"):
        run(f"{command} --strict")
    assert {entry.name for entry in tmp_path.iterdir()} == FILES.keys()


def test_peek_and_audit_dump_commands(run):
    assert parse_table_rows(run("peek ./languages.csv")) == ["languages.csv name,url 9"]
    assert parse_table_rows(run("audit-dump ./posts.xml")) == [
        "posts.xml 10 3 0 1 0 6 true"
    ]


def test_load_commands(spark, run, tmp_path):
    assert run("load-trips ./ ./loaded --max-files 2") == "loaded 2 files\n"
    run("quarantine-trips ./trips.csv ./stored ./quarantine")
    run("upsert-trips ./stations.csv ./trips --seed ./stored")
    assert open_trip_table(spark, f"{tmp_path}/trips").read().count() == 5
    run("refresh-tags ./posts.xml ./tags")
    assert open_tag_table(spark, f"{tmp_path}/tags").read().count() == 12
    assert run("sync-stations ./stations.csv ./register").count("added") == 3


def test_query_command_writes_named_query_result(spark, run, tmp_path, messy_dir):
    run(f"query bike_count {messy_dir} --output ./result")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [(15,)]


@pytest.mark.parametrize(
    "arguments",
    [
        "trip-intake ./trips.* ./table",
        "language-report {data}/posts.* ./table {data}",
        "departures {data}/trips.* ./table {data}",
        "turnarounds {data}/trips.* ./table",
    ],
)
def test_stream_processes_available_data_and_stops(
    spark, run, tmp_path, messy_dir, arguments
):
    run(f"stream {arguments.format(data=messy_dir)}")
    assert [commit.number for commit in commits(spark, f"{tmp_path}/table")] == [1]
