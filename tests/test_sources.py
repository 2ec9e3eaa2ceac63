"""Tests for the file readers. The malformed lines are synthetic."""

import gzip
from collections import defaultdict
from datetime import datetime
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from pedalpost.functions.text import lower_case
from pedalpost.operators.positions import trim_lines, with_line_numbers
from pedalpost.sources.archive import unpack, unpack_unordered
from pedalpost.sources.blocks import (
    read_block_heads,
    read_first_line,
    read_lines_with_offsets,
)
from pedalpost.sources.delimited import read_stations, read_trips
from pedalpost.sources.languages import read_languages
from pedalpost.sources.lines import BYTE_ORDER_MARK, list_files, read_lines
from pedalpost.sources.posts import is_simple_row, read_posts
from tests.support import (
    make_archive_rows,
    get_final_plan,
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
    write_files,
    write_tables,
)

TRIP_LINE = "1,600,2023-03-12 2:8,Alpha,1,2023-03-12 2:18,,2,10,Subscriber,"
FILES = {
    "long.txt": [
        f"{number} {'é' * (number % 37)}" * (number % 5) for number in range(900)
    ],
    "one+only 100% line.txt": ["x" * 10_000],
    "short.txt": ["", "b", "c"],
    "with mark é.txt": [f"{BYTE_ORDER_MARK}a", f"{BYTE_ORDER_MARK}b", "c"],
}
XML_ROWS = [
    '<row Id="1" CreationDate="" Tags=" &lt;a&gt; " />',
    "<row/>",
    '<row Id="2" Tags="a\tb&#9;c&amp;lt;"></row>',
    '<row Id="3" tags="other" Tags="$1\\" TAGS="other" />',
    '<row Id="4" Tags="😀&#x1F600;" a.b-c="x" é="x" />',
    '<row Id="5">text<row Id="6"><_Tags>x</_Tags></row><![CDATA[<]]></row> <!-- note -->',
    f'<row Id="7" Body="{"a&lt;" * 300_000}" Tags="after a very long body" />',
    '<row  Id="10"\tTags = "spaced"\t tags\t="other"\t/>\t',
    '<row Id="8" /> text',
    '<row Id="8" /><row Id="9" />',
    '<row Id="8"></row><row Id="9"></row>',
    '<row Id="8" Score="1" Score="2" />',
    '<row Id="8"Score="1" />',
    '<row Id="8" 1st="x" />',
    '<row Id="8" Body="<p>" />',
    '<row Id="8" Body="&nbsp;" />',
    '<row Id="8" Body="&#1;" />',
    '<row Id="8" Body="\x01" />',
    f'<row Id="8" Body="{chr(0xFFFF)}" />',
    '<row Id="8"><p></row>',
    '<row Id="8">',
    '<rows Id="8" />',
]


def collect_lines_with_offsets(lines):
    return collect_sorted_rows(lines.select("file_name", "byte_offset", "line"))


def test_lines_are_numbered_across_splits(cluster, tmp_path):
    numbered_df = with_line_numbers(
        read_lines_with_offsets(cluster, write_files(tmp_path, FILES), 4096)
    )
    expected = [(name, *entry) for name in FILES for entry in enumerate(FILES[name])]
    assert (
        collect_sorted_rows(numbered_df.select("file_name", "line_no", "line"))
        == expected
    )


def test_byte_offsets_are_correct_across_splits(cluster, tmp_path):
    assert collect_lines_with_offsets(
        read_lines_with_offsets(cluster, write_files(tmp_path, FILES), 99)
    ) == make_archive_rows(FILES)


def test_reads_crlf_line_endings_and_gzip_files(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\r\n\r\nlast")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    assert collect_lines_with_offsets(
        read_lines_with_offsets(spark, str(tmp_path), 4)
    ) == [
        ("a.txt", 0, "one"),
        ("a.txt", 5, ""),
        ("a.txt", 7, "last"),
        ("b.txt.gz", 0, "one"),
        ("b.txt.gz", 4, "two"),
    ]


def test_trim_lines_drops_head_and_tail_by_position(cluster, tmp_path):
    lines = read_lines(cluster, write_files(tmp_path, FILES))
    trimmed_df = trim_lines(lines, head=3, tail=1).orderBy("position")
    assert [row.line for row in trimmed_df.collect()] == FILES["long.txt"][3:-1]


def test_read_first_line_does_not_open_other_files(spark, tmp_path):
    path = write_files(
        tmp_path, {"0 empty": [], "9.gz": ["not gzip"], "010": ["first", "second"]}
    )
    assert collect_sorted_rows(
        read_first_line(spark, path).select("file_name", "line")
    ) == [("010", "first")]


@pytest.mark.parametrize(
    ("block_bytes", "count"), [(500, 2), (10_000, 70), (2**40, 1500)]
)
def test_block_heads_use_byte_offsets_not_input_splits(
    cluster, tmp_path, block_bytes, count
):
    blocks = defaultdict(list)
    for name, offset, line in make_archive_rows(FILES):
        if line:
            blocks[name, offset // block_bytes].append((name, line))
    block_heads = read_block_heads(
        cluster, write_files(tmp_path, FILES), block_bytes, count, "."
    )
    expected = sort_rows(entry for block in blocks.values() for entry in block[:count])
    assert collect_sorted_rows(block_heads.select("file_name", "line")) == expected


def test_unpacked_archive_round_trips(cluster, tmp_path):
    data_dir = write_tables(tmp_path, post_lines=make_archive_rows(FILES)[::-1])
    unpacked_dir = unpack(cluster, data_dir, "post_lines", part_bytes=7000)
    assert list(list_files(cluster, unpacked_dir)) == list(FILES)
    assert collect_lines_with_offsets(
        read_lines_with_offsets(cluster, unpacked_dir, 5000)
    ) == make_archive_rows(FILES)
    ordered_rows = (
        read_lines(cluster, unpacked_dir).orderBy("file_name", "position").collect()
    )
    assert [row.line for row in ordered_rows] == sum(FILES.values(), [])


def test_unpack_unordered_runs_in_one_stage(spark, tmp_path):
    data_dir = write_tables(tmp_path, post_lines=make_archive_rows(FILES))
    sc = spark.sparkContext
    sc.setJobGroup("unordered", "unpack without a shuffle")
    unpacked_dir = unpack_unordered(spark, data_dir, "post_lines")
    (job_id,) = sc.statusTracker().getJobIdsForGroup("unordered")
    assert len(sc.statusTracker().getJobInfo(job_id).stageIds) == 1
    non_empty_df = (
        read_lines(spark, unpacked_dir).filter("line != ''").select("file_name", "line")
    )
    assert collect_sorted_rows(non_empty_df) == sort_rows(
        (name, line) for name, _, line in make_archive_rows(FILES) if line
    )


def test_archive_with_gaps_preserves_recorded_offsets(spark, tmp_path):
    rows_with_gaps = [row for i, row in enumerate(make_archive_rows(FILES)) if i % 50]
    data_dir = write_tables(tmp_path, post_lines=rows_with_gaps)
    unpacked_dir = unpack(spark, data_dir, "post_lines")
    assert (
        collect_lines_with_offsets(read_lines_with_offsets(spark, unpacked_dir))
        == rows_with_gaps
    )
    assert (
        collect_lines_with_offsets(read_block_heads(spark, unpacked_dir, 2**20, 120))
        == rows_with_gaps[:120] + rows_with_gaps[-6:]
    )


def test_read_trips_preserves_empty_strings_and_timestamps_in_dst_gap(spark, tmp_path):
    trips = read_trips(
        spark, write_files(tmp_path, {"a.csv": [TRIP_LINE]}), strict=True
    )
    start = datetime(2023, 3, 12, 2, 8)
    end = datetime(2023, 3, 12, 2, 18)
    assert collect_sorted_rows(trips) == [
        (1, 600, start, "Alpha", 1, end, "", 2, 10, "Subscriber", "")
    ]


@pytest.mark.parametrize(
    "use",
    [
        pytest.param(lambda trips: trips, id="no column"),
        pytest.param(
            lambda trips: trips.select("zip_code").distinct(), id="another column"
        ),
        pytest.param(
            lambda trips: trips.filter(F.col("bike_id") > 0), id="filter on bad column"
        ),
    ],
)
def test_strict_read_trips_fails_on_malformed_line_regardless_of_query(
    spark, tmp_path, use
):
    path = write_files(
        tmp_path, {"a.csv": [TRIP_LINE, TRIP_LINE.replace(",10,", ",ten,")]}
    )
    assert use(read_trips(spark, path)).count() == 1
    with pytest.raises(Exception, match=r"malformed line in .*a.csv \(bike_id\)"):
        use(read_trips(spark, path, strict=True)).count()


def test_strict_read_stations_fails_on_short_row(spark, tmp_path):
    with pytest.raises(Exception, match="short_row"):
        read_stations(
            spark, write_files(tmp_path, {"a.csv": ["1,Quay"]}), strict=True
        ).count()


def test_read_posts_matches_reference_xml_parser(spark, tmp_path):
    expected = []
    for line in XML_ROWS:
        try:
            element = ElementTree.fromstring(line)
        except ElementTree.ParseError:
            continue
        if element.tag == "row":
            post_id = int(element.get("Id")) if element.get("Id") else None
            expected.append((post_id, element.get("CreationDate"), element.get("Tags")))
    assert len(expected) == 8
    assert collect_sorted_rows(
        read_posts(spark, write_files(tmp_path, {"a.xml": XML_ROWS}))
    ) == sort_rows(expected)


def test_strict_read_posts_accepts_root_element_but_rejects_truncated_row(
    spark, tmp_path
):
    valid_dir = write_files(
        tmp_path / "whole", {"a.xml": ["<posts>", "", XML_ROWS[0], "</posts>"]}
    )
    assert read_posts(spark, valid_dir, strict=True).count() == 1
    truncated_dir = write_files(
        tmp_path / "cut", {"a.xml": ["<posts>", XML_ROWS[0], '<row Id="2']}
    )
    with pytest.raises(Exception, match=r"a.xml \(ill-formed XML\)"):
        read_posts(spark, truncated_dir, strict=True).count()


@pytest.mark.parametrize("header_lines", [0, 1, 2])
def test_header_line_count_is_configurable(spark, tmp_path, header_lines):
    path = write_files(tmp_path, {"a.csv": ["name,link", "Ada,x", "ÉIFFEL,x"]})
    expected = [("name",), ("ada",), ("éiffel",)][header_lines:]
    assert collect_sorted_rows(read_languages(spark, path, header_lines)) == sort_rows(
        expected
    )


def test_parser_fast_path_accepts_any_whitespace_between_attributes(spark):
    df = create_dataframe(
        spark,
        "line string",
        [('\t<row  Id = "1"\tTags="a"\t/> ',), ('<row tags ="a"/>',)],
    )
    assert df.select(is_simple_row(F.col("line"))).collect() == [(True,), (False,)]


def test_lower_case_is_locale_independent_without_reflection(spark):
    lowercase_df = create_dataframe(
        spark, "name string", [("ÉIFFEL",), (None,)]
    ).select(lower_case(F.col("name")))
    assert lowercase_df.collect() == [("éiffel",), (None,)]
    assert lowercase_df.dtypes[0][
        1
    ] == "string" and "java_method" not in get_final_plan(lowercase_df)
