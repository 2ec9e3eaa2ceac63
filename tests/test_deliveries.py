"""Test that file-based queries preserve source file names, byte order marks and byte offsets.

All input lines are synthetic, and some are deliberately malformed.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pedalpost.queries.catalog import all_queries, get_reference_sql
from pedalpost.sources.lines import BYTE_ORDER_MARK
from tests.support import (
    make_archive_rows,
    assert_matches_sql,
    make_post_line,
    make_trip_line,
    write_tables,
)

FILE_NAME_SENSITIVE_QUERIES = """
    upsert_trips refresh_post_tags sync_station_register tag_changes numbered_lines
    quarantine_trip_lines bike_share_report resume_trip_load stream_export_post_tags
    stream_trip_intake
""".split()
BYTE_SENSITIVE_QUERIES = """
    numbered_lines quarantine_trip_lines read_trips read_posts bike_share_report
    language_report_preview
""".split()


def make_archive_tables(file_names, first_line_prefix=""):
    line_builders = {
        "trip_lines": lambda n: [
            make_trip_line(1, 10 + n),
            "broken",
            make_trip_line(2, 20 + n),
            "broken",
        ],
        "station_lines": lambda n: [
            f"1,Name {n},1,2,9,North,2020",
            "2,Other,3,4,9,North,2020",
        ],
        "post_lines": lambda n: [
            make_post_line(post_id, 2011, f"<ada><tag{n}>") for post_id in (1, 2, 3)
        ],
        "language_lines": lambda n: ["name,link", "Perl,link", "Ada,link"],
    }
    return {
        table: make_archive_rows(
            {
                name: [first_line_prefix + build_lines(n)[0], *build_lines(n)[1:]]
                for n, name in enumerate(file_names)
            }
        )
        for table, build_lines in line_builders.items()
    }


def assert_queries_match_sql(spark, query_names, data_dir):
    def check_query(query):
        assert_matches_sql(
            query(spark.newSession(), data_dir), get_reference_sql(query), data_dir
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_query, map(all_queries().get, query_names)))


@pytest.mark.parametrize("names", [("9", "010"), ("2023-10-01", "2023-10-08")])
def test_numeric_and_date_like_file_names_remain_strings(spark, tmp_path, names):
    data_dir = write_tables(
        tmp_path, posts=[(1, "2010", "<old>")], **make_archive_tables(names)
    )
    assert_queries_match_sql(spark, FILE_NAME_SENSITIVE_QUERIES, data_dir)


def test_preserves_lines_and_offsets_with_byte_order_marks_and_gaps(spark, tmp_path):
    tables_with_bom = make_archive_tables(["a", "b"], BYTE_ORDER_MARK)
    tables_with_gaps = {
        table: [rows[0], *rows[2:]] for table, rows in tables_with_bom.items()
    }
    assert_queries_match_sql(
        spark, BYTE_SENSITIVE_QUERIES, write_tables(tmp_path, **tables_with_gaps)
    )
