"""Generate a small dataset with ties, duplicates, skewed keys and malformed lines.

All data, including the corrupted text, is synthetic. Values are drawn from narrow ranges so
that every tie-breaker and boundary condition is exercised many times.
"""

import math
import random
from datetime import datetime, timedelta
from xml.sax.saxutils import quoteattr

from tests.support import make_archive_rows

BIG_ID = 2**40
MAX_DURATION = 2**31 - 1
# Start just before a daylight saving gap and overlap in the test time zone, and just before a
# month boundary.
BASE_TIMESTAMPS = [
    datetime(2023, 3, 12, 1),
    datetime(2022, 11, 6),
    datetime(2023, 1, 31, 22),
]
# The last name sorts before the preceding one in UTF-16, but after it by code point.
STATION_NAMES = [
    "Quay",
    "quay",
    "Quay ",
    "",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "ｚ",
    "😀",
]
TAGS = [
    "java",
    "java",
    "java",
    "c++",
    "éiffel",
    "go",
    "go ",
    "GO",
    "visual-basic",
    "visualbasic",
]
TAGS += [
    "r",
    "spring",
    "spring",
    "ｚ",
    "😀",
    "a&b",
    *(f"lang{number}" for number in range(12)),
]
LANGUAGES = [
    "Java",
    "JAVA",
    "C++",
    "ÉIFFEL",
    "Go ",
    "Visual Basic",
    "R",
    "Ada",
    "",
    "😀",
    "ｚ",
]
LANGUAGES += [f"Lang{number}" for number in range(12)]
EDGE_CASE_DATES = ["", "201", "2012", "٢٠١٢", "+201"]

MALFORMED_TRIP_LINES = [
    "",
    "id,duration,start,station,terminal,end,station,terminal,bike,type,zip",
    "1,60,2023-01-01 1:1,A,1,2023-01-01 1:2,B,2,3,Customer",
    "1,,2023-01-01 1:1,A,1,2023-01-01 1:2,B,2,3,Customer,1",
    "1,60.0,2023-01-01 1:1,A,1,2023-01-01 1:2,B,2,3,Customer,1",
    "1,2147483648,2023-01-01 1:1,A,1,2023-01-01 1:2,B,2,3,Customer,1",
    "1,\t60,2023-01-01 1:1,A,1,2023-01-01 1:2,B,2,3,Customer,1",
    "1,60,2023-02-30 1:1,A,1,2023-01-01 1:2,B,2,3,Customer,1",
    "1,60,2023-1-01 1:1,A,1,2023-01-01 1:2,B,2,3,Customer,1",
    "1,60,0000-01-01 1:1,A,1,2023-01-01 1:2,B,2,3,Customer,1",
    '1,60,2023-01-01 1:1,"A, North",1,2023-01-01 1:2,B,2,3,Customer,1',
    "1,60,2023-01-01 1:1,A,1,2023-01-01 24:0,B,2,3,Customer,1",
    "1,60,2023-01-01 1:1,A,1,2023-01-01 1:60,B,2,3,Customer,1",
    "1,60,2023-01-01 1:1,A,1,2023-01-01 1:2:3,B,2,3,Customer,1",
    "1,60,2023-01-01 1:1,A,1,2023-01-01 1:2 ,B,2,3,Customer,1",
    "1,60,2023-01-01 1:1,A,1,2023-01-01 1:2,B,٢,3,Customer,1",
    "1,60,2023-01-01 1:1,A,1,2023-01-01 1:2,B,2,9223372036854775808,Customer,1",
]
STATION_LINES = [
    "1,Quay,1.0,1.0,10,North,2020-01-01",
    " +2 ,,.5, -1e-1 ,007,,",
    "3,Moved,5.,2.0,10,North,2020-01-01,extra",
    "4,Short,1.0,1.0,10,North",
    "5,Lost,NaN,1.0,10,North,2020-01-01",
    "5,Lost,1e999,1.0,10,North,2020-01-01",
    "5,Lost,1.0,0x1p3,10,North,2020-01-01",
    "5,Lost,1.0,1d,10,North,2020-01-01",
    "500,Same,1.0,2.0,10,North,2020-01-01",
    "501,Half,1.0,2.0,10,,2020-01-01",
    "600,New,-30.25,100.125,10,South,01/02/2021",
]
EDGE_CASE_POST_LINES = [
    "",
    '  <row Id="1" CreationDate="2012-01-01" Tags="&lt;java',
    '  <row Id="1" Score=1 CreationDate="2012-01-01" Tags="&lt;java&gt;" />',
    '  <row Id="1" Body="a & b" CreationDate="2012-01-01" Tags="&lt;java&gt;" />',
    '  <row Id="1" CreationDate="2012-01-01" Tags="&lt;java&gt;" /> and more',
    '  <rows Id="1" CreationDate="2012-01-01" Tags="&lt;java&gt;" />',
    "\t<row Tags = '&#60;c++&#x3E;' CreationDate='2012' Id='2'></row>",
    """  <row Id="3" Body=' Tags="&lt;r&gt;"' CreationDate="2012-01-01" />""",
    '  <row Id="x" CreationDate="" Tags="&amp;lt;r&amp;gt;" />',
    '  <row id="4" creationdate="2012-01-01" tags="&lt;r&gt;" />',
    '  <row Id="9223372036854775808" CreationDate="2013" Tags="&lt;r&gt;" />',
    '  <row Id="5" CreationDate="2012-01-01" Tags="" />',
]


def generate_messy_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return randomly ordered rows for each table, keyed by table name."""
    rng = random.Random(seed)
    trips = _inject_nulls(rng, [_generate_trip(rng) for _ in range(500)])
    stations = _inject_nulls(rng, [_station(rng) for _ in range(90)])
    stations += [(500, "Same", 1.0, 2.0, 10, "North", "2020-01-01")] * 2
    stations += [(501, "Half", 1.0, 2.0, 10, None, "2020-01-01")]
    posts = _inject_nulls(rng, [_generate_post(rng) for _ in range(500)])
    tables = {
        "trips": trips + [_generate_trip(rng)] * 250,
        "stations": stations + stations[:5],
        "posts": posts + [(BIG_ID, "2012-05-01", "<java><spring>")] * 250,
        "languages": [(name, None) for name in [*LANGUAGES, "Java", None]],
        "trip_lines": make_archive_rows(_generate_trip_files(rng)),
        "station_lines": make_archive_rows(
            {"a.csv": ["3,Old,1,1,1,,", ""], "b.csv": STATION_LINES}
        ),
        "post_lines": make_archive_rows(_generate_post_files(rng)),
        "language_lines": make_archive_rows(_generate_language_files()),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _inject_nulls(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return [
        (key, *(None if rng.random() < 0.04 else value for value in values))
        for key, *values in rows
    ]


def _generate_trip(rng: random.Random) -> tuple:
    start = rng.choice(BASE_TIMESTAMPS) + timedelta(
        minutes=15 * rng.randrange(24), seconds=rng.choice([0, 0, 0, 0.5, 59])
    )
    minutes = (
        rng.choice([0, 15, 15, 15, 30, -15]) if rng.random() < 0.99 else 3 * 24 * 60
    )
    duration = rng.choice([minutes * 60] * 4 + [minutes * 60 + 60, 7, -7])
    terminal_offset = rng.choice([0, 0, 20, BIG_ID])
    return (
        rng.randrange(400),
        duration if rng.random() < 0.97 else rng.choice([MAX_DURATION, -MAX_DURATION]),
        start,
        rng.choice(STATION_NAMES),
        terminal_offset + rng.choice([1, 1, 2, 3, 4]),
        start + timedelta(minutes=minutes),
        rng.choice(STATION_NAMES),
        terminal_offset + rng.choice([1, 1, 2, 3, 5]),
        rng.choice([BIG_ID, rng.randrange(14), rng.randrange(14)]),
        rng.choice(
            ["Subscriber", "SUBSCRIBER", "Customer", "customer ", "INVITÉ", "Unknown"]
        ),
        rng.choice(["", "007", "7", " 7", *(str(number) for number in range(20))]),
    )


def _station(rng: random.Random) -> tuple:
    lat = 40 + rng.randrange(12) / 256
    return (
        rng.randrange(1, 70),
        rng.choice(STATION_NAMES),
        lat if rng.random() < 0.9 else rng.choice([math.nan, math.inf, 0.0]),
        -3 + rng.randrange(8) / 256,
        rng.randrange(30),
        rng.choice(["North", "North", "north", "unknown", ""]),
        "2020-01-01",
    )


def _generate_post(rng: random.Random) -> tuple:
    year_month = f"{rng.choice([2007, 2009, 2010, 2011, 2012, 2019, 2020, 2021])}-{rng.randrange(14):02d}"
    tags = "".join(f"<{tag}>" for tag in rng.choices(TAGS, k=rng.randrange(5)))
    return (
        rng.randrange(1500),
        f"{year_month}-01T00:00" if rng.random() < 0.9 else rng.choice(EDGE_CASE_DATES),
        tags + rng.choice(["", "", "", "<>", "<java", "<<r>>"]),
    )


def _generate_trip_files(rng: random.Random) -> dict[str, list[str]]:
    def format_field(value) -> str:
        is_timestamp = isinstance(value, datetime)
        return (
            f"{value:%Y-%m-%d} {value.hour}:{value.minute}"
            if is_timestamp
            else str(value)
        )

    def generate_lines(count: int) -> list[str]:
        return [",".join(map(format_field, _generate_trip(rng))) for _ in range(count)]

    padded_line = (
        " +1 , -60 ,2024-02-29 01:01,,001,2023-01-01 23:59, B ,2,3,,,extra,fields"
    )
    return {
        "week 1.csv": generate_lines(200) + MALFORMED_TRIP_LINES + generate_lines(20),
        "Week=2%20.csv": MALFORMED_TRIP_LINES[:3]
        + generate_lines(40)
        + [padded_line] * 2,
        "_week3.csv": generate_lines(40),
        "0004": MALFORMED_TRIP_LINES[:2],
    }


def _generate_post_files(rng: random.Random) -> dict[str, list[str]]:
    def generate_lines(count: int) -> list[str]:
        return [
            f'  <row Id="{post_id}" CreationDate={quoteattr(date)} Tags={quoteattr(tags)} />'
            for post_id, date, tags in (_generate_post(rng) for _ in range(count))
        ]

    header_lines = ['<?xml version="1.0" encoding="utf-8"?>', "<posts>"]
    return {
        "a.xml": header_lines
        + EDGE_CASE_POST_LINES
        + generate_lines(1100)
        + [" </posts> "],
        "b.xml": generate_lines(30) + ["</posts>"] + EDGE_CASE_POST_LINES,
        "c.xml": header_lines + ["</posts>"],
    }


def _generate_language_files() -> dict[str, list[str]]:
    entries = [f"{name},https://example.org/" for name in LANGUAGES]
    edge_cases = ["", "Perl", "Perl,", "Spring,a,b", "Go,link,,", '"Rust",link', ",,"]
    return {"a.csv": ["name,link", *entries], "b.csv": ["Spring,link", *edge_cases]}
