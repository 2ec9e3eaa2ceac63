"""Readers for post dumps: XML files with one ``<row .../>`` element per line under a root element.

Dumps are read as text because Spark's XML source assigns each file to a single task. Rows are
detected by their content, so the XML header and footer may have any length or be missing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpost.functions.columns import evaluate_once
from pedalpost.functions.parsing import require_valid, parse_as
from pedalpost.operators.positions import POSITION_COLUMNS, keep_latest_records
from pedalpost.sources.lines import read_lines, read_text

# Mappings from XML attribute name to output column name.
_TEXT_ATTRIBUTES = {"CreationDate": "creation_date", "Tags": "tags"}
_ID_ATTRIBUTES = {
    "Id": "post_id",
    "PostTypeId": "post_type",
    "ParentId": "parent_id",
    "OwnerUserId": "author_id",
}
_ATTRIBUTES = _TEXT_ATTRIBUTES | _ID_ATTRIBUTES

CANDIDATE_ROW_PATTERN = r"^[ \t]*<row"

_ATTRIBUTE_NAME_PATTERN = "|".join(_ATTRIBUTES)
_WHITESPACE_PATTERN = r"[\ \t\r]"
_SIMPLE_ROW_PATTERN = rf"""(?x) ^[\ \t]*+ <row
    (?: {_WHITESPACE_PATTERN}++ (?: {_ATTRIBUTE_NAME_PATTERN} | (?!(?i:{_ATTRIBUTE_NAME_PATTERN})\b) \w++ )
        {_WHITESPACE_PATTERN}*+ = {_WHITESPACE_PATTERN}*+ (?: "[^"]*+" | '[^']*+' ) )*+
    {_WHITESPACE_PATTERN}*+ (?: /> | ></row> ) {_WHITESPACE_PATTERN}*+ \z"""
_MAX_SIMPLE_ROW_LENGTH = 500_000


def is_candidate_row(line: Column) -> Column:
    """Check whether a line looks like a post row rather than a header, footer or blank line."""
    return line.rlike(CANDIDATE_ROW_PATTERN)


def with_parsed_post(lines: DataFrame) -> DataFrame:
    """Add a ``post`` struct of decoded attributes, null unless the line is one well-formed row."""
    line = F.col("line")
    post = F.when(is_simple_row(line), _parse_simple_row(line)).when(
        _is_well_formed_row(line), _parse_with_xpath(line)
    )
    return lines.withColumn("post", evaluate_once(post))


def parse_posts(
    lines: DataFrame, *extra_columns: str, strict: bool = False
) -> DataFrame:
    """Parse dump lines into ``post_id, creation_date, tags`` plus ``extra_columns``.

    ``extra_columns`` may name input columns as well as ``post_type``, ``parent_id`` and
    ``author_id``. Malformed rows are dropped, or fail the job if ``strict`` is set.
    """
    parsed = with_parsed_post(lines.filter(is_candidate_row(F.col("line"))))
    post = F.col("post")
    if strict:
        validated_post = require_valid(
            post, post.isNotNull(), F.lit("ill-formed XML"), F.col("line")
        )
        parsed = parsed.withColumn("post", validated_post)
    else:
        parsed = parsed.filter(post.isNotNull())
    id_columns = {
        column: parse_as(post[column], "bigint") for column in _ID_ATTRIBUTES.values()
    }
    return parsed.withColumns(id_columns).select(
        "post_id", "post.creation_date", "post.tags", *extra_columns
    )


def parse_tagged_posts(
    lines: DataFrame, *extra_columns: str, strict: bool = False
) -> DataFrame:
    """Like ``parse_posts``, but return only posts with tags.

    Unless ``strict`` is set, lines without tags (such as answers) are filtered out before parsing.
    """
    if not strict:
        lines = lines.filter(F.col("line").contains("Tags"))
    return parse_posts(lines, *extra_columns, strict=strict).dropna(subset="tags")


def read_posts(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read dump files into ``post_id, creation_date, tags``."""
    return parse_posts(read_text(spark, path), strict=strict)


def read_latest_posts(spark: SparkSession, path: str, *extra_columns: str) -> DataFrame:
    """Read the latest record for each post id in a dump, by file name and then line position."""
    posts = parse_posts(
        read_lines(spark, path), *extra_columns, *POSITION_COLUMNS
    ).dropna(subset="post_id")
    return keep_latest_records(posts, "post_id").drop(*POSITION_COLUMNS)


def is_simple_row(line: Column) -> Column:
    """Check whether a line is safe to parse with ``from_xml``, as nearly all dump lines are.

    ``from_xml`` is fast, but it ignores text after the element, matches names case-insensitively,
    rejects very long attributes and accepts two illegal XML characters (U+FFFE and U+FFFF).
    """
    return (
        (F.octet_length(line) <= _MAX_SIMPLE_ROW_LENGTH)
        & line.rlike(_SIMPLE_ROW_PATTERN)
        & ~line.contains(chr(0xFFFE))
        & ~line.contains(chr(0xFFFF))
    )


def _parse_simple_row(line: Column) -> Column:
    schema = ", ".join(f"_{name} string" for name in [*_ATTRIBUTES, "corrupt_record"])
    parsed = F.from_xml(line, schema, {"ignoreSurroundingSpaces": "false"})

    def extract_attributes(row: Column) -> Column:
        values = (row[f"_{name}"].alias(column) for name, column in _ATTRIBUTES.items())
        return F.when(row["_corrupt_record"].isNull(), F.struct(*values))

    # The one-element array binds the parsed row to a variable, so the line is parsed only once.
    return F.transform(F.array(parsed), extract_attributes)[0]


def _is_well_formed_row(line: Column) -> Column:
    """Validate a line with a full XML parser, since ``xpath`` fails the job on malformed input."""
    document = F.try_reflect(F.lit("scala.xml.XML"), F.lit("loadString"), line)
    return line.rlike(r"^[ \t]*<row[\s/>]") & document.isNotNull()


def _parse_with_xpath(line: Column) -> Column:
    return F.struct(
        *(
            F.get(F.xpath(line, F.lit(f"/*/@*[name() = '{name}']")), 0).alias(column)
            for name, column in _ATTRIBUTES.items()
        )
    )
