"""DuckDB SQL fragments shared by the named queries."""

TAG_SQL = "unnest(regexp_extract_all(tags, '<([^<>]+)>', 1))"
YEAR_SQL = "TRY_CAST(regexp_extract(creation_date, '^[0-9]{4}') AS INT)"

VOCABULARY_SQL = (
    "SELECT DISTINCT lower(name) AS language FROM languages WHERE name IS NOT NULL"
)
TAG_SETS_SQL = f"SELECT DISTINCT post_id, {TAG_SQL} AS tag FROM posts"
TAG_USES_SQL = f"""
SELECT tag, count(*) AS uses FROM (SELECT {TAG_SQL} AS tag FROM posts) GROUP BY tag
"""

LANDMARKS_SQL = """
SELECT station_id, min(landmark) AS landmark FROM stations WHERE landmark IS NOT NULL GROUP BY ALL
"""
POINTS_SQL = """
SELECT station_id, lat, lon FROM stations WHERE isfinite(lat) AND isfinite(lon)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY lat, lon) = 1
"""
DISTANCE_SQL = (
    "sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon))"
)


def post_tags_sql(posts: str, *passthrough_columns: str) -> str:
    """Build SQL that explodes dated posts' tags into (``passthrough_columns``, year, tag) rows."""
    columns = ", ".join(
        [*passthrough_columns, f"{YEAR_SQL} AS year", f"{TAG_SQL} AS tag"]
    )
    return f"SELECT {columns} FROM {posts} WHERE year IS NOT NULL"


def language_ranking_sql(
    posts: str, vocabulary: str, years: tuple[int, int], top: int
) -> str:
    """Build SQL for the ``top`` most tagged languages per year in the inclusive ``years`` range."""
    return f"""
    SELECT year AS "Year", tag AS "Language", count(*) AS "Count"
    FROM ({post_tags_sql(posts)})
    WHERE year BETWEEN {years[0]} AND {years[1]} AND tag IN ({vocabulary})
    GROUP BY year, tag
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, tag) <= {top}
    """


def _parse_integer_sql(field_index: int, data_type: str) -> str:
    format_check = f"regexp_full_match(f[{field_index}], ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {format_check} THEN TRY_CAST(trim(f[{field_index}], ' ') AS {data_type}) END"


def _parse_decimal_sql(field_index: int) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST(trim(f[{field_index}], ' ') AS DOUBLE)"
    return f"if(regexp_full_match(f[{field_index}], '{pattern}') AND isfinite({value}), {value}, NULL)"


def _parse_timestamp_sql(field_index: int) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01]?[0-9]|2[0-3]):[0-5]?[0-9]"
    format_check = f"regexp_full_match(f[{field_index}], '{pattern}') AND f[{field_index}] >= '0001'"
    return f"CASE WHEN {format_check} THEN try_strptime(f[{field_index}], '%Y-%m-%d %H:%M') END"


CHECKED_TRIP_LINES_SQL = f"""
SELECT file_name, byte_offset, line,
       {_parse_integer_sql(1, "BIGINT")} AS trip_id, {_parse_integer_sql(2, "INT")} AS duration,
       {_parse_timestamp_sql(3)} AS start_date, f[4] AS start_station, {_parse_integer_sql(5, "BIGINT")} AS start_terminal,
       {_parse_timestamp_sql(6)} AS end_date, f[7] AS end_station, {_parse_integer_sql(8, "BIGINT")} AS end_terminal,
       {_parse_integer_sql(9, "BIGINT")} AS bike_id, f[10] AS subscription_type, f[11] AS zip_code,
       CASE WHEN len(f) < 11 THEN 'short_row'
            WHEN trip_id IS NULL THEN 'trip_id'
            WHEN duration IS NULL THEN 'duration'
            WHEN start_date IS NULL THEN 'start_date'
            WHEN start_terminal IS NULL THEN 'start_terminal'
            WHEN end_date IS NULL THEN 'end_date'
            WHEN end_terminal IS NULL THEN 'end_terminal'
            WHEN bike_id IS NULL THEN 'bike_id' END AS reason
FROM (SELECT *, string_split(line, ',') AS f FROM trip_lines)
"""
_TRIP_FIELDS = "* EXCLUDE (file_name, byte_offset, line, reason)"
DELIVERED_TRIPS_SQL = (
    f"SELECT {_TRIP_FIELDS} FROM ({CHECKED_TRIP_LINES_SQL}) WHERE reason IS NULL"
)

DELIVERED_STATIONS_SQL = f"""
SELECT {_parse_integer_sql(1, "BIGINT")} AS station_id, f[2] AS name, {_parse_decimal_sql(3)} AS lat,
       {_parse_decimal_sql(4)} AS lon, {_parse_integer_sql(5, "INT")} AS dock_count, f[6] AS landmark,
       f[7] AS installation
FROM (SELECT *, string_split(line, ',') AS f FROM station_lines)
WHERE len(f) >= 7 AND station_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  AND dock_count IS NOT NULL
"""


def latest_records_sql(source_sql: str, key: str) -> str:
    """Build SQL that deduplicates on ``key``, keeping the last row by file name and byte offset."""
    return f"""{source_sql}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_name DESC, byte_offset DESC) = 1
    """


# DuckDB has no XML parser. These patterns cover rows without child elements, as found in the dumps;
# the tests check other XML structures against a full parser.
_XML_ESCAPE_PATTERN = "&(?:lt|gt|amp|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);"
_XML_VALUE_PATTERN = f"""(?:"(?:[^"<&]|{_XML_ESCAPE_PATTERN})*"|''(?:[^''<&]|{_XML_ESCAPE_PATTERN})*'')"""
_XML_ATTRIBUTE_PATTERN = rf"\s+[A-Za-z_][\w.-]*\s*=\s*{_XML_VALUE_PATTERN}"
IS_CANDIDATE_SQL = r"regexp_matches(line, '^[ \t]*<row')"


def _extract_attribute_sql(name: str) -> str:
    quoted_value = rf"regexp_extract(line, '^\s*<row(?:{_XML_ATTRIBUTE_PATTERN})*?\s+{name}\s*=\s*({_XML_VALUE_PATTERN})', 1)"
    return f"""array_to_string([
        CASE WHEN piece LIKE '&#x%' THEN chr(('0' || piece[3:-2])::INT)
             WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INT)
             WHEN piece = '&lt;' THEN '<' WHEN piece = '&gt;' THEN '>'
             WHEN piece = '&amp;' THEN '&' WHEN piece = '&quot;' THEN '"'
             WHEN piece = '&apos;' THEN '''' ELSE replace(piece, chr(9), ' ') END
        FOR piece IN regexp_extract_all(nullif({quoted_value}, '')[2:-2], '&[^;]+;|[^&]+')], '')"""


CHECKED_POST_LINES_SQL = rf"""
SELECT file_name, byte_offset, line, {_parse_integer_sql(1, "BIGINT")} AS post_id,
       f[2] AS creation_date, f[3] AS tags,
       regexp_full_match(line, '[ \t]*<row(?:{_XML_ATTRIBUTE_PATTERN})*\s*(?:/>|>[^<&]*</row\s*>)\s*')
           AS well_formed
FROM (SELECT *, [{_extract_attribute_sql("Id")}, {_extract_attribute_sql("CreationDate")}, {_extract_attribute_sql("Tags")}] AS f
      FROM post_lines)
"""
DELIVERED_POSTS_SQL = f"""
SELECT post_id, creation_date, tags FROM ({CHECKED_POST_LINES_SQL}) WHERE well_formed
"""

_IDENTIFIED_POSTS_SQL = (
    f"FROM ({CHECKED_POST_LINES_SQL}) WHERE well_formed AND post_id IS NOT NULL"
)
TIMED_POSTS_SQL = f"""
SELECT post_id, tags, try_strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%g') AS time,
       {_parse_integer_sql(1, "BIGINT")} AS post_type, {_parse_integer_sql(2, "BIGINT")} AS parent_id,
       {_parse_integer_sql(3, "BIGINT")} AS author_id
FROM (SELECT post_id, creation_date, tags,
             [{_extract_attribute_sql("PostTypeId")}, {_extract_attribute_sql("ParentId")}, {_extract_attribute_sql("OwnerUserId")}] f
      FROM ({latest_records_sql(_IDENTIFIED_POSTS_SQL, "post_id")}))
WHERE strftime(time, '%Y-%m-%dT%H:%M:%S.%g') = creation_date AND creation_date >= '0001'
"""

DELIVERED_LANGUAGES_SQL = """
SELECT DISTINCT lower(f[1]) AS language
FROM (SELECT string_split(rtrim(line, ','), ',') AS f FROM language_lines
      QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) > 1)
WHERE len(f) = 2
"""
