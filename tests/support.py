"""Test helpers for reading and writing data directories without Spark and comparing results."""

import contextlib
import io
import math
from collections.abc import Callable
from pathlib import Path
from xml.sax.saxutils import quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pedalpost.sources.tables import TABLE_SCHEMAS

CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.shuffle.partitions": "4",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write each table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        records = [dict(zip(columns, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def create_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema such as ``id bigint, name string``."""
    fields = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def write_files(directory: Path, files: dict[str, list[str]]) -> str:
    """Write text files, given as lists of lines, to a directory."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def make_trip_line(trip_id: int, duration: int) -> str:
    """Return a valid CSV line for a trip file."""
    return f"{trip_id},{duration},2023-01-01 8:0,A,1,2023-01-01 8:5,B,2,7,Customer,z"


def make_post_line(post_id: int, year: int, tags: str) -> str:
    """Return a valid XML line for a post dump."""
    return f'  <row Id="{post_id}" CreationDate="{year}-06-01T12:00:00" Tags={quoteattr(tags)} />'


def make_archive_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Convert text file contents to ``(file_name, byte_offset, line)`` rows."""
    rows = []
    for name, lines in files.items():
        offset = 0
        for line in lines:
            rows.append((name, offset, line))
            offset += len(line.encode()) + 1
    return rows


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records its jobs wrote."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its jobs read from files."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    # In long sessions, the status store evicts skipped stages early; they wrote no rows anyway.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _sort_key(row: tuple) -> list:
    """Build a sort key with floats last, so rounding errors do not change the row order."""
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (type(value).__name__, 0 if value is None else value) for value in floats_last
    ]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort expected rows in the same order as ``collect_sorted_rows``."""
    return sorted(map(tuple, rows), key=_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the reference SQL run on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = pa.table(connection.sql(sql))
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
