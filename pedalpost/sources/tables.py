"""Schemas and loaders for the stored tables: one Parquet dataset per table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

# Trip and station columns, in the same order as the fields in the source files.
TRIP_COLUMNS = {
    "trip_id": "bigint",
    "duration": "int",
    "start_date": "timestamp_ntz",
    "start_station": "string",
    "start_terminal": "bigint",
    "end_date": "timestamp_ntz",
    "end_station": "string",
    "end_terminal": "bigint",
    "bike_id": "bigint",
    "subscription_type": "string",
    "zip_code": "string",
}
STATION_COLUMNS = {
    "station_id": "bigint",
    "name": "string",
    "lat": "double",
    "lon": "double",
    "dock_count": "int",
    "landmark": "string",
    "installation": "string",
}
_ARCHIVE_COLUMNS = {"file_name": "string", "byte_offset": "bigint", "line": "string"}

TABLE_SCHEMAS = {
    "trips": TRIP_COLUMNS,
    "stations": STATION_COLUMNS,
    "posts": {"post_id": "bigint", "creation_date": "string", "tags": "string"},
    "languages": {"name": "string", "link": "string"},
    "trip_lines": _ARCHIVE_COLUMNS,
    "station_lines": _ARCHIVE_COLUMNS,
    "post_lines": _ARCHIVE_COLUMNS,
    "language_lines": _ARCHIVE_COLUMNS,
}


def table_schema(table_name: str) -> str:
    """Return a stored table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}"
        for column, data_type in TABLE_SCHEMAS[table_name].items()
    )


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(table_schema(table_name)).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Load several tables from the same data directory."""
    return [load_table(spark, data_dir, table_name) for table_name in table_names]
