"""Test helpers and synthetic documents, including the edge cases that operators must handle."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns or are awkward to reference.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "count",
    "score",
    "lines",
    "spans",
    "block",
    "ids",
    "TEXT",
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words; texts from different seeds share almost no word bigrams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return ``doc_id, text`` rows with nulls, empty and very long texts, ties and duplicates."""
    shared_text = generate_text(1, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c "),
        (4, "one"),
        (5, shared_text),
        (5, shared_text),
        (6, generate_text(2, 30)),
        (6, generate_text(3, 30)),
        (None, shared_text),
        (None, None),
        (
            -8,
            "Größe\u00a0İstanbul 東京\u3000タワー 🙂🙂 \x00 end's 12345 <|endoftext|>",
        ),
        (2**40, f"{generate_text(4, 30_000)}\n{shared_text}"),
        (9, "a" * 50_000),
    ]


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from tuples, adding columns with conflicting names."""
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "double": pa.float64(),
    }
    arrow_schema = pa.schema(
        [
            (name, arrow_types[data_type])
            for name, data_type in map(str.split, schema.split(","))
        ]
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return spark.createDataFrame(arrow_table).coalesce(3).select("*", *extra_columns)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``doc_id, text`` rows."""
    return table(spark, "doc_id bigint, text string", rows)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a stored table without Spark."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_rows_equal(result: DataFrame, expected) -> None:
    """Assert that a result has the expected rows, in any order."""
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
