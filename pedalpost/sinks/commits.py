"""Atomic appends to a folder.

Each write goes to its own subfolder and becomes visible only once its commit marker exists. An
interrupted write leaves a subfolder that readers ignore. Nothing is renamed, overwritten or
deleted, so this is also safe on object stores. A folder must have only one writer at a time.
"""

import contextlib
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pedalpost import filesystem

_COMMIT_MARKER_DIR = "_committed"
_BATCH_PREFIX = "batch-"

# Markers are sharded into subfolders so that finding the latest does not require a full listing.
_MARKERS_PER_FOLDER = 1000


class Commit(NamedTuple):
    """The sequence number, writer-supplied label and full name of a single write."""

    number: int
    label: str
    name: str

    @classmethod
    def named(cls, name: str) -> "Commit":
        """Parse a commit name of the form ``<number>.<label>.<uuid>``."""
        number, label, _ = name.split(".")
        return cls(int(number), label, name)

    def marker(self, folder: str) -> str:
        """Return the path of the file that marks this write as committed."""
        return f"{folder}/{_COMMIT_MARKER_DIR}/{self.number // _MARKERS_PER_FOLDER:08d}/{self.name}"


def commits(spark: SparkSession, folder: str) -> Iterator[Commit]:
    """Yield completed commits, newest first. A long-running stream can produce very many."""
    for shard in filesystem.iter_names_descending(
        spark, f"{folder}/{_COMMIT_MARKER_DIR}"
    ):
        for name in filesystem.iter_names_descending(
            spark, f"{folder}/{_COMMIT_MARKER_DIR}/{shard}"
        ):
            yield Commit.named(name)


@contextlib.contextmanager
def new_commit(spark: SparkSession, folder: str, label: str) -> Iterator[Commit]:
    """Yield a uniquely named commit, and write its marker if the block exits without an error."""
    number = next((commit.number for commit in commits(spark, folder)), 0) + 1
    commit = Commit.named(f"{number:08d}.{label}.{uuid.uuid4().hex}")
    yield commit
    filesystem.create_marker(spark, commit.marker(folder))


def batch_label(batch_id: int) -> str:
    """Return the commit label for a streaming micro-batch."""
    return f"{_BATCH_PREFIX}{batch_id}"


def is_last_committed_batch(spark: SparkSession, folder: str, batch_id: int) -> bool:
    """Return whether this is the last committed micro-batch, which a restart may replay."""
    labels = (
        commit.label
        for commit in commits(spark, folder)
        if commit.label.startswith(_BATCH_PREFIX)
    )
    return next(labels, None) == batch_label(batch_id)


def append_batch_idempotent(batch_df: DataFrame, folder: str, batch_id: int) -> None:
    """Append a micro-batch unless it is a replay of the last committed one."""
    if not is_last_committed_batch(batch_df.sparkSession, folder, batch_id):
        with new_commit(batch_df.sparkSession, folder, batch_label(batch_id)) as commit:
            batch_df.write.parquet(f"{folder}/{commit.name}")


def read_committed(
    spark: SparkSession, folder: str, schema: str, subfolder: str = ""
) -> DataFrame:
    """Read the Parquet files of all commits, optionally limited to a ``subfolder`` of each."""
    paths = [f"{folder}/{commit.name}/{subfolder}" for commit in commits(spark, folder)]
    return spark.read.schema(schema).parquet(*paths)
