"""Scratch storage that is shared by all executors and survives executor loss."""

import functools
import tempfile
import threading
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

from pedalpost import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maps each checkpoint directory used by this run to the run's scratch directory inside it.
_run_folders: dict[str, str] = {}

# Maps each DataFrame returned by ``materialize`` to the directory that holds its data.
_materialized_folders: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)

# Ensures that concurrent steps use the same local temporary directory.
_local_folder_lock = threading.Lock()


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="pedalpost-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory configured for intermediate results.

    Only a local session may leave it unset. It then falls back to a temporary directory that
    lasts for the lifetime of this process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    with _local_folder_lock:
        return _get_local_temp_folder().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory under the checkpoint directory."""
    checkpoint_dir = get_checkpoint_dir(spark)
    run_dir = _run_folders.setdefault(
        checkpoint_dir, f"{checkpoint_dir}/pedalpost-{uuid.uuid4().hex}"
    )
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex}"


def cleanup_scratch_folders(spark: SparkSession) -> None:
    """Delete this run's scratch directories. Call only after all results have been consumed."""
    while _run_folders:
        fs, hadoop_path = filesystem.resolve_hadoop_path(
            spark, _run_folders.popitem()[1]
        )
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts the result only if it really is small.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    materialized = spark.read.schema(df.schema).parquet(path)
    _materialized_folders[materialized] = path
    return materialized


def release_materialized(*dfs: DataFrame) -> None:
    """Delete ``materialize`` results that will not be read again; ignore any other DataFrame."""
    for df in dfs:
        if path := _materialized_folders.pop(df, None):
            fs, hadoop_path = filesystem.resolve_hadoop_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)


def checkpoint_iteration(previous_state: DataFrame, next_state: DataFrame) -> DataFrame:
    """Materialize a loop's next state and release the previous one to bound storage use."""
    materialized = materialize(next_state)
    release_materialized(previous_state)
    return materialized
