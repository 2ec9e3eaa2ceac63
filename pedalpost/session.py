"""Helpers for creating and configuring a Spark session."""

import contextlib
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

DEFAULT_SPARK_CONF = {
    # Recording the Python call site of every column takes longer than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One pass of an iterative algorithm can generate more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The streams accept arbitrarily late data, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``master``, defaulting to the one set by ``spark-submit``.

    The settings only affect performance. Results are the same on any session, regardless of its
    time zone, locale or ANSI mode.
    """
    builder = SparkSession.builder.appName("pedalpost")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(overrides or {})}).getOrCreate()


def get_target_partition_count(spark: SparkSession) -> int:
    """Return a partition count that keeps every core busy, for stages that AQE cannot tune."""
    return min(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
        2 * spark.sparkContext.defaultParallelism,
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that small jobs do not leave cores idle.

    Jobs inherit the caller's job group and scheduler pool. A failure is raised after all steps
    have finished. The steps share the session, so they must not change its configuration.
    """
    with ThreadPoolExecutor(len(steps)) as thread_pool:
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(previous_values.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
