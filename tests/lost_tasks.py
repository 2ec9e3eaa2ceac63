"""Simulate executor loss by unregistering a query's shuffle map output."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def assert_stable_after_task_loss(df: DataFrame) -> None:
    """Assert that a result is unchanged after recomputing every second map task of each shuffle.

    Downstream stages read both original and recomputed output, exposing nondeterministic tasks.
    """
    original_rows = sorted(df.collect(), key=repr)
    task_counts = _count_shuffle_map_tasks(df._jdf.queryExecution().toRdd())
    assert original_rows and task_counts

    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    address = spark_env.blockManager().shuffleServerId()
    for shuffle_id, num_tasks in task_counts.items():
        for map_index in range(0, num_tasks, 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, address)
        assert tracker.getNumAvailableOutputs(shuffle_id) == num_tasks // 2

    assert sorted(df.collect(), key=repr) == original_rows
    assert {
        shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
        for shuffle_id in task_counts
    } == task_counts


def _count_shuffle_map_tasks(rdd: JavaObject) -> dict[int, int]:
    """Return the number of map tasks for each shuffle ID in an RDD's lineage."""
    task_counts = {}
    dependencies = rdd.dependencies().iterator()
    while dependencies.hasNext():
        dependency = dependencies.next()
        if dependency.getClass().getSimpleName() == "ShuffleDependency":
            task_counts[dependency.shuffleId()] = dependency.rdd().getNumPartitions()
        task_counts |= _count_shuffle_map_tasks(dependency.rdd())
    return task_counts
