"""Tests for running independent steps concurrently."""

import threading
import time

import pytest

from pedalpost.session import run_concurrently


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def count_rows(num_rows):
        barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(5), lambda: count_rows(3)) == [
        5,
        3,
    ]


def test_steps_inherit_scheduler_pool_from_caller(spark):
    sc = spark.sparkContext
    pool_property = "spark.scheduler.pool"
    sc.setLocalProperty(pool_property, "reports")
    try:
        assert run_concurrently(spark, lambda: sc.getLocalProperty(pool_property)) == [
            "reports"
        ]
    finally:
        sc.setLocalProperty(pool_property, None)


def test_exception_is_raised_only_after_other_steps_finish(spark):
    finished = threading.Event()

    def run_slow_step():
        time.sleep(0.2)
        finished.set()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_step)
    assert finished.is_set()
