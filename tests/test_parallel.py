"""Tests for running Spark actions concurrently."""

import time

import pytest

from stormwarden.parallel import (
    run_concurrently,
    run_concurrently_by_key,
    estimate_task_count,
)


def test_preserves_result_order_and_job_description(spark):
    sc = spark.sparkContext

    def run_count_job(size):
        return spark.range(size).count(), sc.getLocalProperty("spark.job.description")

    sc.setJobDescription("nightly")
    try:
        results = run_concurrently_by_key(spark, [3, 1], run_count_job)
    finally:
        sc.setJobDescription(None)
    assert list(results.items()) == [(3, (3, "nightly")), (1, (1, "nightly"))]
    assert run_concurrently(spark) == []


def test_failure_cancels_other_jobs_in_nested_threads(spark):
    def run_ten_minute_job():
        spark.range(0, 60_000, numPartitions=1).filter(
            "java_method('java.lang.Thread', 'sleep', 10L) = 'x'"
        ).count()

    start_time = time.monotonic()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: run_concurrently(spark, run_ten_minute_job), lambda: 1 / 0
        )
    assert time.monotonic() - start_time < 120


def test_task_count_saturates_cores_then_caps_rows_per_task(spark):
    cores = max(spark.sparkContext.defaultParallelism, 2)
    task_counts = [
        estimate_task_count(spark, num_rows, fewest=10, most=100)
        for num_rows in (0, 50 * cores, 300 * cores)
    ]
    assert task_counts == [2, cores, 3 * cores]
