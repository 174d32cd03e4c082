"""Parallelism helpers for estimating task counts and running independent Spark actions concurrently."""

import math
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


def estimate_task_count(spark: SparkSession, rows: int, fewest: int, most: int) -> int:
    """Estimate the task count for a compute-heavy step, which Spark would otherwise size by input bytes alone.

    Target about ``fewest`` rows per task until every core has a task, and never exceed ``most`` rows per task.
    """
    return max(
        2,
        min(spark.sparkContext.defaultParallelism, math.ceil(rows / fewest)),
        math.ceil(rows / most),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently, so that one keeps the cluster busy while another plans or commits.

    Their jobs inherit the caller's job group and scheduler pool. Results are returned in input order. If one
    action fails, the jobs of the others are cancelled and its error is raised.
    """
    sc = spark.sparkContext
    job_tag = f"stormwarden-{uuid.uuid4().hex}"

    def run_with_job_tag(action: Callable[[], Any]) -> Any:
        sc.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_job_tag), action)
            for action in actions
        ]
        try:
            for completed in as_completed(futures):
                completed.result()
        finally:
            while wait(futures, timeout=0.1).not_done:
                sc.cancelJobsWithTag(job_tag)
    return [future.result() for future in futures]


def run_concurrently_by_key(
    spark: SparkSession, keys: Iterable[Key], action: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run the action concurrently for each key and return the results by key."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *(partial(action, key) for key in keys)))
    )
