"""Submit independent Spark jobs concurrently, so that small datasets do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently and return the results in input order.

    Jobs inherit the caller's job group, tags and scheduler pool.
    """
    if len(items) <= 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Wrap each job separately: threads sharing one copy of the local properties would overwrite each other's values.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
