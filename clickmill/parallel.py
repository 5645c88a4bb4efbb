"""Run independent Spark jobs concurrently, so that straggler tasks don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_JOBS = 8


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the jobs concurrently and return their results in submission order.

    A failure doesn't stop the other jobs; the first exception is raised once all have finished.
    The jobs inherit the caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
