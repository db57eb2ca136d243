"""Submit independent Spark jobs concurrently, as Spark's own model tuners do."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PARALLELISM = 3
MAX_CONCURRENT_RATINGS = 2_000_000


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run ``jobs`` in a thread pool to use otherwise idle cores, and return results in input order."""
    # Wrap each job separately, because a single wrapper would share its mutable job properties.
    wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(PARALLELISM) as pool:
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        return [future.result() for future in futures]


def run_concurrently_if_small(
    spark: SparkSession, n_ratings: int, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run ``jobs`` concurrently for small inputs and sequentially for large ones.

    A large job already saturates the cores, and concurrent shuffles would increase peak disk usage.
    """
    return (
        [job() for job in jobs]
        if n_ratings > MAX_CONCURRENT_RATINGS
        else run_concurrently(spark, jobs)
    )
