"""Tests for running Spark jobs concurrently."""

from functools import partial
from threading import Barrier

from starcast.operators.concurrency import run_concurrently


def test_steps_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def run_step(name):
        sc.setLocalProperty("step", name)
        barrier.wait()
        return sc.getLocalProperty("owner"), sc.getLocalProperty("step")

    sc.setLocalProperty("owner", "caller")
    try:
        results = run_concurrently(spark, [partial(run_step, name) for name in "ab"])
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [("caller", "a"), ("caller", "b")]
