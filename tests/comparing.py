"""Helpers for comparing Spark query results with reference SQL run in DuckDB."""

import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa

from starcast.sources.tables import SCHEMAS


def run_sql(sql, data_dir, *parameters):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql, params=parameters or None))


def fetch_sql_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual), _sort_table(expected)
    ):
        assert actual_col.type.id == expected_col.type.id, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.null_count == expected_col.null_count, name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-11, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_matches_sql(result, sql, data_dir):
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def run_concurrently(tasks):
    """Run a dict of callables in a thread pool and return their results by name.

    Small Spark jobs spend most of their time waiting, so they overlap well.
    """
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


@contextmanager
def measuring(spark):
    """Yield a counter that is filled on exit with the input and shuffle write metrics of the block's jobs."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    for stage_id in {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }:
        stage_data = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            inputRecords=stage_data.inputRecords(),
            shuffleWriteRecords=stage_data.shuffleWriteRecords(),
        )
        metrics.update(shuffleWriteBytes=stage_data.shuffleWriteBytes())
        metrics["largestShuffle"] = max(
            metrics["largestShuffle"], stage_data.shuffleWriteRecords()
        )


def _sort_table(table):
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields]).columns
