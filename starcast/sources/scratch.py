"""Materialize intermediate tables on shared storage.

A result that is read more than once, or that feeds the next iteration of a loop, is written as Parquet
under ``spark.checkpoint.dir``. This protects it from executor loss, truncates its lineage, and
gives the optimizer accurate size statistics. Its shuffle files are cleaned up once it is written.

All scratch data is stored in one uniquely named folder per application, which is deleted when the
application exits. Nothing outside that folder is ever deleted.
"""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starcast.session import is_local
from starcast.sources.filesystem import resolve_hadoop_path

_lock = threading.Lock()
_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_previous_cleanup_conf: dict[SparkSession, str] = {}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path on shared storage."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Write ``rows`` to scratch storage and read the result back, in the ``reader`` session if given.

    ``compact`` enables stronger compression. Spark chooses broadcast joins by on-disk size, so use
    it for tables that are only scanned, or for vector tables, which compress poorly.
    """
    if rows in _table_paths and reader is None:
        return rows
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, "table")
    # Disabling dictionary encoding speeds up the write and keeps the on-disk size, which Spark
    # uses to choose broadcast joins, close to the in-memory size.
    with short_lived_shuffles(rows.sparkSession):
        writer = rows.write.option("parquet.enable.dictionary", False)
        writer.parquet(path, compression="zstd" if compact else None)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _table_paths[materialized] = path
    return materialized


def materialize_and_measure(
    rows: DataFrame, /, compact: bool = False, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute ``aggregates`` over the rows in the same pass."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        materialize(rows.observe(observation, *metric_exprs), compact=compact),
        observation.get,
    )


def drop_materialized(df: DataFrame) -> None:
    """Delete the files of a table created by :func:`materialize`. No-op for any other DataFrame."""
    if path := _table_paths.pop(df, None):
        _delete_path(df.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Delete the block's scratch tables on exit, so they do not accumulate in long-running jobs.

    Yields a variant of :func:`materialize` for results that must outlive the block.
    """
    folder = new_scratch_path(spark, "scope")
    outer_context = copy_context()
    token = _scope_folder.set(folder)
    try:
        yield lambda rows, **options: outer_context.run(
            materialize, rows.select("*"), **options
        )
    finally:
        _scope_folder.reset(token)
        _delete_path(spark, folder)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files as soon as the query ends, within the block.

    Otherwise cleanup waits for garbage collection, and a job that writes tables in sequence needs
    disk space for all its shuffles rather than just the largest. Blocks in different threads may
    overlap; the last one to exit restores the session's setting.
    """
    with _lock:
        if not _cleanup_ref_counts[spark]:
            _previous_cleanup_conf[spark] = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, _previous_cleanup_conf.pop(spark))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless the session is local."""
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    app_key = (spark.sparkContext.applicationId, shared_folder)
    with _lock:
        if app_key not in _application_folders:
            folder = f"{shared_folder}/starcast-{uuid.uuid4().hex}"
            fs, hadoop_path = resolve_hadoop_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[app_key] = folder
        return _application_folders[app_key]


def _delete_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
