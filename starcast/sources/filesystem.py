"""Metadata and small-file helpers for any Hadoop-compatible file system (HDFS, object store, local)."""

import uuid

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``(FileSystem, Path)`` pair for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI path of ``path``, as it appears in Spark's file metadata."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a folder, glob pattern or missing path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    staging_path = f"{path}.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    commit_path(spark, staging_path, path)


def commit_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or folder to its final ``path``, which must not already exist."""
    fs, target = resolve_hadoop_path(spark, path)
    if fs.exists(target) or not fs.rename(
        resolve_hadoop_path(spark, staging_path)[1], target
    ):
        raise FileExistsError(f"{path} was already published by another writer")
