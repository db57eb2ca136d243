"""Validate rating CSV files and load them into a typed table."""

import uuid
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.concurrency import run_concurrently
from starcast.operators.joins import lookup_join
from starcast.operators.ordering import with_group_row_number
from starcast.sources.filesystem import make_folder, commit_path
from starcast.sources.rating_files import (
    REJECTED_LINE_SCHEMA,
    get_accepted_lines,
    list_chunked_file_names,
    read_lines,
    get_rejected_lines,
    require_well_formed,
)
from starcast.sources.scratch import materialize
from starcast.sources.tables import RATING_SCHEMA
from starcast.store import Store, Table

INGESTED = Table(
    "ratings", f"dataset string, file_name string, line_no bigint, {RATING_SCHEMA}"
)
REJECTED = Table("rejected", f"dataset string, {REJECTED_LINE_SCHEMA}")

LINES_PER_CHUNK = 2_000_000


def read_datasets(
    spark: SparkSession, paths: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Read and validate the lines under each of ``paths``, adding its key as the ``dataset`` column.

    If ``strict``, a malformed line raises an error with its file name and line number.
    """
    datasets = run_concurrently(
        spark, (partial(read_lines, spark, path) for path in paths.values())
    )
    labeled = (
        lines.select(F.lit(name).alias("dataset"), "*")
        for name, lines in zip(paths, datasets)
    )
    lines = reduce(DataFrame.union, labeled)
    if strict:
        require_well_formed(lines)
    return lines


def validate_files(
    spark: SparkSession, paths: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Summarize validation results per file and status: ``dataset, file_name, status, n_lines, first_line_no``."""
    return (
        read_datasets(spark, paths, strict)
        .groupBy("dataset", "file_name", "status")
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def ingest_files(
    spark: SparkSession,
    paths: Mapping[str, str],
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Publish accepted lines to ``INGESTED`` and rejected lines to ``REJECTED``; return the ingested rows.

    A rerun overwrites both tables, so it never creates duplicates.
    """
    lines = read_datasets(spark, paths, strict)
    store = Store(spark, output_path)
    with store.commit() as commit:
        commit.replace(INGESTED, get_accepted_lines(lines))
        commit.replace(REJECTED, get_rejected_lines(lines))
    return store.read(INGESTED)


def restore_files(
    archive: DataFrame, folder: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> str:
    """Write the files archived in a ``line_id, file_name, line`` table to a new ``folder``.

    Large files are written in chunks by multiple tasks, in the layout that the file reader expects.
    """
    numbered = with_group_row_number(archive, ["file_name"], ["line_id"], "line_no")
    first_line = F.col("line_no") - (F.col("line_no") - 1) % lines_per_chunk
    partition_columns = ["file_name", "first_line"]
    chunks = numbered.withColumn("first_line", first_line).repartition(
        *partition_columns
    )
    ordered = chunks.sortWithinPartitions(*partition_columns, "line_no").select(
        *partition_columns, "line"
    )
    ordered.write.partitionBy(*partition_columns).option("maxRecordsPerFile", 0).text(
        folder
    )
    return folder


def restore_new_files(archive: DataFrame, path: str) -> str:
    """Restore files whose names have not been restored yet; return the folder containing all restored files.

    Files are staged and then committed together, so a stream on that folder never reads a partial file.
    """
    spark = archive.sparkSession
    folder = f"{path}/files"
    batch_id = uuid.uuid4().hex
    make_folder(spark, folder)
    new_files = materialize(
        archive.select("file_name")
        .distinct()
        .subtract(list_chunked_file_names(spark, folder))
    )
    if not new_files.isEmpty():
        staging = restore_files(
            lookup_join(archive, new_files, "file_name", "left_semi"),
            f"{path}/drafts/{batch_id}",
        )
        commit_path(spark, staging, f"{folder}/{batch_id}")
    return folder
