"""Read rating CSV files: a header, then ``user, item, stars`` by position, further fields ignored.

Files are scanned as splittable text. Every line gets its number within its file and a status, so
that a bad line can be reported exactly and "the last line wins" has a meaning.

A file too large to write from one task may be given in consecutive pieces, each in a folder
``file_name=<name>/first_line=<number of its first line>/``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from starcast.functions.csv_fields import (
    ACCEPTED_STATUSES,
    MALFORMED_STATUSES,
    parse_decimal,
    parse_leading_fields,
    line_status,
)
from starcast.sources.filesystem import get_uri_path
from starcast.sources.scratch import materialize

REJECTED_LINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"

_CHUNK_PATH_PATTERN = r"/file_name=([^/]+)/first_line=([0-9]+)/[^/]+$"
_SCHEME_AND_HOST_PATTERN = r"^[^/]*(//[^/]*)?"


class MalformedLineError(ValueError):
    """Raised when a strict read encounters a malformed line."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob pattern and parse it with :func:`parse_lines`."""
    return parse_lines(scan_text(spark.read, path), path, spark)


def read_ratings(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read accepted lines as ``user_id, item_id, stars, seq``; ``seq`` orders them by file and line."""
    lines = read_lines(spark, path)
    if strict:
        require_well_formed(lines)
    return get_accepted_lines(lines).select("user_id", "item_id", "stars", "seq")


def list_chunked_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of each file chunk under ``folder`` without reading its contents."""
    chunks = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    double_encoded_name = F.regexp_extract(
        "_metadata.file_path", _CHUNK_PATH_PATTERN, 1
    )
    return chunks.select(
        _percent_decode(_percent_decode(double_encoded_name)).alias("file_name")
    )


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read ``line, path, split_start`` for every line under ``path``, as a batch or a stream."""
    return (
        reader.option("recursiveFileLookup", True)
        .text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split_start"),
        )
    )


def parse_lines(raw_lines: DataFrame, root: str, spark: SparkSession) -> DataFrame:
    """Parse raw lines into ``file_name, line_no, status, user_id, item_id, stars, line``.

    ``raw_lines`` must be the unshuffled output of :func:`scan_text`. ``file_name`` is the file's path
    relative to ``root``. ``status`` is ``header``, ``blank``, ``short_row``, ``empty_id``,
    ``bad_stars``, ``out_of_range`` or ``ok``. The raw ``line`` is retained only if it is malformed.
    """
    line = F.col("line")
    fields = F.col("fields")
    status = F.col("status")
    parsed_lines = materialize(
        raw_lines.withColumns(
            {
                "position": F.monotonically_increasing_id(),
                "fields": parse_leading_fields(line),
            }
        )
        .withColumn("stars", parse_decimal(F.get(fields, 2)))
        .withColumn("status", line_status(line, fields, F.col("stars")))
        .select(
            "path",
            "split_start",
            "position",
            "status",
            F.get(fields, 0).alias("user_id"),
            F.get(fields, 1).alias("item_id"),
            "stars",
            F.when(status.isin(*MALFORMED_STATUSES), line).alias("line"),
        ),
        spark,
    )
    split_offsets = materialize(
        _compute_split_offsets(parsed_lines, get_uri_path(spark, root))
    )
    line_no = F.col("position") + F.col("offset")
    return parsed_lines.join(split_offsets, ["path", "split_start"]).select(
        "file_name",
        line_no.alias("line_no"),
        F.when(line_no == 1, "header").otherwise(status).alias("status"),
        "user_id",
        "item_id",
        "stars",
        "line",
    )


def get_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_name, line_no, user_id, item_id, stars, seq`` for lines that contain a rating."""
    accepted = lines.filter(F.col("status").isin(*ACCEPTED_STATUSES)).drop(
        "status", "line"
    )
    return accepted.withColumn("seq", F.struct("file_name", "line_no"))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_name, line_no, line, reason`` for malformed lines."""
    rejected = lines.filter(F.col("status").isin(*MALFORMED_STATUSES)).drop(
        "user_id", "item_id", "stars"
    )
    return rejected.withColumnRenamed("status", "reason")


def require_well_formed(lines: DataFrame) -> None:
    """Raise :class:`MalformedLineError` for the first malformed line, if there is one."""
    if bad_line := get_rejected_lines(lines).orderBy("file_name", "line_no").first():
        raise MalformedLineError(
            f"{bad_line.file_name}, line {bad_line.line_no}: {bad_line.reason}"
        )


def _compute_split_offsets(parsed_lines: DataFrame, root: str) -> DataFrame:
    """Return each split's file name and the ``offset`` that converts a position to a line number.

    A task reads a split in order, so positions within a split are consecutive.
    """
    splits = parsed_lines.groupBy("path", "split_start").agg(
        F.min("position").alias("first_position"), F.count("*").alias("n_lines")
    )
    preceding_splits = (
        Window.partitionBy("path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_line = F.coalesce(
        F.regexp_extract("path", _CHUNK_PATH_PATTERN, 2).try_cast("bigint"), F.lit(1)
    )
    offset = (
        first_line
        + F.zeroifnull(F.sum("n_lines").over(preceding_splits))
        - F.col("first_position")
    )

    uri_path = F.regexp_replace("path", _SCHEME_AND_HOST_PATTERN, "")
    encoded_name = (
        F.when(
            F.col("path").rlike(_CHUNK_PATH_PATTERN),
            _percent_decode(F.regexp_extract("path", _CHUNK_PATH_PATTERN, 1)),
        )
        .when(uri_path.startswith(f"{root}/"), F.substr(uri_path, F.lit(len(root) + 2)))
        .when(uri_path == root, F.substring_index(uri_path, "/", -1))
        .otherwise(uri_path)
    )
    return splits.select(
        "path",
        "split_start",
        _percent_decode(encoded_name).alias("file_name"),
        offset.alias("offset"),
    )


def _percent_decode(encoded: Column) -> Column:
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
