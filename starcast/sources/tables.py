"""Read the Parquet tables of a ratings dataset, each stored as ``<folder>/<name>.parquet``.

Explicit schemas avoid a schema inference job on each read and allow the feeds to be streamed.
Timestamps are timezone-naive and represent UTC, so results do not depend on the session time zone.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.filesystem import is_file

RATING_SCHEMA = "user_id string, item_id string, stars double"
RATING_LOG_SCHEMA = f"seq bigint, {RATING_SCHEMA}"
FILE_LINE_SCHEMA = "line_id bigint, file_name string, line string"
REVIEW_SCHEMA = f"review_id bigint, {RATING_SCHEMA}, reviewed_at timestamp_ntz"
UPDATE_SCHEMA = f"update_id bigint, {RATING_SCHEMA}, rated_at timestamp_ntz, received_at timestamp_ntz"
REQUEST_SCHEMA = (
    "request_id bigint, user_id string, item_id string, "
    "requested_at timestamp_ntz, received_at timestamp_ntz"
)

SCHEMAS = {
    "train_ratings": RATING_LOG_SCHEMA,
    "test_ratings": RATING_LOG_SCHEMA,
    "train_lines": FILE_LINE_SCHEMA,
    "test_lines": FILE_LINE_SCHEMA,
    "reviews": REVIEW_SCHEMA,
    "rating_updates": UPDATE_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
}

# Cap the micro-batch size, and raise maxFileAge so Spark does not skip files older than a week.
STREAM_OPTIONS = {"maxBytesPerTrigger": 16 * 2**30, "maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table without transforming it."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table as a stream; files added to it arrive as new micro-batches."""
    path = f"{data_dir}/{table_name}.parquet"
    if is_file(spark, path):
        # The file source requires a folder or a glob pattern, so wrap a single file in a glob.
        folder, file_name = posixpath.split(path)
        path = f"{folder}/{{{file_name}}}"
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**STREAM_OPTIONS)
        .parquet(path)
    )
