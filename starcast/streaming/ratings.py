"""Incrementally update ratings and their derived tables from a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.jobs.maintenance import MaintainedRatings
from starcast.operators.ratings import PAIR_KEY, get_latest_ratings
from starcast.sources.rating_files import (
    REJECTED_LINE_SCHEMA,
    get_accepted_lines,
    parse_lines,
    get_rejected_lines,
    scan_text,
)
from starcast.sources.scratch import materialize
from starcast.sources.tables import RATING_SCHEMA, STREAM_OPTIONS
from starcast.store import Commit, Store, Table
from starcast.streaming.micro_batches import start_stream

FILE_RATINGS = Table(
    "ratings",
    f"{RATING_SCHEMA}, file_name string, line_no bigint",
    key=tuple(PAIR_KEY),
    sorted_by=tuple(PAIR_KEY),
)
REJECTED_LINES = Table("rejected", REJECTED_LINE_SCHEMA)


def merge_update_stream(
    updates: DataFrame,
    maintained: MaintainedRatings,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge a stream of raw updates into stored ratings, means, weights, predictions or vectors."""
    return start_stream(updates, maintained.store, maintained.merge, trigger_interval)


def ingest_folder(
    spark: SparkSession, input_dir: str, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the rating CSV files that appear in ``input_dir`` into ``FILE_RATINGS`` at ``path``.

    For each user-item pair, the row with the greatest file name and line number is kept, regardless
    of file arrival order. Malformed lines are written to ``REJECTED_LINES``.
    """

    def merge_batch(lines: DataFrame, commit: Commit) -> None:
        commit.merge(REJECTED_LINES, get_rejected_lines(lines))
        incoming = materialize(
            get_latest_ratings(
                get_accepted_lines(lines).select(*PAIR_KEY, "stars", "seq")
            )
        )
        existing = commit.read_for(FILE_RATINGS, incoming).select(
            *PAIR_KEY, F.struct("file_name", "line_no").alias("stored_seq")
        )
        upserts = incoming.join(existing, PAIR_KEY, "left").filter(
            "stored_seq IS NULL OR seq > stored_seq"
        )
        commit.merge(FILE_RATINGS, upserts.select(*PAIR_KEY, "stars", "seq.*"))

    text_stream = scan_text(spark.readStream.options(**STREAM_OPTIONS), input_dir)
    return start_stream(
        text_stream,
        Store(spark, path),
        merge_batch,
        trigger_interval,
        prepare=lambda batch: parse_lines(batch, input_dir, spark),
    )
