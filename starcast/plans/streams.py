"""Streaming queries that process all available input and return their output table.

Rerunning a query with the same ``work_dir`` processes only the data that arrived since the last run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.jobs.ingestion import restore_new_files
from starcast.jobs.maintenance import MaintainedMeans, MaintainedRatings
from starcast.jobs.online_factors import MaintainedFactors
from starcast.plans.inputs import train_ratings, load_train_rows, resolve_work_dir
from starcast.sources.tables import read_table, stream_table
from starcast.store import Store
from starcast.streaming import (
    drift,
    final_alarms,
    monitoring,
    ratings,
    scoring,
    session_windows,
    sessions,
)


def stream_ingest_rating_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Restore new training files to a landing directory, ingest them and return the latest ratings."""
    path = resolve_work_dir(spark, work_dir)
    landing_dir = restore_new_files(
        read_table(spark, data_dir, "train_lines"), f"{path}/inbox"
    )
    ratings.ingest_folder(spark, landing_dir, path).awaitTermination()
    return Store(spark, path).read(ratings.FILE_RATINGS).drop("line_no")


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the latest rating per user-item pair from the update stream."""
    ratings_state = MaintainedRatings(spark, resolve_work_dir(spark, work_dir))
    return _apply_streaming_updates(ratings_state, data_dir).drop("previous_stars")


def stream_running_means(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the running mean of each user and item in the update stream, including training ratings."""
    means_state = MaintainedMeans(spark, resolve_work_dir(spark, work_dir))
    means_state.initialize(train_ratings(spark, data_dir))
    return (
        _apply_streaming_updates(means_state, data_dir)
        .filter("is_updated")
        .select("role", "id", "n", "mean")
    )


def stream_online_factor_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit latent factors on the training set, then update them incrementally from the update stream."""
    factors_state = MaintainedFactors(spark, resolve_work_dir(spark, work_dir))
    return _apply_streaming_updates(
        factors_state.initialize(train_ratings(spark, data_dir)), data_dir
    )


def stream_score_item_cf(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each request with the item CF model built from the training set."""
    requests = stream_table(spark, data_dir, "score_requests")
    path = resolve_work_dir(spark, work_dir)
    scoring.score_requests_with_item_cf(
        requests, train_ratings(spark, data_dir), path
    ).awaitTermination()
    return Store(spark, path).read(scoring.RESPONSES)


def stream_score_als(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each request with a saved ALS model fitted on the training set."""
    requests = stream_table(spark, data_dir, "score_requests")
    path = resolve_work_dir(spark, work_dir)
    raw_ratings = read_table(spark, data_dir, "train_ratings")
    scoring.score_requests_with_als(
        requests, raw_ratings, path, is_log=True
    ).awaitTermination()
    return Store(spark, path).read(scoring.RESPONSES)


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track the daily error on incoming ratings of the item CF model built from the training set."""
    updates = stream_table(spark, data_dir, "rating_updates")
    path = resolve_work_dir(spark, work_dir)
    scorer = scoring.build_item_cf_scorer(train_ratings(spark, data_dir), path)
    monitoring.track_daily_accuracy(updates, scorer, path).awaitTermination()
    return (
        Store(spark, path).read(monitoring.DAILY_ACCURACY).drop("sq_error", "abs_error")
    )


def stream_cold_start_rates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count requests whose user or item is missing from the training set, over 7-day sliding windows."""
    requests = stream_table(spark, data_dir, "score_requests")
    path = resolve_work_dir(spark, work_dir)
    monitoring.track_cold_starts(
        requests, load_train_rows(spark, data_dir), path
    ).awaitTermination()
    return Store(spark, path).read(monitoring.COLD_START_RATES).drop("n_cold")


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join each request to its user-item pair's ratings in the next 7 days and compute the baseline error."""
    input_streams = (
        stream_table(spark, data_dir, name)
        for name in ("score_requests", "rating_updates")
    )
    path = resolve_work_dir(spark, work_dir)
    monitoring.match_outcomes(
        *input_streams, train_ratings(spark, data_dir), path
    ).awaitTermination()
    return Store(spark, path).read(monitoring.OUTCOMES)


def stream_request_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's requests on gaps over 30 minutes, counting requests and items per session."""
    requests = stream_table(spark, data_dir, "score_requests")
    path = resolve_work_dir(spark, work_dir)
    sessions.track_sessions(requests, path).awaitTermination()
    return Store(spark, path).read(sessions.SESSIONS)


def stream_item_drift_alarms(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate each training item's new ratings by day and flag sustained drift above or below its mean."""
    updates = stream_table(spark, data_dir, "rating_updates")
    path = resolve_work_dir(spark, work_dir)
    drift.track_drift(updates, train_ratings(spark, data_dir), path).awaitTermination()
    return Store(spark, path).read(drift.ITEM_DAYS).drop("total", "baseline")


def stream_session_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize requests with a one-day watermark and return both closed and open sessions."""
    requests = stream_table(spark, data_dir, "score_requests")
    path = resolve_work_dir(spark, work_dir)
    session_windows.emit_closed_sessions(requests, path).awaitTermination()
    closed = (
        Store(spark, path)
        .read(session_windows.CLOSED_SESSIONS)
        .withColumn("is_closed", F.lit(True))
    )
    return closed.union(
        session_windows.read_open_sessions(spark, path).withColumn(
            "is_closed", F.lit(False)
        )
    )


def stream_final_drift_alarms(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each training item's daily stats and final drift alarms for days closed by the one-day watermark."""
    updates = stream_table(spark, data_dir, "rating_updates")
    path = resolve_work_dir(spark, work_dir)
    final_alarms.emit_final_alarms(
        updates, train_ratings(spark, data_dir), path
    ).awaitTermination()
    return Store(spark, path).read(final_alarms.FINALIZED_DAYS)


def _apply_streaming_updates(state: MaintainedRatings, data_dir: str) -> DataFrame:
    updates = stream_table(state.store.spark, data_dir, "rating_updates")
    ratings.merge_update_stream(updates, state).awaitTermination()
    return state.result()
