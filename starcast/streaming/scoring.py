"""Score a stream of prediction requests against a fixed model, with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.functions.validity import has_ids
from starcast.jobs.saved_models import (
    has_matrix,
    has_model,
    matrix_for,
    model_for,
    put_matrix,
    put_model,
)
from starcast.operators.als import DEFAULT_SETTINGS, AlsSettings, als_fit, predict_als
from starcast.operators.evaluation import join_ground_truth
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import predict_item_cf
from starcast.sources.scratch import scratch_scope
from starcast.sources.tables import REQUEST_SCHEMA
from starcast.store import Commit, Store, Table
from starcast.streaming.micro_batches import drop_seen_ids, start_stream

RESPONSES = Table(
    "answers",
    "request_id bigint, user_id string, item_id string, prediction double, source string",
)
REJECTED_REQUESTS = Table("rejected", f"{REQUEST_SCHEMA}, reason string")

Scorer = Callable[[DataFrame], DataFrame]


def build_item_cf_scorer(ratings: DataFrame, path: str) -> Scorer:
    """Return a scorer that adds ``prediction`` and ``source``, computing only the required item-pair weights.

    The ``ratings`` are indexed once and saved at ``path``; a restart does not read them again.
    """
    store = Store(ratings.sparkSession, path)
    if not has_matrix(store):
        with scratch_scope(store.spark), store.commit() as commit:
            put_matrix(commit, RatingMatrix.build(ratings))
    return lambda df: join_ground_truth(df, predict_item_cf(df, matrix_for(store, df)))


def score_requests_with_item_cf(
    requests: DataFrame,
    ratings: DataFrame,
    path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append item-based CF predictions to ``RESPONSES`` at ``path``, where the rating matrix is also saved."""
    scorer = build_item_cf_scorer(ratings, path)
    return _start_scoring_stream(
        requests, scorer, Store(requests.sparkSession, path), trigger_interval
    )


def score_requests_with_als(
    requests: DataFrame,
    ratings: DataFrame,
    path: str,
    settings: AlsSettings = DEFAULT_SETTINGS,
    trigger_interval: str | None = None,
    is_log: bool = False,
) -> StreamingQuery:
    """Append predictions from an ALS model trained on ``ratings`` to ``RESPONSES`` at ``path``.

    The model is saved at ``path`` before the first request and reused on every restart. If
    ``is_log`` is set, the rating matrix is built with ``RatingMatrix.of_log``.
    """
    store = Store(requests.sparkSession, path)
    if not has_model(store):
        with scratch_scope(store.spark), store.commit() as commit:
            matrix = (
                RatingMatrix.of_log(ratings, compact=True)
                if is_log
                else RatingMatrix.build(ratings)
            )
            put_model(commit, als_fit(matrix, settings))
    return _start_scoring_stream(
        requests,
        lambda df: predict_als(df, model_for(store, df)),
        store,
        trigger_interval,
    )


def _start_scoring_stream(
    requests: DataFrame, scorer: Scorer, store: Store, trigger_interval: str | None
) -> StreamingQuery:
    def merge_batch(batch: DataFrame, commit: Commit) -> None:
        processed_ids = [
            commit.read(table).select("request_id")
            for table in (RESPONSES, REJECTED_REQUESTS)
        ]
        new_requests = drop_seen_ids(
            batch, DataFrame.union(*processed_ids), "request_id"
        )
        commit.merge(
            REJECTED_REQUESTS,
            new_requests.filter(~has_ids()).withColumn("reason", F.lit("missing_id")),
        )
        commit.merge(RESPONSES, scorer(new_requests.filter(has_ids())))

    return start_stream(requests, store, merge_batch, trigger_interval)
