"""Monitor a served model: daily error, cold-start rates, and the ratings that follow requests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.functions.validity import is_timed_request, is_valid_update
from starcast.operators.evaluation import with_prediction_errors
from starcast.operators.fallbacks import with_known_flags, predict_from_means
from starcast.operators.joins import fan_out_join, filter_by_keys
from starcast.operators.means import (
    filter_entities_for_pairs,
    entity_means,
    get_known_entities,
)
from starcast.operators.ratings import PAIR_KEY
from starcast.sources.scratch import materialize
from starcast.store import Commit, Store, Table
from starcast.streaming.micro_batches import (
    accumulate_totals,
    deduplicate_across_batches,
    start_stream,
)
from starcast.streaming.scoring import Scorer

WINDOW_DAYS = 7
OUTCOME_DAYS = 7

DAILY_ACCURACY = Table(
    "daily_accuracy",
    "day date, n bigint, rmse double, mae double, sq_error double, abs_error double",
    key=("day",),
)
COLD_START_RATES = Table(
    "cold_start_rates",
    "window_start date, n_requests bigint, n_new_user bigint, n_new_item bigint, "
    "cold_share double, n_cold bigint",
    key=("window_start",),
)
OUTCOMES = Table(
    "outcomes",
    "request_id bigint, update_id bigint, stars double, prediction double, error double",
)
_EVENTS = Table(
    "events",
    "is_request boolean, id bigint, user_id string, item_id string, at timestamp_ntz, stars double",
)


def track_daily_accuracy(
    updates: DataFrame, scorer: Scorer, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_ACCURACY`` at ``path``: the error of ``scorer`` on the updates, by UTC day."""

    def merge_batch(batch: DataFrame, commit: Commit) -> None:
        new_updates = deduplicate_across_batches(
            batch.filter(is_valid_update()), commit, "update_id"
        )
        daily_errors = (
            with_prediction_errors(scorer(new_updates))
            .groupBy(F.to_date("rated_at").alias("day"))
            .agg(
                F.count("*").alias("n"),
                *(F.sum(name).alias(name) for name in ("sq_error", "abs_error")),
            )
        )
        totals = accumulate_totals(daily_errors, commit, DAILY_ACCURACY)
        metrics = {
            "rmse": F.sqrt(F.col("sq_error") / F.col("n")),
            "mae": F.col("abs_error") / F.col("n"),
        }
        commit.merge(DAILY_ACCURACY, totals.withColumns(metrics))

    return start_stream(
        updates, Store(updates.sparkSession, path), merge_batch, trigger_interval
    )


def track_cold_starts(
    requests: DataFrame,
    ratings: DataFrame,
    path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``COLD_START_RATES`` at ``path`` over 7-day sliding windows starting each UTC midnight."""
    known_entities = materialize(get_known_entities(ratings))

    def merge_batch(batch: DataFrame, commit: Commit) -> None:
        new_requests = deduplicate_across_batches(
            batch.filter(is_timed_request()), commit, "request_id"
        )
        day = F.to_date("requested_at")
        window_counts = (
            with_known_flags(
                new_requests, filter_entities_for_pairs(known_entities, new_requests)
            )
            .withColumn(
                "window_start", F.explode(F.sequence(day - (WINDOW_DAYS - 1), day))
            )
            .groupBy("window_start")
            .agg(
                F.count("*").alias("n_requests"),
                F.count_if(~F.col("user_known")).alias("n_new_user"),
                F.count_if(~F.col("item_known")).alias("n_new_item"),
                F.count_if(~(F.col("user_known") & F.col("item_known"))).alias(
                    "n_cold"
                ),
            )
        )
        totals = accumulate_totals(window_counts, commit, COLD_START_RATES)
        cold_start_rate = F.col("n_cold") / F.col("n_requests")
        commit.merge(COLD_START_RATES, totals.withColumn("cold_share", cold_start_rate))

    return start_stream(
        requests, Store(requests.sparkSession, path), merge_batch, trigger_interval
    )


def match_outcomes(
    requests: DataFrame,
    updates: DataFrame,
    ratings: DataFrame,
    path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join each request to all ratings of the same user-item pair in the following week.

    Matches are appended to ``OUTCOMES`` at ``path``, with the mean baseline of ``ratings`` as the prediction.
    Both feeds are logged in one table, and a match is written when its second row arrives, however late.
    """
    means = materialize(entity_means(ratings))
    request_events = requests.filter(is_timed_request()).select(
        F.lit(True), "request_id", *PAIR_KEY, "requested_at", F.lit(None).cast("double")
    )
    update_events = updates.filter(is_valid_update()).select(
        F.lit(False), "update_id", *PAIR_KEY, "rated_at", "stars"
    )

    def merge_batch(batch: DataFrame, commit: Commit) -> None:
        stored_events = materialize(_read_candidate_events(commit.read(_EVENTS), batch))
        new_events = materialize(
            batch.join(stored_events, ["is_request", "id"], "left_anti")
        )
        commit.merge(_EVENTS, new_events)
        matches = _join_requests_to_updates(
            new_events, new_events.unionByName(stored_events)
        ).union(_join_requests_to_updates(stored_events, new_events))
        commit.merge(
            OUTCOMES,
            with_prediction_errors(
                predict_from_means(
                    matches, filter_entities_for_pairs(means, new_events)
                )
            ),
        )

    events = request_events.union(update_events).toDF(*_EVENTS.columns)
    return start_stream(
        events, Store(requests.sparkSession, path), merge_batch, trigger_interval
    )


def _read_candidate_events(event_log: DataFrame, events: DataFrame) -> DataFrame:
    """Return logged events that ``events`` could match or duplicate, pruning the scan by time range."""
    max_gap = F.lit(timedelta(days=OUTCOME_DAYS))
    time_range = events.agg(
        (F.min("at") - max_gap).cast("string"), (F.max("at") + max_gap).cast("string")
    )
    start, end = (F.lit(bound).cast("timestamp_ntz") for bound in time_range.first())
    return filter_by_keys(
        event_log.filter(F.col("at").between(start, end)), events, PAIR_KEY
    )


def _join_requests_to_updates(
    request_source: DataFrame, update_source: DataFrame
) -> DataFrame:
    """Run an interval join as an equi-join: a matching rating is in its request's time bucket or the next."""
    time_bucket = F.floor(F.unix_date(F.to_date("at")) / OUTCOME_DAYS)
    requests = request_source.filter("is_request").select(
        *PAIR_KEY,
        F.col("id").alias("request_id"),
        F.col("at").alias("requested_at"),
        F.explode(F.array(time_bucket, time_bucket + 1)).alias("period"),
    )
    updates = update_source.filter("NOT is_request").select(
        *PAIR_KEY,
        F.col("id").alias("update_id"),
        "at",
        "stars",
        time_bucket.alias("period"),
    )
    deadline = F.col("requested_at") + F.lit(timedelta(days=OUTCOME_DAYS))
    return (
        fan_out_join(requests, updates, [*PAIR_KEY, "period"])
        .filter(F.col("at").between(F.col("requested_at"), deadline))
        .select(*PAIR_KEY, "request_id", "update_id", "stars")
    )
