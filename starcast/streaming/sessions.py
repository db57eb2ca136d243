"""Incrementally update user sessions from a request stream, allowing arbitrarily late data.

Each micro-batch is aggregated into spans and merged with nearby stored sessions; earlier requests are
never reread. Each session's distinct items are also stored, so extending a session only processes its
new requests. If a late request changes a session's first request, its items move to the new session key.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.functions.validity import is_timed_request
from starcast.operators.joins import lookup_join
from starcast.operators.sessions import (
    SESSION_GAP,
    SESSION_KEY,
    assign_spans_to_sessions,
    build_request_spans,
    session_aggs,
    session_items,
)
from starcast.sources.scratch import materialize
from starcast.store import Commit, Store, Table
from starcast.streaming.micro_batches import (
    deduplicate_across_batches,
    pin_settings,
    start_stream,
)

SESSIONS = Table(
    "sessions",
    "user_id string, first_request_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "n_requests bigint, n_items bigint",
    key=tuple(SESSION_KEY),
    sorted_by=("user_id",),
)
_SESSION_ITEMS = Table(
    "session_items",
    "user_id string, first_request_id bigint, item_id string",
    key=(*SESSION_KEY, "item_id"),
    sorted_by=("first_request_id", "item_id"),
)


def track_sessions(
    requests: DataFrame,
    path: str,
    gap: timedelta = SESSION_GAP,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``SESSIONS`` at ``path`` so that it matches ``sessionize`` over all requests received.

    Requests missing a user id, item id or timestamp are skipped, and duplicates are counted once.
    A restart must use the same ``gap``.
    """
    store = Store(requests.sparkSession, path)
    pin_settings(store, gap_seconds=gap.total_seconds())

    def merge_batch(batch: DataFrame, commit: Commit) -> None:
        new_requests = deduplicate_across_batches(
            batch.filter(is_timed_request()), commit, "request_id"
        )
        new_spans = materialize(build_request_spans(new_requests, gap))
        existing = _read_candidate_sessions(commit, new_spans, gap).withColumnRenamed(
            "first_request_id", "opened_by"
        )
        spans = materialize(
            assign_spans_to_sessions(
                new_spans.unionByName(existing, allowMissingColumns=True), gap
            )
        )
        superseded = spans.filter(
            "slot IS NULL AND opened_by != first_request_id"
        ).selectExpr(
            "user_id", "opened_by AS first_request_id", "first_request_id AS successor"
        )
        new_items = _merge_session_items(
            commit, session_items(new_requests, spans, gap), superseded
        )

        retained_item_count = F.expr(
            "sum(n_items) FILTER (WHERE opened_by = first_request_id) AS kept"
        )
        sessions = spans.groupBy(SESSION_KEY).agg(
            *session_aggs(), retained_item_count, F.count("slot").alias("new")
        )
        upserts = sessions.filter("new > 0").join(
            new_items.groupBy(SESSION_KEY).count(), SESSION_KEY, "left"
        )
        upserts = upserts.withColumn(
            "n_items", F.zeroifnull("kept") + F.zeroifnull("count")
        )
        commit.merge(SESSIONS, upserts, deleting=superseded)

    return start_stream(requests, store, merge_batch, trigger_interval)


def _read_candidate_sessions(
    commit: Commit, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Read the stored sessions within ``gap`` of the time range covered by each user's new ``spans``."""
    time_bounds = spans.groupBy("user_id").agg(
        (F.min("started_at") - F.lit(gap)).alias("earliest"),
        (F.max("ended_at") + F.lit(gap)).alias("latest"),
    )
    sessions = lookup_join(
        commit.read_for(SESSIONS, spans, "user_id"), time_bounds, "user_id"
    )
    return sessions.filter("ended_at >= earliest AND started_at <= latest").select(
        SESSIONS.columns
    )


def _merge_session_items(
    commit: Commit, requested_items: DataFrame, superseded: DataFrame
) -> DataFrame:
    """Store ``requested_items``, re-key the items of ``superseded`` sessions, and return the inserted rows."""
    stale_items = materialize(commit.read_for(_SESSION_ITEMS, superseded, *SESSION_KEY))
    rekeyed = lookup_join(stale_items, superseded, SESSION_KEY).withColumn(
        "first_request_id", F.col("successor")
    )
    candidates = materialize(
        requested_items.unionByName(rekeyed.drop("successor")).distinct()
    )
    new_items = materialize(
        candidates.join(
            commit.read_for(_SESSION_ITEMS, candidates),
            list(_SESSION_ITEMS.key),
            "left_anti",
        )
    )
    commit.merge(_SESSION_ITEMS, new_items, deleting=stale_items)
    return new_items
