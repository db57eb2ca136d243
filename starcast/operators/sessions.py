"""Sessionize each user's requests, starting a new session when inactivity exceeds a gap.

Time is bucketed into slots the length of the gap. A user's requests within a slot always share a
session, so they are pre-aggregated into one *span* before sorting. The window that merges spans then
processes one row per user and slot, regardless of request volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.sources.scratch import materialize

SESSION_GAP = timedelta(minutes=30)

SESSION_KEY = ["user_id", "first_request_id"]


def sessionize(requests: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return ``user_id, first_request_id, started_at, ended_at, n_requests, n_items`` for each session.

    ``requests`` must be distinct rows of ``request_id, user_id, item_id, requested_at`` without nulls.
    Inactivity of exactly ``gap`` continues a session. Timestamp ties are ordered by ascending request id.
    """
    spans = materialize(
        assign_spans_to_sessions(build_request_spans(requests, gap), gap)
    )
    item_counts = (
        session_items(requests, spans, gap)
        .groupBy(SESSION_KEY)
        .agg(F.count("*").alias("n_items"))
    )
    return (
        spans.groupBy(SESSION_KEY).agg(*session_aggs()).join(item_counts, SESSION_KEY)
    )


def build_request_spans(requests: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate requests into spans of ``user_id, slot, opened_by, started_at, ended_at, n_requests``.

    ``opened_by`` is the id of the span's first request.
    """
    return requests.groupBy("user_id", _time_slot(gap)).agg(
        F.min(F.struct("requested_at", "request_id"))["request_id"].alias("opened_by"),
        F.min("requested_at").alias("started_at"),
        F.max("requested_at").alias("ended_at"),
        F.count("*").alias("n_requests"),
    )


def assign_spans_to_sessions(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Add the ``first_request_id`` of each span's session. Spans may overlap or be nested."""
    window = Window.partitionBy("user_id").orderBy("started_at", "opened_by")
    max_prev_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start_id = F.when(
        max_prev_end.isNull() | (F.col("started_at") > max_prev_end + F.lit(gap)),
        F.col("opened_by"),
    )
    forward_filled_id = F.last("first_request_id", ignorenulls=True).over(window)
    return spans.withColumn("first_request_id", session_start_id).withColumn(
        "first_request_id", forward_filled_id
    )


def session_aggs() -> list[Column]:
    """Return the aggregate expressions over a session's spans: ``started_at, ended_at, n_requests``."""
    aggregates = {"started_at": F.min, "ended_at": F.max, "n_requests": F.sum}
    return [aggregate(name).alias(name) for name, aggregate in aggregates.items()]


def session_items(requests: DataFrame, spans: DataFrame, gap: timedelta) -> DataFrame:
    """Return the requests' distinct ``user_id, first_request_id, item_id``, given their sessionized spans."""
    slots = spans.filter("slot IS NOT NULL").select("slot", *SESSION_KEY)
    sessionized = lookup_join(
        requests.select("user_id", _time_slot(gap), "item_id"),
        slots,
        ["user_id", "slot"],
    )
    return sessionized.select(*SESSION_KEY, "item_id").distinct()


def _time_slot(gap: timedelta) -> Column:
    if gap <= timedelta(0):
        raise ValueError("the gap must be positive")
    elapsed = F.expr("requested_at - TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return F.call_function("div", elapsed, F.lit(gap)).alias("slot")
