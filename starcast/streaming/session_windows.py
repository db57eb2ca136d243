"""Emit each user session once, when the watermark guarantees that no on-time request can extend it.

Unlike in :mod:`starcast.streaming.sessions`, an emitted session is immutable, so it can be billed or
exported immediately. Only open sessions are kept in Spark's state store.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.functions.validity import is_timed_request
from starcast.operators.sessions import SESSION_GAP
from starcast.store import Store, Table
from starcast.streaming.micro_batches import get_checkpoint_folder, pin_settings
from starcast.streaming.watermarks import (
    WATERMARK_DELAY,
    EVENT_TIME,
    REQUEST_FEED,
    start_watermarked_stream,
)

CLOSED_SESSIONS = Table(
    "closed_sessions",
    "user_id string, first_request_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "n_requests bigint",
)

_MERGE_BEFORE_SHUFFLE_KEY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def emit_closed_sessions(
    requests: DataFrame,
    path: str,
    gap: timedelta = SESSION_GAP,
    delay: timedelta = WATERMARK_DELAY,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a session to ``CLOSED_SESSIONS`` once event time is ``gap`` plus ``delay`` past its end.

    The output matches ``sessionize`` over the on-time requests; late and future-dated requests are
    quarantined in ``REQUEST_FEED.set_aside``. Requests missing a user id, item id or timestamp are
    skipped, and duplicates are counted once. Sessions are merged within each partition before the
    shuffle by user, so even a hot user shuffles only one row per task and session. A restart must use
    the same ``gap`` and ``delay``.
    """
    if gap <= timedelta(0):
        raise ValueError("the gap must be positive")
    store = Store(requests.sparkSession, path)
    conf = requests.sparkSession.conf
    pin_settings(store, gap_seconds=gap.total_seconds())

    def aggregate_sessions(on_time: DataFrame) -> DataFrame:
        window = F.session_window(
            EVENT_TIME, f"{gap // timedelta(microseconds=1)} microseconds"
        )
        aggregates = on_time.groupBy("user_id", window).agg(
            F.min(F.struct("requested_at", "request_id")).alias("min"),
            F.max("requested_at").alias("max"),
            F.count("*").alias("count"),
        )
        return _aggregates_to_sessions(aggregates)

    # A streaming query copies the session config at startup, so the value can be restored afterwards.
    original_value = conf.get(_MERGE_BEFORE_SHUFFLE_KEY)
    conf.set(_MERGE_BEFORE_SHUFFLE_KEY, "true")
    try:
        valid_requests = requests.filter(is_timed_request())
        return start_watermarked_stream(
            valid_requests,
            REQUEST_FEED,
            aggregate_sessions,
            store,
            CLOSED_SESSIONS,
            delay,
            trigger_interval,
        )
    finally:
        conf.set(_MERGE_BEFORE_SHUFFLE_KEY, original_value)


def read_open_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the open sessions from the state store, as of the last committed batch."""
    store = Store(spark, path)
    if "progress" not in store.notes:
        return store.read(CLOSED_SESSIONS)
    checkpoint_dir = get_checkpoint_folder(store)
    batch_id = store.notes["progress"]["batch"]
    operators = spark.read.load(checkpoint_dir, "state-metadata")
    operator_id = (
        operators.filter(F.col("operatorName").startswith("sessionWindow"))
        .first()
        .operatorId
    )
    state = spark.read.load(
        checkpoint_dir, "statestore", operatorId=operator_id, batchId=batch_id
    )
    return _aggregates_to_sessions(state.select("value.*"))


def _aggregates_to_sessions(aggregates: DataFrame) -> DataFrame:
    """Map the ``min``, ``max`` and ``count`` columns, named as in the state store, to the session schema."""
    return aggregates.selectExpr(
        "user_id",
        "min.request_id AS first_request_id",
        "min.requested_at AS started_at",
        "max AS ended_at",
        "count AS n_requests",
    )
