"""Append-only streams that emit each final result once and use a watermark to bound their state.

The watermark lags the maximum event time by a fixed delay, and results behind it are final. Spark
silently drops rows that arrive behind the watermark. This module quarantines them with a reason
instead, so every distinct input row is either processed once or quarantined once.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.sources.scratch import materialize
from starcast.sources.tables import REQUEST_SCHEMA, UPDATE_SCHEMA
from starcast.store import Commit, Store, Table
from starcast.streaming.micro_batches import (
    drop_seen_ids,
    make_seen_ids_table,
    pin_settings,
    start_stream,
)

WATERMARK_DELAY = timedelta(days=1)

EVENT_TIME = "event_time"


@dataclass(frozen=True)
class FeedSpec:
    """A feed's schema, event id column and event time column."""

    schema: str
    id_column: str
    time_column: str

    @property
    def set_aside(self) -> Table:
        """The quarantine table for rejected rows, whose ``reason`` is ``late`` or ``future``."""
        return Table("set_aside", f"{self.schema}, reason string")

    def is_from_the_future(self) -> Column:
        """True if the event time is after ``received_at``.

        A single skewed clock could otherwise advance the watermark and make all other rows late.
        """
        return F.coalesce(F.col(self.time_column) > F.col("received_at"), F.lit(False))


REQUEST_FEED = FeedSpec(REQUEST_SCHEMA, "request_id", "requested_at")
UPDATE_FEED = FeedSpec(UPDATE_SCHEMA, "update_id", "rated_at")


def start_watermarked_stream(
    events: DataFrame,
    feed: FeedSpec,
    transform: Callable[[DataFrame], DataFrame],
    store: Store,
    table: Table,
    delay: timedelta = WATERMARK_DELAY,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply the stateful ``transform`` to on-time events and append its output to ``table``.

    All ``events`` must have a timestamp. ``transform`` receives them deduplicated, with the watermarked
    column ``EVENT_TIME``. An event within ``delay`` of the maximum event time of earlier batches is never
    late, unless it is at or before the Unix epoch, the initial watermark. Results and ``feed.set_aside``
    are committed atomically, and a restart must use the same ``delay``.
    """
    if delay < timedelta(0):
        raise ValueError("the delay must not be negative")
    pin_settings(store, delay_seconds=delay.total_seconds())
    on_time = (
        events.filter(~feed.is_from_the_future())
        .withColumn(EVENT_TIME, _to_utc_instant(feed.time_column))
        .withWatermark(EVENT_TIME, f"{delay // timedelta(milliseconds=1)} milliseconds")
        .dropDuplicates([feed.id_column, EVENT_TIME])
    )
    # Only a stateful operator can tell which rows pass the watermark, so emit the accepted ids as well.
    branches = {
        "delivered": events,
        "counted": on_time.select(feed.id_column),
        "settled": transform(on_time),
    }
    tagged = (
        branch.select(F.struct("*").alias(name)) for name, branch in branches.items()
    )

    def merge_batch(batch: DataFrame, commit: Commit) -> None:
        incoming, accepted_ids, results = (
            batch.filter(F.isnotnull(name)).select(f"{name}.*") for name in branches
        )
        dropped = materialize(
            incoming.join(accepted_ids, feed.id_column, "left_anti").distinct()
        )
        seen_ids_table = make_seen_ids_table(feed.id_column)
        rejected = drop_seen_ids(dropped, commit.read(seen_ids_table), feed.id_column)
        commit.merge(
            seen_ids_table, accepted_ids.union(rejected.select(feed.id_column))
        )
        reason = F.when(feed.is_from_the_future(), "future").otherwise("late")
        commit.merge(feed.set_aside, rejected.withColumn("reason", reason))
        commit.merge(table, results)

    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
    return start_stream(
        combined,
        store,
        merge_batch,
        trigger_interval,
        prepare=partial(materialize, reader=store.spark),
    )


def _to_utc_instant(column: str) -> Column:
    """Interpret a ``timestamp_ntz`` column as UTC, regardless of the session time zone."""
    since_epoch = F.col(column) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_micros(
        F.call_function("div", since_epoch, F.lit(timedelta(microseconds=1)))
    )
