"""Emit drift alarms that are never retracted, using a small amount of state per item.

:mod:`starcast.streaming.drift` replays an item's full history for every late rating. Here an item's state
holds only its two cumulative sums and the totals of its open days. An event-time timeout finalizes a day
when the watermark passes its end, even if the item is never rated again.
"""

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starcast.functions.cumulative_sums import DriftThresholds, CusumState
from starcast.functions.numbers import round_to_nine_decimals
from starcast.functions.validity import is_valid_update
from starcast.store import Store, Table
from starcast.streaming.drift import BASELINES, save_baselines
from starcast.streaming.watermarks import (
    WATERMARK_DELAY,
    EVENT_TIME,
    UPDATE_FEED,
    start_watermarked_stream,
)

FINALIZED_DAYS = Table(
    "settled_days",
    "item_id string, day date, n bigint, mean double, rise double, fall double, alarm string",
)

_DAY_MILLISECONDS = 86_400_000
# Dates are represented as days since the Unix epoch.
_OUTPUT_SCHEMA = "item_id string, day int, n long, mean double, rise double, fall double, alarm string"
_STATE_SCHEMA = "baseline double, rise double, fall double, days array<int>, n array<long>, totals array<double>"


def emit_final_alarms(
    updates: DataFrame,
    ratings: DataFrame,
    path: str,
    thresholds: DriftThresholds = DriftThresholds(),
    watermark_delay: timedelta = WATERMARK_DELAY,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each item's daily result to ``FINALIZED_DAYS`` once the watermark passes the end of the day.

    The output matches ``detect_drift`` over the on-time updates to items in ``ratings``; late updates are
    stored in ``UPDATE_FEED.set_aside``. Invalid updates are skipped and duplicates are counted once.
    A restart does not read ``ratings`` again and must use the same ``thresholds`` and ``watermark_delay``.
    """
    store = Store(updates.sparkSession, path)
    save_baselines(store, ratings, thresholds)

    def compute_alarms(on_time_updates: DataFrame) -> DataFrame:
        # The stateful operator shuffles by item anyway, and without the hint Spark may broadcast the stream.
        baselines = store.read(BASELINES).hint("merge")
        finalized_days = _finalize_days(
            _preaggregate_days(on_time_updates).join(baselines, "item_id"), thresholds
        )
        rounded_cols = {
            name: round_to_nine_decimals(F.col(name)) for name in ("rise", "fall")
        }
        return finalized_days.withColumns(
            {"day": F.date_from_unix_date("day"), **rounded_cols}
        )

    return start_watermarked_stream(
        updates.where(is_valid_update()),
        UPDATE_FEED,
        compute_alarms,
        store,
        FINALIZED_DAYS,
        watermark_delay,
        trigger_interval,
    )


def _preaggregate_days(updates: DataFrame) -> DataFrame:
    """Pre-aggregate each Arrow batch to ``item_id, day, n, total`` to reduce skew from hot items.

    Spark does not allow a built-in aggregation before a custom stateful operator.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_days = pa.table(batch).group_by(["item_id", "day"], use_threads=False)
            item_days = item_days.aggregate(
                [("n", "sum"), ("total", "sum"), (EVENT_TIME, "max")]
            )
            yield from item_days.rename_columns(batch.column_names).to_batches()

    day_expr = "unix_date(to_date(rated_at)) AS day"
    unaggregated = updates.selectExpr(
        "item_id", day_expr, "1L AS n", "stars AS total", EVENT_TIME
    )
    return unaggregated.mapInArrow(aggregate_batches, unaggregated.schema)


def _finalize_days(partial_totals: DataFrame, thresholds: DriftThresholds) -> DataFrame:
    """Accumulate daily totals per item, and check days for drift in order as the watermark passes them."""
    output_cols = FINALIZED_DAYS.columns

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        baseline, rise, fall, *open_day_arrays = state.getOption or (
            None,
            0.0,
            0.0,
            [],
            [],
            [],
        )
        open_days = {day: (n, total) for day, n, total in zip(*open_day_arrays)}
        for batch in () if state.hasTimedOut else batches:
            columns = (
                batch[name].tolist() for name in ("day", "n", "total", "baseline")
            )
            for day, n, total, baseline in zip(*columns):
                prev_n, prev_total = open_days.get(day, (0, 0.0))
                open_days[day] = prev_n + n, prev_total + total

        cusum = CusumState(thresholds, rise, fall)
        finalized_rows = []
        watermark_day = state.getCurrentWatermarkMs() // _DAY_MILLISECONDS
        for day in sorted(day for day in open_days if day < watermark_day):
            n, total = open_days.pop(day)
            finalized_rows.append(
                (*key, day, n, total / n, *cusum.add(n, total / n - baseline))
            )

        if open_days or cusum.rise or cusum.fall:
            counts, totals = (
                [stats[i] for stats in open_days.values()] for i in (0, 1)
            )
            state.update(
                (baseline, cusum.rise, cusum.fall, list(open_days), counts, totals)
            )
        else:
            state.remove()
        if open_days:
            # A timeout fires only when the watermark is strictly greater than its timestamp.
            state.setTimeoutTimestamp((min(open_days) + 1) * _DAY_MILLISECONDS - 1)
        if finalized_rows:
            yield pd.DataFrame(finalized_rows, columns=output_cols)

    return partial_totals.groupBy("item_id").applyInPandasWithState(
        update_state,
        _OUTPUT_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
