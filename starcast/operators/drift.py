"""Detect sustained drift of an item's ratings above or below its baseline.

Uses a two-sided cumulative sum (CUSUM) test with a per-rating slack; see Page,
"Continuous Inspection Schemes", Biometrika 1954. Ratings are pre-aggregated by item and day, so
popular items do not cause skew.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.cumulative_sums import DriftThresholds, CusumState
from starcast.functions.numbers import round_to_nine_decimals

ITEM_DAY_KEY = ["item_id", "day"]


def aggregate_daily_stars(updates: DataFrame) -> DataFrame:
    """Aggregate ratings into ``item_id, day, n, total`` by the UTC day of ``rated_at``."""
    by_item_day = updates.groupBy("item_id", F.to_date("rated_at").alias("day"))
    return by_item_day.agg(F.count("*").alias("n"), F.sum("stars").alias("total"))


def detect_drift(
    daily_stars: DataFrame, thresholds: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Add ``mean, rise, fall, alarm`` to the output of :func:`aggregate_daily_stars`.

    Each row must also have its item's ``baseline``. For each item in day order, ``rise`` accumulates
    deviations above the baseline plus the slack, and ``fall`` accumulates deviations below the
    baseline minus the slack; both are floored at 0. ``alarm`` is ``up`` or ``down`` (checked in that
    order) when the corresponding sum reaches the threshold to nine decimals, and ``none`` otherwise.
    An alarm row reports the sums reached, after which both reset. The reset is why this uses a
    stateful scan instead of a window function.
    """

    def compute_cusum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_item_id = None
        state = CusumState(thresholds)
        for batch in batches:
            results = []
            for item_id, n, shift in zip(
                *(batch[name].to_pylist() for name in ("item_id", "n", "shift"))
            ):
                if item_id != current_item_id:
                    current_item_id = item_id
                    state = CusumState(thresholds)
                results.append(state.add(n, shift))
            for name, values in zip(("rise", "fall", "alarm"), zip(*results)):
                batch = batch.append_column(name, pa.array(values))
            yield batch

    shifts = daily_stars.selectExpr(
        "*", "total / n AS mean", "total / n - baseline AS shift"
    )
    sorted_shifts = shifts.repartition("item_id").sortWithinPartitions(ITEM_DAY_KEY)
    cusum = sorted_shifts.mapInArrow(
        compute_cusum,
        f"{shifts.schema.toDDL()}, rise double, fall double, alarm string",
    )
    rounded_columns = {
        name: round_to_nine_decimals(F.col(name)) for name in ("rise", "fall")
    }
    return cusum.withColumns(rounded_columns).drop("shift")
