"""Monitor a ratings stream for items whose ratings drift from their baseline mean."""

from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.functions.validity import is_valid_update
from starcast.operators.drift import (
    ITEM_DAY_KEY,
    DriftThresholds,
    aggregate_daily_stars,
    detect_drift,
)
from starcast.operators.means import item_means
from starcast.sources.scratch import materialize
from starcast.store import Commit, Store, Table
from starcast.streaming.micro_batches import (
    deduplicate_across_batches,
    pin_settings,
    start_stream,
)

ITEM_DAYS = Table(
    "item_days",
    "item_id string, day date, n bigint, mean double, rise double, fall double, alarm string, "
    "total double, baseline double",
    key=tuple(ITEM_DAY_KEY),
    sorted_by=tuple(ITEM_DAY_KEY),
)
BASELINES = Table(
    "baselines",
    "item_id string, baseline double",
    key=("item_id",),
    sorted_by=("item_id",),
)


def track_drift(
    updates: DataFrame,
    ratings: DataFrame,
    path: str,
    thresholds: DriftThresholds = DriftThresholds(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``ITEM_DAYS`` at ``path`` by running ``detect_drift`` on updates to items in ``ratings``.

    Each valid update is counted once, however late it arrives. A batch replays the stored history of its
    items and rewrites it from the earliest changed day, so a late row can raise, move or retract
    later alarms. Item baselines are saved on the first run; a restart does not read ``ratings``
    again and must use the same ``thresholds``.
    """
    store = Store(updates.sparkSession, path)
    save_baselines(store, ratings, thresholds)

    def merge_batch(batch: DataFrame, commit: Commit) -> None:
        new_updates = deduplicate_across_batches(
            batch.filter(is_valid_update()), commit, "update_id"
        )
        batch_totals = materialize(
            aggregate_daily_stars(new_updates).join(
                commit.read_for(BASELINES, new_updates), "item_id"
            )
        )
        stored_totals = commit.read_for(ITEM_DAYS, batch_totals, "item_id").select(
            batch_totals.columns
        )
        daily_totals = (
            batch_totals.withColumn("changed", F.col("day"))
            .unionByName(stored_totals, allowMissingColumns=True)
            .repartition("item_id")
            .groupBy(*ITEM_DAY_KEY, "baseline")
            .agg(
                F.sum("n").alias("n"),
                F.sum("total").alias("total"),
                F.min("changed").alias("changed"),
            )
            .withColumn("changed", F.min("changed").over(Window.partitionBy("item_id")))
        )
        commit.merge(
            ITEM_DAYS,
            materialize(
                detect_drift(daily_totals, thresholds).filter("day >= changed")
            ),
        )

    return start_stream(updates, store, merge_batch, trigger_interval)


def save_baselines(
    store: Store, ratings: DataFrame, thresholds: DriftThresholds
) -> None:
    """Save item means to ``BASELINES`` on the first run, and reject changed ``thresholds`` on restart."""
    if not store.version:
        with store.commit(**asdict(thresholds)) as commit:
            commit.replace(
                BASELINES, item_means(ratings).withColumnRenamed("mean", "baseline")
            )
    pin_settings(store, **asdict(thresholds))
