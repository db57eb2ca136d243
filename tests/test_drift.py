"""Test drift alarms against hand-computed values and on a stream where late ratings affect subsequent days."""

from datetime import date, datetime
from functools import partial

import pytest

from starcast.operators.drift import DriftThresholds, detect_drift
from starcast.sources.tables import RATING_SCHEMA, stream_table
from starcast.store import Store
from starcast.streaming.drift import ITEM_DAYS, track_drift
from tests.datasets import deliver, make_df


def test_cusum_carries_over_gaps_clamps_at_zero_and_resets_after_alarm(
    spark, sql_settings
):
    sql_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    # Each tuple holds the inputs (day, count, total), then the expected outputs (rise, fall, alarm).
    steps = [
        (1, 2, 9.0, 2.0, 0.0, "none"),
        (2, 1, 2.0, 0.5, 0.5, "none"),
        (9, 3, 14.0, 4.0, 0.0, "up"),
    ]
    steps += [
        (10, 1, 4.0, 0.5, 0.0, "none"),
        (11, 3, 3.0, 0.0, 4.5, "down"),
        (12, 1, 1.0, 0.0, 1.5, "none"),
    ]
    rows = [
        (item, date(2024, 3, day), n, total, 3.0)
        for item in "ab"
        for day, n, total, *_ in steps[::-1]
    ]
    # Both are just below the threshold, but only "c" reaches it when rounded to nine decimal places.
    rows += [
        ("c", date(2024, 3, 1), 1, 7.5 - 4e-10, 3.0),
        ("d", date(2024, 3, 1), 1, 7.5 - 6e-10, 3.0),
    ]
    daily_df = spark.createDataFrame(
        rows, "item_id string, day date, n bigint, total double, baseline double"
    )
    actual = [row[-3:] for row in sorted(detect_drift(daily_df).collect())]
    assert actual == [step[3:] for step in steps] * 2 + [
        (4.0, 0.0, "up"),
        (3.999999999, 0.0, "none"),
    ]


def test_late_rating_shifts_later_alarm_without_rewriting_earlier_days(spark, tmp_path):
    path = str(tmp_path / "work")
    train_df = make_df(spark, [("u", "x", 3.0), ("u", "y", 3.0)], RATING_SCHEMA)

    def process_updates(ratings_df, *updates, limits=DriftThresholds()):
        make_timestamp = partial(datetime, 2024, 3, hour=23)
        rows = [
            (key, "u", item, stars, make_timestamp(day), make_timestamp(28))
            for key, item, day, stars in updates
        ]
        stream_df = stream_table(
            spark, deliver(tmp_path, "rating_updates", rows), "rating_updates"
        )
        track_drift(stream_df, ratings_df, path, limits).awaitTermination()
        daily_rows = sorted(Store(spark, path).read(ITEM_DAYS).collect())
        return [(row.item_id, row.day.day, row.rise, row.alarm) for row in daily_rows]

    first_batch = [
        (1, "x", 1, 5.0),
        (2, "x", 5, 5.0),
        (3, "x", 6, 5.0),
        (4, "y", 6, 4.0),
        (5, "unknown", 6, 9.0),
    ]
    unchanged = [("x", 1, 1.5, "none"), ("y", 6, 0.5, "none")]
    assert process_updates(train_df, *first_batch) == sorted(
        [*unchanged, ("x", 5, 3.0, "none"), ("x", 6, 4.5, "up")]
    )

    fail_on_read_df = train_df.filter("raise_error('read again') IS NULL")
    recomputed = [("x", 3, 3.0, "none"), ("x", 5, 4.5, "up"), ("x", 6, 1.5, "none")]
    assert process_updates(
        fail_on_read_df, (6, "x", 3, 5.0), first_batch[0], first_batch[3]
    ) == sorted(unchanged + recomputed)
    latest_dir = max(
        directory
        for directory in Store(spark, path).live_folders()
        if directory.endswith(ITEM_DAYS.name)
    )
    assert spark.read.parquet(latest_dir).count() == len(recomputed)
    with pytest.raises(ValueError, match="was started with"):
        process_updates(fail_on_read_df, limits=DriftThresholds(threshold=2.0))
