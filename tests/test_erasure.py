"""Test that erasing users matches a full rebuild without them, regardless of batching or interruptions."""

from datetime import datetime

import duckdb
import pytest
from starcast.jobs.erasure import MaintainedStatistics
from starcast.operators.als import AlsSettings
from starcast.sources.tables import RATING_SCHEMA
from tests.comparing import measuring
from tests.datasets import make_df, generate_ratings

FIXED_TIMESTAMP = datetime(2024, 3, 1)


def users(spark, *user_ids):
    return make_df(spark, zip(user_ids), "user_id string")


def test_erasing_one_user_does_not_shuffle_unrelated_ratings_or_weights(
    spark, tmp_path
):
    ratings = generate_ratings(7, n_users=3_000, n_items=150, n_ratings=20_000)
    ratings += [
        ("gone", "x", 1.0),
        ("gone", "y", 2.0),
        ("stays", "x", 4.0),
        ("stays", "y", 5.0),
    ]
    stats = MaintainedStatistics(spark, str(tmp_path)).initialize(
        make_df(spark, ratings, RATING_SCHEMA)
    )
    with measuring(spark) as metrics:
        stats.erase(users(spark, "gone"))
    assert 0 < metrics["shuffleWriteRecords"] < 400
    assert stats.result().filter("id IN ('x', 'gone')").collect() == [
        ("item", "x", 1, 4.0, 1, 0.0)
    ]
