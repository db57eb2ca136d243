"""Tests for persisted segments: favorite items per segment and assignment of new users."""

import pytest
from starcast.jobs.segmentation import (
    FAVORITE_ITEMS,
    MEMBERS,
    run_segmentation_job,
)
from starcast.operators.als import AlsSettings, FactorModel
from starcast.operators.favorites import rank_segment_favorites
from starcast.sources.tables import RATING_SCHEMA
from tests.datasets import make_df

VECTOR_SCHEMA = (
    "role string, id string, n_ratings bigint, mean double, features array<double>"
)


def test_favorites_apply_shrinkage_break_ties_by_id_and_use_non_members_only_for_the_mean(
    spark,
):
    ratings = [(user, item, 5.0) for user in ("ann", "bob") for item in "yx"] + [
        ("ann", "lone", 5.0)
    ]
    ratings += [("eve", item, 2.0) for item in "xy"] + [
        ("outsider", "lone", 3.0),
        ("eve", "own", 5.0),
    ]
    members_df = make_df(
        spark, [("ann", 1), ("bob", 1), ("eve", 2)], "user_id string, segment int"
    )
    favorites_df = rank_segment_favorites(
        make_df(spark, ratings, RATING_SCHEMA), members_df, neutral_ratings=3
    )
    expected = [
        (1, 1, "x", 2, 5.0, 0.4),
        (1, 2, "y", 2, 5.0, 0.4),
        (1, 3, "lone", 1, 5.0, 0.25),
    ]
    assert sorted(favorites_df.collect()) == expected
