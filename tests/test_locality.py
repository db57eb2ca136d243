"""Tests that large ALS fits co-locate users with their items, reducing vector replication without changing results."""

import random

import pytest
from pyspark.sql import functions as F

from starcast.operators import least_squares, locality
from starcast.operators.als import AlsSettings, AlsTrainer, als_fit
from starcast.operators.matrix import RatingMatrix
from starcast.sources.tables import RATING_SCHEMA
from tests.brute_force import max_abs_diff, group_vectors_by_role
from tests.datasets import make_df, generate_ratings

FAST_ALS_SETTINGS = AlsSettings(rank=3, iterations=2)


@pytest.fixture(scope="module")
def towns(spark):
    """Return 60 communities of 12 users who each rate 6 of 10 local items, plus one item they all rate."""
    rng = random.Random(1)
    pairs = [
        (f"u{user}", f"i{user % 60}-{n}")
        for user in range(720)
        for n in rng.sample(range(10), 6)
    ]
    pairs += [(f"u{user}", "hub") for user in range(730)] + [
        ("tourist", f"i{n}-0") for n in range(60)
    ]
    return make_df(
        spark, [(*pair, float(rng.randint(1, 5))) for pair in pairs], RATING_SCHEMA
    )


def use_small_blocks(monkeypatch):
    monkeypatch.setattr(least_squares, "RATINGS_PER_BLOCK", 700)
    monkeypatch.setattr(least_squares, "RATINGS_PER_SLICE", 50)
    monkeypatch.setattr(locality, "MOST_VOTES", 50)


def test_most_user_vectors_are_sent_to_a_single_block(towns, monkeypatch):
    use_small_blocks(monkeypatch)
    with AlsTrainer(RatingMatrix.build(towns), FAST_ALS_SETTINGS) as trainer:
        user_vectors_df = trainer.solve("user", trainer.start())
        assert user_vectors_df.agg(F.avg(F.size("blocks"))).first()[0] < 1.5


def test_block_assignment_does_not_change_vectors(towns, monkeypatch):
    expected = group_vectors_by_role(
        als_fit(towns, FAST_ALS_SETTINGS).vectors.collect()
    )
    use_small_blocks(monkeypatch)
    actual = group_vectors_by_role(als_fit(towns, FAST_ALS_SETTINGS).vectors.collect())
    assert (
        max(max_abs_diff(actual[role], expected[role]) for role in ("user", "item"))
        < 1e-5
    )


def test_single_community_is_balanced_across_blocks(spark):
    ratings = generate_ratings(2, n_users=400, n_items=200, n_ratings=12_000)
    assigned_df = locality.assign_home_blocks(
        RatingMatrix.build(make_df(spark, ratings, RATING_SCHEMA)), 4, 1_000
    )
    for block_col in ("user_home", "item_home"):
        block_sizes = dict(assigned_df.groupBy(block_col).count().collect())
        assert sorted(block_sizes) == [0, 1, 2, 3] and sum(block_sizes.values()) == len(
            ratings
        )
        assert max(block_sizes.values()) < 0.4 * len(ratings)


def test_small_communities_are_not_split_across_blocks(spark):
    """Use 50 communities (20 users rating the same 4 items), which do not divide evenly into 7 blocks."""
    id_exprs = ("string(id DIV 4) AS user_id", "string(id % 200) AS item_id")
    matrix = RatingMatrix.build(spark.range(4_000).selectExpr(*id_exprs, "3D AS stars"))
    block_sizes = (
        locality.assign_home_blocks(matrix, 7, 1_000)
        .groupBy("user_home", "item_home")
        .count()
        .collect()
    )
    assert sorted(row[:2] for row in block_sizes) == [
        (block, block) for block in range(7)
    ]
    assert max(row["count"] for row in block_sizes) <= 1.25 * 4_000 / 7
