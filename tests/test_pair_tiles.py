"""Tests that weights computed from packed co-ratings match the reference regardless of block and tile size."""

import random
from functools import partial

import pytest

from starcast.functions.weights import MODES
from starcast.operators import joins, pair_tiles
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import neighbor_candidates, predict_item_cf
from starcast.operators.similarity import item_similarity
from starcast.sources.tables import RATING_SCHEMA
from tests.brute_force import ReferenceItemCF
from tests.comparing import run_concurrently, measuring
from tests.datasets import make_df, generate_ratings

PAIR_SCHEMA = "user_id string, item_id string"


@pytest.fixture(scope="module")
def uneven():
    """Return random ratings skewed by two items that most users rated and one user who rated most items."""
    rng = random.Random(1)
    pairs = [
        (f"u{n}", popular_item)
        for n in range(50)
        for popular_item in ("a hub", "the hub")
    ]
    pairs += [("keen", f"i{n}") for n in range(35)]
    return generate_ratings(1, 60, 40, 300) + [
        (*pair, rng.randint(2, 10) / 2) for pair in pairs
    ]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(joins, "TILE_SIDE", 6)
    monkeypatch.setattr(pair_tiles, "CO_RATINGS_PER_TILE", 700)
    monkeypatch.setattr(pair_tiles, "CANDIDATES_PER_BLOCK", 300)
    monkeypatch.setattr(pair_tiles, "POPULAR_ITEM_RATERS", 8)


def test_small_tiles_do_not_change_candidates_for_small_or_large_batches(
    spark, uneven, small_tiles
):
    reference = ReferenceItemCF(uneven)
    matrix = RatingMatrix.build(make_df(spark, uneven, RATING_SCHEMA))
    small = [
        (user, item)
        for user in ("keen", "u1", "u55", "new")
        for item in ("i1", "i2", "the hub", "new")
    ]
    large = small + [(user, f"i{n}") for user in ("keen", "u2") for n in range(30)]

    def check(batch, mode):
        actual = neighbor_candidates(
            make_df(spark, batch, PAIR_SCHEMA), matrix, mode
        ).collect()
        assert sorted(actual) == sorted(
            (
                user,
                item,
                neighbor,
                stars,
                reference.weight(item, neighbor, mode) if item != "new" else 0,
            )
            for user, item in set(batch)
            for rater, neighbor, stars in uneven
            if rater == user
        )

    run_concurrently(
        {
            (len(batch), mode): partial(check, batch, mode)
            for batch in (small, large)
            for mode in MODES
        }
    )


def test_predictions_do_not_shuffle_one_row_per_co_rating(spark, sql_settings):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ratings = generate_ratings(2, n_users=20, n_items=400, n_ratings=4_000)
    ratings += [(f"once{n}", f"i{n}", 3.0) for n in range(400)]
    pairs = [(f"once{n}", f"i{(n + 1) % 400}") for n in range(400)]
    reference = ReferenceItemCF(ratings)
    matrix = RatingMatrix.build(make_df(spark, ratings, RATING_SCHEMA))
    with measuring(spark) as metrics:
        actual = predict_item_cf(make_df(spark, pairs, PAIR_SCHEMA), matrix).collect()
    expected = {pair: reference.predict(*pair) for pair in pairs}
    assert {row[:2]: row.prediction for row in actual} == pytest.approx(expected)
    assert metrics["shuffleWriteRecords"] < matrix.most_item_pairs / 5


@pytest.mark.parametrize("mode", MODES)
def test_weights_match_reference_with_small_tiles_and_no_broadcast(
    spark, uneven, small_tiles, monkeypatch, mode
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    reference = ReferenceItemCF(uneven)
    matrix = RatingMatrix.build(make_df(spark, uneven, RATING_SCHEMA))
    pairs = {
        (a[1], b[1]) for a in uneven for b in uneven if a[0] == b[0] and a[1] < b[1]
    }
    expected = [
        (*pair, len(reference.common_raters(*pair)), reference.weight(*pair, mode))
        for pair in sorted(pairs)
    ]
    assert sorted(item_similarity(matrix, mode=mode).collect()) == expected


def test_full_similarity_table_is_not_shuffled_for_small_catalog(spark):
    matrix = RatingMatrix.build(
        make_df(spark, generate_ratings(3, 12, 800, 1_200), RATING_SCHEMA)
    )
    with measuring(spark) as metrics:
        n_pairs = len(item_similarity(matrix, mode="pearson").toArrow())
    assert metrics["shuffleWriteRecords"] < n_pairs / 10
