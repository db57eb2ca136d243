"""Tests for finding the co-raters of a large number of item pairs."""

from itertools import combinations_with_replacement

import pytest

from starcast.operators import matrix as matrix_module
from starcast.operators.co_ratings import find_co_raters
from starcast.operators.matrix import RatingMatrix
from starcast.sources.tables import RATING_SCHEMA
from tests.comparing import measuring
from tests.datasets import make_df, generate_ratings


@pytest.mark.parametrize("n_hoarded", [0, 200])
def test_avoids_shuffling_all_item_raters_per_pair(
    spark, monkeypatch, sql_settings, n_hoarded
):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(matrix_module, "BUSY_USER_RATINGS", 50)
    ratings = generate_ratings(2, n_users=1_500, n_items=30, n_ratings=3_000)
    ratings += [("hoarder", f"i{n}", 2.0) for n in range(n_hoarded)]
    pairs = list(combinations_with_replacement(sorted(f"i{n}" for n in range(30)), 2))[
        ::2
    ]
    raters = {item: {} for _, item, _ in ratings}
    for user, item, stars in ratings:
        raters[item][user] = stars

    matrix = RatingMatrix.build(make_df(spark, ratings, RATING_SCHEMA))
    pairs_df = make_df(
        spark,
        [*pairs, pairs[1][::-1], ("i1", "unknown")],
        "item_id string, neighbor_id string",
    )
    with measuring(spark) as metrics:
        actual = find_co_raters(matrix, pairs_df).collect()
    co_raters = (
        (a, b, user) for a, b in pairs for user in raters[a].keys() & raters[b].keys()
    )
    assert sorted(actual) == sorted(
        (a, b, user, raters[a][user], raters[b][user]) for a, b, user in co_raters
    )
    assert matrix.is_lopsided == bool(n_hoarded)
    assert metrics["largestShuffle"] < matrix.ordinary_cost
