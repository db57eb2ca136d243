"""Test that a large update batch recomputes its factor vectors in multiple passes."""

from datetime import datetime

from starcast.jobs.online_factors import MaintainedFactors
from starcast.operators import joins
from starcast.operators.als import AlsSettings
from starcast.sources.tables import RATING_SCHEMA, UPDATE_SCHEMA
from tests.brute_force import (
    solve_factors,
    transpose_ratings,
    max_abs_diff,
    group_vectors_by_role,
)
from tests.comparing import measuring
from tests.datasets import make_df, generate_ratings

FIXED_TIMESTAMP = datetime(2024, 3, 1)


def test_batch_updating_every_item_does_not_shuffle_all_ratings_at_once(
    spark, tmp_path, monkeypatch
):
    ratings = generate_ratings(1, n_users=100, n_items=60, n_ratings=3_000)
    new_ratings = [(f"new{n % 5}", f"i{n}", 1.0 + n % 4) for n in range(60)]
    factors = MaintainedFactors(spark, str(tmp_path), AlsSettings(rank=2, iterations=1))
    factors.initialize(make_df(spark, ratings, RATING_SCHEMA))
    monkeypatch.setattr(joins, "ROWS_PER_PASS", 5_000)
    monkeypatch.setattr(joins, "MAX_PASSES", 3)
    with measuring(spark) as metrics:
        factors.apply(
            make_df(
                spark,
                [
                    (n, *row, FIXED_TIMESTAMP, FIXED_TIMESTAMP)
                    for n, row in enumerate(new_ratings)
                ],
                UPDATE_SCHEMA,
            )
        )
    vectors = group_vectors_by_role(factors.result().collect())
    assert (
        max_abs_diff(
            vectors["item"],
            solve_factors(transpose_ratings(ratings + new_ratings), vectors["user"]),
        )
        < 1e-5
    )
    assert metrics["largestShuffle"] < 0.7 * len(ratings)
