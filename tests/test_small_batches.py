"""Tests that scoring a small batch reads only the relevant stored ratings and matches a full run."""

import pytest
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import predict_item_cf
from starcast.sources.scratch import materialize
from starcast.sources.tables import RATING_SCHEMA
from starcast.streaming.scoring import build_item_cf_scorer
from tests.comparing import measuring
from tests.datasets import make_df

PAIR_SCHEMA = "user_id string, item_id string"
RESULT_COLUMNS = ["user_id", "item_id", "prediction", "source"]
N_RATINGS = 400_000


@pytest.fixture(scope="module")
def towns(spark):
    """Return ratings for disjoint communities of 10 users who each rate 4 of their community's 5 items."""
    ratings_df = spark.range(N_RATINGS).selectExpr(
        "format_string('u%06d', id DIV 4) AS user_id",
        "format_string('i%06d', id DIV 40 * 5 + id % 5) AS item_id",
        "double(1 + pmod(hash(id), 5)) AS stars",
    )
    return materialize(ratings_df)


def test_batch_is_scored_correctly_when_heavy_user_dominates_co_ratings(
    spark, tmp_path, low_limits
):
    rows = [("busy", f"i{n}", 1.0 + n % 5) for n in range(40)]
    rows += [
        (f"u{m}", f"i{n}", 1.0 + (m * n + n) % 5)
        for m in range(6)
        for n in range(4)
        if n != m
    ]
    ratings_df = make_df(spark, rows, RATING_SCHEMA)
    matrix = RatingMatrix.build(ratings_df)
    pairs_df = make_df(spark, [("u1", "i1"), ("busy", "i1")], PAIR_SCHEMA)
    expected = sorted(predict_item_cf(pairs_df, matrix).collect())
    assert matrix.is_lopsided and {row.source for row in expected} == {"neighbors"}
    assert (
        sorted(
            build_item_cf_scorer(ratings_df, str(tmp_path))(pairs_df)
            .select(RESULT_COLUMNS)
            .collect()
        )
        == expected
    )


def test_scoring_small_batch_skips_most_stored_ratings(spark, tmp_path, towns):
    score = build_item_cf_scorer(towns, str(tmp_path))
    pairs_df = make_df(
        spark,
        [("u000000", "i000004"), ("new", "i000001"), ("u000001", "new")],
        PAIR_SCHEMA,
    )
    with measuring(spark) as metrics:
        actual = sorted(score(pairs_df).select(RESULT_COLUMNS).collect())
    first_community_matrix = RatingMatrix.build(towns.filter("user_id < 'u000010'"))
    assert actual == sorted(predict_item_cf(pairs_df, first_community_matrix).collect())
    assert metrics["inputRecords"] < N_RATINGS / 2
