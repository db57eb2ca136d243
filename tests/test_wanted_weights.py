"""Tests that bound the shuffle volume of item similarity, for requested pairs and for all pairs."""

from starcast.operators import similarity
from starcast.operators.matrix import RatingMatrix
from starcast.sources.tables import RATING_SCHEMA
from tests.brute_force import ReferenceItemCF
from tests.comparing import measuring
from tests.datasets import make_df, generate_ratings


def test_unrequested_pairs_are_shuffled_at_most_once(spark, sql_settings):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ratings = generate_ratings(3, n_users=12, n_items=800, n_ratings=1_800)
    pairs = [(f"i{n}", f"i{(n + 1) % 800}") for n in range(800)]
    reference = ReferenceItemCF(ratings)
    matrix = RatingMatrix.build(make_df(spark, ratings, RATING_SCHEMA))
    requested_pairs_df = make_df(spark, pairs, "item_id string, neighbor_id string")
    with measuring(spark) as metrics:
        actual = similarity.item_similarity(
            matrix, requested_pairs_df, "as_coded"
        ).collect()
    assert {row[:2]: row.weight for row in actual} == {
        pair: reference.weight(*pair, "as_coded") for pair in pairs
    }
    assert metrics["shuffleWriteRecords"] < 1.2 * matrix.most_item_pairs


def test_all_pairs_are_shuffled_once_to_aggregate_and_once_to_decode(
    spark, sql_settings
):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ratings = generate_ratings(3, n_users=12, n_items=800, n_ratings=1_200)
    matrix = RatingMatrix.build(make_df(spark, ratings, RATING_SCHEMA))
    with measuring(spark) as metrics:
        n_pairs = len(similarity.item_similarity(matrix).toArrow())
    assert n_pairs == len(
        {(a[1], b[1]) for a in ratings for b in ratings if a[0] == b[0] and a[1] < b[1]}
    )
    assert metrics["shuffleWriteRecords"] < 2.5 * n_pairs
