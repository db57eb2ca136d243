"""Tests that ranked neighbors are joined to their request's IDs without an extra shuffle."""

from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import find_neighborhoods
from tests.comparing import measuring


def test_neighbors_are_shuffled_once(spark, sql_settings):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pairs_df = spark.range(1_000).selectExpr(
        "string(id DIV 25) AS user_id", "string(id % 25) AS item_id"
    )
    matrix = RatingMatrix.build(
        pairs_df.selectExpr("*", "1D + pmod(hash(user_id, item_id), 5) AS stars")
    )
    neighbors_df = find_neighborhoods(pairs_df, matrix)
    with measuring(spark) as metrics:
        assert len(neighbors_df.collect()) == 25_000
    assert metrics["shuffleWriteRecords"] < 1.6 * 25_000
