"""Test that neighborhood IDs are decoded without shuffling the request's IDs once per neighbor."""

import pytest
from pyspark.sql import functions as F

from starcast.operators import joins
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import neighbor_candidates
from starcast.operators.user_neighbors import user_neighborhoods
from starcast.sources.tables import RATING_SCHEMA
from tests.brute_force import ReferenceUserCF, ReferenceItemCF
from tests.datasets import make_df, generate_ratings

RATINGS = generate_ratings(1, n_users=40, n_items=12, n_ratings=300)
QUERY_PAIRS = [(f"u{n}", item) for n in range(10) for item in ("i1", "i2")]


@pytest.fixture(
    params=[0, joins.MAX_BROADCAST_ROWS], ids=["shuffled ids", "broadcast ids"]
)
def gathered(request, spark, sql_settings, many_partitions, monkeypatch):
    """Return a helper that runs an operator, asserts each request is in one partition, and returns the rows."""
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", request.param)

    def run_operator(operator):
        matrix = RatingMatrix.build(make_df(spark, RATINGS, RATING_SCHEMA))
        result_df = operator(
            make_df(spark, QUERY_PAIRS, "user_id string, item_id string"), matrix
        )
        rows = result_df.withColumn("place", F.spark_partition_id()).collect()
        assert len({(*row[:2], row.place) for row in rows}) == len(
            {row[:2] for row in rows}
        )
        return sorted(row[:-1] for row in rows)

    return run_operator


def test_user_neighborhoods_are_partitioned_by_request(gathered):
    model = ReferenceUserCF(RATINGS)
    expected = [
        (*pair, *neighbor[:3])
        for pair in sorted(QUERY_PAIRS)
        for neighbor in model.neighbors(*pair, 25)
    ]
    assert [row[:5] for row in gathered(user_neighborhoods)] == expected


def test_neighbor_candidates_are_partitioned_by_request(gathered):
    model = ReferenceItemCF(RATINGS)
    assert gathered(neighbor_candidates) == sorted(
        (user, item, neighbor, stars, model.weight(item, neighbor))
        for user, item in QUERY_PAIRS
        for rater, neighbor, stars in RATINGS
        if rater == user
    )
