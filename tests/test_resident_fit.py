"""Tests that large ALS fits keep vectors in the block that computed them without changing results."""

from starcast.operators import least_squares
from starcast.operators.als import AlsSettings, als_fit, init_item_factors
from starcast.operators.matrix import RatingMatrix
from starcast.operators.resident import ResidentAlsTrainer
from starcast.sources.tables import RATING_SCHEMA
from tests.brute_force import max_abs_diff, group_vectors_by_role
from tests.comparing import measuring
from tests.datasets import make_df, generate_ratings


def get_cached_rdds(spark):
    return dict(spark.sparkContext._jsc.getPersistentRDDs())


def test_iteration_shuffles_only_vectors_needed_by_other_blocks(spark, monkeypatch):
    """Use 3,000 users in 100 communities, each user rating only their community's 4 items."""
    id_exprs = ("string(id DIV 4) AS user_id", "string(id % 400) AS item_id")
    stars_expr = "1D + pmod(hash(id), 997) / 249 AS stars"
    matrix = RatingMatrix.build(spark.range(12_000).selectExpr(*id_exprs, stars_expr))
    monkeypatch.setattr(least_squares, "RATINGS_PER_BLOCK", 2_000)
    shuffle_bytes = []
    for iterations in (1, 3):
        with measuring(spark) as metrics:
            als_fit(matrix, AlsSettings(rank=20, iterations=iterations))
        shuffle_bytes.append(metrics["shuffleWriteBytes"])
    total_vector_bytes = 3_400 * 20 * 4
    assert (shuffle_bytes[1] - shuffle_bytes[0]) / 2 < total_vector_bytes / 10


def test_fit_with_sliced_users_and_items_continues_from_checkpoint_and_releases_cache(
    spark, monkeypatch
):
    matrix = RatingMatrix.build(
        make_df(spark, generate_ratings(3, 40, 25, 300), RATING_SCHEMA)
    )
    settings = AlsSettings(rank=3, iterations=6)
    expected = group_vectors_by_role(als_fit(matrix, settings).vectors.collect())
    initial_rdds = get_cached_rdds(spark)
    monkeypatch.setattr(least_squares, "RATINGS_PER_BLOCK", 20)
    monkeypatch.setattr(least_squares, "RATINGS_PER_SLICE", 9)
    actual = group_vectors_by_role(als_fit(matrix, settings).vectors.collect())
    assert (
        max(max_abs_diff(actual[role], expected[role]) for role in ("user", "item"))
        < 1e-6
    )
    assert get_cached_rdds(spark).keys() <= initial_rdds.keys()


def test_lost_blocks_are_recomputed_with_identical_vectors(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "RATINGS_PER_BLOCK", 20)
    matrix = RatingMatrix.build(
        make_df(spark, generate_ratings(4, 30, 10, 120), RATING_SCHEMA)
    )
    settings = AlsSettings(rank=3)
    initial_rdds = get_cached_rdds(spark)
    with ResidentAlsTrainer(matrix, settings.ridge) as trainer:
        trainer.start_from(init_item_factors(matrix, settings))
        trainer.iterate()
        expected = sorted(trainer.vectors("item").collect())
        for rdd_id, rdd in get_cached_rdds(spark).items():
            if rdd_id not in initial_rdds:
                rdd.unpersist(True)
        assert sorted(trainer.vectors("item").collect()) == expected
