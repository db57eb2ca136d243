"""Tests for ALS training with hot keys split into slices, and for training job reruns."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from starcast.operators import als, least_squares
from starcast.operators.als import AlsSettings, AlsTrainer, als_fit
from starcast.operators.matrix import RatingMatrix
from starcast.plans.factor_model import als_retrain_and_promote
from starcast.plans.inputs import train_ratings
from starcast.sources.scratch import materialize
from tests.brute_force import (
    solve_factors,
    transpose_ratings,
    max_abs_diff,
    compute_mean_loss,
    group_vectors_by_role,
)
from tests.comparing import run_concurrently, measuring
from tests.datasets import generate_edge_case_tables, write_dataset

FAST_ALS_SETTINGS = AlsSettings(rank=3, iterations=2)


@pytest.fixture(scope="module")
def ratings(spark, odd_dir):
    return materialize(
        train_ratings(spark, odd_dir).select("user_id", "item_id", "stars")
    )


def test_edge_case_ids_get_separate_vectors(ratings):
    vectors = group_vectors_by_role(
        als_fit(ratings, FAST_ALS_SETTINGS).vectors.collect()
    )
    assert (
        max_abs_diff(
            vectors["item"],
            solve_factors(transpose_ratings(ratings.collect()), vectors["user"]),
        )
        < 1e-4
    )


def test_slicing_hot_keys_preserves_vectors(ratings, monkeypatch):
    unsliced = group_vectors_by_role(
        als_fit(ratings, FAST_ALS_SETTINGS).vectors.collect()
    )
    monkeypatch.setattr(least_squares, "RATINGS_PER_SLICE", 6)
    monkeypatch.setattr(least_squares, "RATINGS_PER_BLOCK", 100)
    sliced = group_vectors_by_role(
        als_fit(ratings, FAST_ALS_SETTINGS).vectors.collect()
    )

    assert (
        max_abs_diff(
            sliced["item"],
            solve_factors(transpose_ratings(ratings.collect()), sliced["user"]),
        )
        < 1e-5
    )
    assert (
        max(max_abs_diff(sliced[role], unsliced[role]) for role in ("user", "item"))
        < 1e-5
    )


def test_als_converges_when_most_rated_item_is_sliced(spark, small_dir, monkeypatch):
    ratings = train_ratings(spark, small_dir).select("user_id", "item_id", "stars")
    max_raters = ratings.groupBy("item_id").count().agg(F.max("count")).first()[0]
    monkeypatch.setattr(least_squares, "RATINGS_PER_SLICE", max_raters // 2)
    rows = ratings.collect()
    vectors = group_vectors_by_role(als_fit(ratings).vectors.collect())
    user_factors = vectors["user"]
    item_factors = vectors["item"]

    assert (
        max_abs_diff(item_factors, solve_factors(transpose_ratings(rows), user_factors))
        < 1e-3
    )
    next_user_factors = solve_factors(rows, item_factors)
    next_loss = compute_mean_loss(
        rows,
        next_user_factors,
        solve_factors(transpose_ratings(rows), next_user_factors),
    )
    assert next_loss > 0.99 * compute_mean_loss(rows, user_factors, item_factors)
    assert compute_mean_loss(
        rows, user_factors, item_factors, reg=0
    ) ** 0.5 < 0.8 * np.std([row.stars for row in rows])


def test_half_iteration_shuffles_only_vectors(spark, ratings, monkeypatch):
    monkeypatch.setattr(least_squares, "RATINGS_PER_BLOCK", ratings.count() // 2 + 1)
    monkeypatch.setattr(least_squares, "task_count", lambda *_: 2)
    with AlsTrainer(RatingMatrix.build(ratings), FAST_ALS_SETTINGS) as trainer:
        item_factors = materialize(
            trainer.solve("item", trainer.solve("user", trainer.start()))
        )
        with measuring(spark) as metrics:
            materialize(trainer.solve("user", item_factors))
    assert 0 < metrics["shuffleWriteRecords"] <= 2 * item_factors.count()


def test_iterations_with_sliced_keys_do_not_materialize_intermediate_tables(
    spark, ratings, monkeypatch
):
    monkeypatch.setattr(least_squares, "RATINGS_PER_SLICE", 6)
    with AlsTrainer(RatingMatrix.build(ratings), FAST_ALS_SETTINGS) as trainer:
        with measuring(spark) as metrics:
            user_factors = trainer.users_after(3, trainer.start())
        assert (
            not metrics
            and user_factors.count() == ratings.select("user_id").distinct().count()
        )


def test_fold_in_solves_new_items_from_existing_user_factors(ratings):
    model = als_fit(ratings.filter("item_id > 'i2'"), FAST_ALS_SETTINGS)
    user_factors = group_vectors_by_role(model.vectors.collect())["user"]
    new_item_ratings = [
        row
        for row in ratings.filter("item_id <= 'i2'").collect()
        if row.user_id in user_factors
    ]
    new_item_factors = {
        row.id: np.array(row.features)
        for row in als.fold_in(model, ratings, "item").collect()
    }
    assert (
        max_abs_diff(
            new_item_factors,
            solve_factors(transpose_ratings(new_item_ratings), user_factors),
        )
        < 1e-5
    )


@pytest.mark.parametrize("wrong", [{"rank": 0}, {"iterations": 0}, {"reg": 0}])
def test_rejects_invalid_als_settings(wrong):
    with pytest.raises(ValueError):
        AlsSettings(**wrong)


def test_rerun_retrains_on_new_updates_and_is_otherwise_a_noop(
    spark, odd_dir, tmp_path
):
    def run(data_dir, work_dir_name):
        return als_retrain_and_promote(
            spark, data_dir, str(tmp_path / work_dir_name)
        ).collect()

    tables = generate_edge_case_tables()
    initial_dir = write_dataset(
        tmp_path, tables | {"rating_updates": tables["rating_updates"][:10]}
    )
    first_runs = run_concurrently(
        {
            "old": partial(run, initial_dir, "kept"),
            "fresh": partial(run, odd_dir, "fresh"),
        }
    )
    rerun = run(odd_dir, "kept")
    written_paths = sorted((tmp_path / "kept").rglob("*"))
    assert [tuple(row) for row in rerun] == [
        pytest.approx(tuple(row)) for row in first_runs["fresh"]
    ]
    assert rerun[1].n_ratings > first_runs["old"][1].n_ratings
    assert (
        run(odd_dir, "kept") == rerun
        and sorted((tmp_path / "kept").rglob("*")) == written_paths
    )
