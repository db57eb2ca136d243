"""Tests for error metrics, approximate aggregations, and iterative graph and bias algorithms."""

from collections import Counter

import numpy as np
import pytest

from starcast.operators import evaluation, profiling
from starcast.operators import subsets
from starcast.operators.biases import compute_adjusted_means
from starcast.operators.components import find_connected_components
from starcast.operators.matrix import RatingMatrix
from starcast.operators.subsets import extract_k_core, split_ratings
from starcast.plans import baselines, baselines_sql, profiles, ratings_sql
from starcast.plans.inputs_sql import IS_VALID_RATING
from starcast.sources.tables import RATING_SCHEMA
from tests.comparing import fetch_sql_rows
from tests.datasets import make_df, generate_ratings, write_dataset

SCORED_SCHEMA = "stars double, prediction double"


def compute_exact_adjusted_means(rows, damping=5.0):
    keys = sorted(
        {key for user, item, _ in rows for key in [("user", user), ("item", item)]}
    )
    design = np.array(
        [[key in zip(("user", "item"), row) for key in keys] for row in rows], float
    )
    stars = np.array([row[2] for row in rows])
    ridge = damping * np.eye(len(keys))
    biases = np.linalg.solve(
        design.T @ design + ridge, design.T @ (stars - stars.mean())
    )
    return dict(zip(keys, biases + stars.mean()))


def test_error_buckets_include_lower_bound(spark):
    predictions = (5.0, 4.5, 4.0 + 1e-15, 6.0, 3.0, 2.0, 1.0, -4.0)
    scored_df = make_df(
        spark, [(5.0, prediction) for prediction in predictions], SCORED_SCHEMA
    )
    report = sorted(evaluation.build_accuracy_report(scored_df).collect())
    assert [row.n for row in report] == [2, 2, 1, 1, 2]
    assert report[0].mse == pytest.approx(14.03125)


@pytest.mark.parametrize("prediction", [None, float("nan")])
def test_rmse_raises_on_null_or_nan_prediction(spark, prediction):
    with pytest.raises(Exception, match="null or NaN"):
        evaluation.rmse(
            make_df(spark, [(4.0, 4.0), (5.0, prediction)], SCORED_SCHEMA)
        ).collect()


def test_approx_error_quantiles_are_within_rank_tolerance(spark, medium_dir):
    errors = np.sort(
        [row[6] for row in fetch_sql_rows(baselines_sql.PREDICTION_ERRORS, medium_dir)]
    )
    rows = sorted(baselines.approx_error_quantiles(spark, medium_dir).collect())
    assert [row[:2] for row in rows] == [
        (quantile, len(errors)) for quantile in baselines.ERROR_QUANTILES
    ]
    for quantile, n, error in rows:
        assert (
            np.abs(np.flatnonzero(errors == error) + 1 - quantile * n).min()
            <= 0.001 * n + 1
        )


def test_approx_distinct_raters_is_accurate_at_low_and_high_cardinality(spark, odd_dir):
    exact_sql = f"SELECT item_id, count(*), count(DISTINCT user_id) FROM reviews WHERE {IS_VALID_RATING} GROUP BY item_id"
    estimates = profiles.approx_distinct_raters(spark, odd_dir).collect()
    assert sorted(estimates) == sorted(fetch_sql_rows(exact_sql, odd_dir))

    high_cardinality_df = spark.range(600_000, numPartitions=5).selectExpr(
        "string(id % 200000) AS user_id", "'i' AS item_id"
    )
    assert profiling.approx_distinct_raters(
        high_cardinality_df
    ).first().approx_raters == pytest.approx(200_000, rel=0.03)


def test_approx_most_active_finds_heavy_hitters_when_ids_outnumber_counters(spark):
    user_id_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 = 1 THEN -2 WHEN id % 2400 = 2 THEN -3 ELSE id END"
    df = spark.range(600_000, numPartitions=5).selectExpr(
        f"string({user_id_expr}) AS user_id", "string(id) AS item_id"
    )
    actual = {
        row[:2]: row.approx_rows
        for row in profiling.approx_most_active(df, 0.001).collect()
    }
    assert actual == pytest.approx(
        {("user", "-1"): 200_000, ("user", "-2"): 1_000}, abs=300
    )


def test_approx_most_active_counts_duplicate_pairs(spark, odd_dir):
    rows = fetch_sql_rows(
        f"SELECT user_id, item_id FROM train_ratings WHERE {IS_VALID_RATING}", odd_dir
    )
    expected = Counter(
        key for user, item in rows for key in [("user", user), ("item", item)]
    )
    actual = profiles.approx_most_active(spark, odd_dir).collect()
    assert {row[:2]: row.approx_rows for row in actual} == expected


def test_biases_match_closed_form_solution(spark, odd_dir, low_limits):
    expected = compute_exact_adjusted_means(
        [row[:3] for row in fetch_sql_rows(ratings_sql.LATEST_RATINGS, odd_dir)]
    )
    actual = {
        row[:2]: row.adjusted_mean
        for row in baselines.bias_baseline(spark, odd_dir).collect()
    }
    assert actual == pytest.approx(expected, abs=2e-4)


def test_bias_baseline_has_lower_holdout_rmse_than_mean_baseline(spark, small_dir):
    n, _, mean_baseline_rmse = fetch_sql_rows(baselines_sql.RMSE, small_dir)[0]
    actual = evaluation.rmse(baselines.predict_bias_baseline(spark, small_dir)).first()
    assert actual.n == n and actual.rmse < mean_baseline_rmse


def test_biases_converge_on_dense_clusters_linked_by_one_rating(spark):
    low_ratings, high_ratings = (
        generate_ratings(seed, 40, 40, 1_500, stars)
        for seed, stars in [(1, (1.0, 2.0)), (2, (5.0,))]
    )
    second_cluster = [
        (f"far {user}", f"far {item}", stars) for user, item, stars in high_ratings
    ]
    rows = [*low_ratings, *second_cluster, ("u0", "far i0", 3.0)]
    actual = compute_adjusted_means(
        RatingMatrix.build(make_df(spark, rows, RATING_SCHEMA))
    ).collect()
    expected = compute_exact_adjusted_means(rows)
    assert {row[:2]: row.adjusted_mean for row in actual} == pytest.approx(
        expected, abs=2e-4
    )


def test_long_chain_is_one_connected_component(spark):
    chain = [
        (f"u{n}", f"i{n + step:04d}", 3.0) for n in range(2_000) for step in (0, 1)
    ]
    components_df = find_connected_components(
        RatingMatrix.build(
            make_df(spark, [*chain, ("i0000", "u0", 3.0)], RATING_SCHEMA)
        )
    )
    assert Counter(row[2:] for row in components_df.collect()) == {
        ("i0000", 2_000, 2_001): 4_001,
        ("u0", 1, 1): 2,
    }


def test_k_core_prunes_long_chain_in_one_pass(spark, monkeypatch):
    core = [(user, item, 3.0) for user in "ab" for item in ("i0", "x")]
    chain = [(f"u{n}", f"i{n + step}", 3.0) for n in range(1_000) for step in (0, 1)]
    passes = []
    monkeypatch.setattr(subsets, "task_count", lambda *_: passes.append(1) or 1)
    assert (
        sorted(
            extract_k_core(
                make_df(spark, core + chain, RATING_SCHEMA), min_ratings=2
            ).collect()
        )
        == core
    )
    assert len(passes) == 1


def test_k_core_matches_reference_with_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(subsets, "RATINGS_PER_PEEL", 200)
    core = rows = generate_ratings(9, 150, 120, 520) + [
        (f"u{n}", "hit", 3.0) for n in range(60)
    ]
    for _ in rows:
        degrees = Counter(key for row in core for key in row[:2])
        core = [row for row in core if min(degrees[row[0]], degrees[row[1]]) >= 3]
    assert core and sorted(
        extract_k_core(make_df(spark, rows, RATING_SCHEMA), min_ratings=3).collect()
    ) == sorted(core)


def test_split_holds_out_ten_percent_independently_per_salt(spark):
    pairs_df = spark.range(40_000).selectExpr(
        "string(id) AS user_id", "string(id % 7) AS item_id"
    )
    splits_df = split_ratings(
        split_ratings(pairs_df).withColumnRenamed("is_test", "first"), salt="again"
    )
    counts = {
        row[:2]: row[2]
        for row in splits_df.groupBy("first", "is_test").count().collect()
    }
    expected = {
        (True, True): 400,
        (True, False): 3_600,
        (False, True): 3_600,
        (False, False): 32_400,
    }
    assert counts == pytest.approx(expected, rel=0.15)


@pytest.mark.parametrize(
    "query",
    [
        baselines.bias_baseline,
        profiles.approx_most_active,
        profiles.approx_distinct_raters,
        baselines.approx_error_quantiles,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_dataset(tmp_path, {})).collect() == []
