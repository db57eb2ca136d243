"""Tests for item-based collaborative filtering against hand-computed values and a brute-force reference."""

import random
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from starcast.functions.weights import MODES
from starcast.operators import neighbors, similarity
from starcast.operators.candidates import shortlist_candidates, get_all_candidates
from starcast.operators.co_ratings import find_co_raters
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import find_neighborhoods, predict_item_cf
from starcast.operators.similarity import item_similarity
from starcast.plans import item_cf, item_cf_sql, profiles, profiles_sql
from starcast.sources.tables import RATING_SCHEMA
from tests.brute_force import ReferenceItemCF
from tests.comparing import (
    assert_matches_sql,
    run_concurrently,
    measuring,
    fetch_sql_rows,
)
from tests.datasets import make_df, generate_ratings, write_dataset

PAIR_SCHEMA = "user_id string, item_id string"

SAMPLE_RATINGS = {
    "u1": {"A": 5, "B": 4, "C": 1},
    "u2": {"A": 3, "B": 2, "C": 4},
    "u3": {"A": 1, "B": 2, "C": 5},
    "u4": {"B": 5, "C": 2, "D": 4},
    "u5": {"C": 4},
    "u6": {"D": 2},
    "u7": {"A": 4},
}
# Values computed from the definitions, one per mode: diluted, pearson, as_coded.
EXPECTED_WEIGHTS = {
    ("A", "B"): (0.883541, 0.866025, 0),
    ("A", "C"): (-0.429339, -0.960769, -1.333333),
    ("B", "C"): (-0.796587, -0.852013, -10),
    ("B", "D"): (1, 0, 1),
    ("C", "D"): (1, 0, 1),
}
EXPECTED_PREDICTIONS = {
    ("u4", "A"): (2.710856, 1.318479, -2),
    ("u5", "A"): (-4, -4, -4),
    ("u6", "A"): (2, 2, 2),
    ("u1", "D"): (2.5, 3.333333, 2.5),
    ("u1", "Z"): (3.333333, 3.333333, 3.333333),
    ("u9", "C"): (3.2, 3.2, 3.2),
    ("u9", "Z"): (3, 3, 3),
}


def collect_by_pair(df, value_col):
    return {(row[0], row[1]): row[value_col] for row in df.collect()}


@pytest.fixture(scope="module")
def hand_made(spark):
    rows = [
        (user, item, float(stars))
        for user, ratings in SAMPLE_RATINGS.items()
        for item, stars in ratings.items()
    ]
    return RatingMatrix.build(make_df(spark, rows, RATING_SCHEMA))


@pytest.fixture(scope="module")
def lopsided_ratings():
    """Return sparse ratings skewed by one user who rated nearly every item and two moderately heavy users."""
    rng = random.Random(1)
    stars = (-1.0, 0.0, 1.0, 2.5, 4.0, 5.0)
    ratings = generate_ratings(2, n_users=60, n_items=70, n_ratings=260, stars=stars)
    for user, n_items, n_rated in [
        ("hoarder", 400, 370),
        ("keen", 70, 30),
        ("eager", 90, 25),
    ]:
        ratings += [
            (user, f"i{n}", rng.choice(stars))
            for n in rng.sample(range(n_items), n_rated)
        ]
    return ratings


@pytest.mark.parametrize("mode", MODES)
def test_weights_and_predictions_match_hand_computed_values(spark, hand_made, mode):
    def approx_for_mode(expected):
        return pytest.approx(
            {pair: values[MODES.index(mode)] for pair, values in expected.items()},
            abs=1e-6,
        )

    assert collect_by_pair(
        item_similarity(hand_made, mode=mode), "weight"
    ) == approx_for_mode(EXPECTED_WEIGHTS)
    predictions_df = predict_item_cf(
        make_df(spark, EXPECTED_PREDICTIONS, PAIR_SCHEMA), hand_made, mode=mode
    )
    assert collect_by_pair(predictions_df, "prediction") == approx_for_mode(
        EXPECTED_PREDICTIONS
    )


def test_zero_weight_ranks_above_negative_weight(spark, hand_made):
    neighbors_df = find_neighborhoods(
        make_df(spark, [("u4", "A")], PAIR_SCHEMA), hand_made, k=2
    )
    assert [row.neighbor_id for row in neighbors_df.orderBy("rank").collect()] == [
        "B",
        "D",
    ]


def test_find_co_raters_returns_both_ratings_per_common_rater(hand_made):
    expected = [
        (a, b, user, ratings[a], ratings[b])
        for user, ratings in SAMPLE_RATINGS.items()
        for a, b in combinations(sorted(ratings), 2)
    ]
    assert sorted(find_co_raters(hand_made).collect()) == sorted(expected)


def test_unknown_mode_raises_value_error(hand_made):
    with pytest.raises(ValueError, match="cosine"):
        item_similarity(hand_made, mode="cosine")


def test_pearson_correlation_is_shift_invariant(spark):
    ratings = generate_ratings(
        3, n_users=25, n_items=12, n_ratings=150, stars=(3.0, 3.0, 3.0, 4.0)
    )
    reference = ReferenceItemCF(ratings)

    def check_weights(shift):
        shifted_df = make_df(
            spark,
            [(user, item, stars + shift) for user, item, stars in ratings],
            RATING_SCHEMA,
        )
        weights = collect_by_pair(
            item_similarity(RatingMatrix.build(shifted_df), mode="pearson"), "weight"
        )
        assert weights == {pair: reference.weight(*pair, "pearson") for pair in weights}

    run_concurrently({shift: partial(check_weights, shift) for shift in (0.7, 1e9)})


def test_candidate_pruning_keeps_neighborhoods_exact_for_heavy_users(
    spark, low_limits, lopsided_ratings
):
    pairs = [("hoarder", f"i{n}") for n in range(0, 410, 3)]
    pairs += [
        (user, f"i{n}")
        for user in ("keen", "eager", "u1", "u2", "nobody")
        for n in range(0, 99, 4)
    ]
    pairs_df = make_df(spark, pairs, PAIR_SCHEMA)
    reference = ReferenceItemCF(lopsided_ratings)
    matrix = RatingMatrix.build(make_df(spark, lopsided_ratings, RATING_SCHEMA))
    assert matrix.is_lopsided

    def check_neighborhoods(mode):
        actual = (
            find_neighborhoods(pairs_df, matrix, k=30, mode=mode)
            .drop("neighbor_stars")
            .collect()
        )
        assert sorted(actual) == sorted(
            (*pair, rank, *neighbor)
            for pair in pairs
            for rank, neighbor in enumerate(
                reference.neighbors(*pair, 30, mode), start=1
            )
        )

    def check_pruning():
        requests = matrix.requests(pairs_df)
        assert (
            shortlist_candidates(requests, matrix, 30).count()
            < get_all_candidates(requests, matrix).count() / 2
        )

    checks = {mode: partial(check_neighborhoods, mode) for mode in MODES}
    run_concurrently({**checks, "saving": check_pruning})


def test_heavy_users_use_pair_expansion_when_probing_costs_more(
    spark, low_limits, monkeypatch
):
    monkeypatch.setattr(
        similarity, "probe", lambda *_: pytest.fail("probed at the higher cost")
    )
    monkeypatch.setattr(neighbors, "GATHERED_HISTORY", 10)
    ratings = generate_ratings(5, n_users=40, n_items=120, n_ratings=700)
    pairs = [(f"u{n % 40}", f"i{n % 121}") for n in range(600)]
    reference = ReferenceItemCF(ratings)
    matrix = RatingMatrix.build(make_df(spark, ratings, RATING_SCHEMA))
    assert matrix.is_lopsided
    actual = collect_by_pair(
        predict_item_cf(make_df(spark, pairs, PAIR_SCHEMA), matrix, k=5), "prediction"
    )
    assert actual == pytest.approx(
        {pair: reference.predict(*pair, k=5) for pair in pairs}
    )


def test_item_queries_match_sql_with_heavy_users(
    spark, low_limits, lopsided_ratings, tmp_path
):
    data_dir = write_dataset(
        tmp_path,
        {"train_ratings": [(n, *row) for n, row in enumerate(lopsided_ratings)]},
    )
    sql_by_query = {
        item_cf.item_similarity: item_cf_sql.ITEM_SIMILARITY,
        item_cf.similar_items: item_cf_sql.SIMILAR_ITEMS,
        item_cf.recommend_item_cf: item_cf_sql.RECOMMEND_ITEM_CF,
        profiles.approx_overlapping_items: profiles_sql.APPROX_OVERLAPPING_ITEMS,
    }

    def check_query(query):
        assert fetch_sql_rows(sql_by_query[query], data_dir)
        assert_matches_sql(query(spark, data_dir), sql_by_query[query], data_dir)

    run_concurrently({query: partial(check_query, query) for query in sql_by_query})


def test_approximate_query_retains_rare_co_raters_of_popular_items(spark, tmp_path):
    rng, test_ratings = random.Random(4), []
    ratings = [
        (f"once{n}", f"i{n % 30}", float(rng.randint(1, 5))) for n in range(30 * 6_000)
    ]
    for user in range(300):
        *rated_items, target_item = rng.sample(range(30), 4)
        ratings += [
            (f"u{user}", f"i{item}", float(rng.randint(1, 5))) for item in rated_items
        ]
        test_ratings.append((f"u{user}", f"i{target_item}", 3.0))
    tables = {"train_ratings": ratings, "test_ratings": test_ratings}
    numbered_tables = {
        name: [(n, *row) for n, row in enumerate(rows)] for name, rows in tables.items()
    }
    data_dir = write_dataset(tmp_path, numbered_tables)
    reference = ReferenceItemCF(ratings)
    actual = collect_by_pair(
        item_cf.approx_predict_item_cf(spark, data_dir), "prediction"
    )
    assert actual == pytest.approx(
        {row[:2]: reference.predict(*row[:2]) for row in test_ratings}
    )


def test_single_request_does_not_shuffle_unrelated_ratings(spark):
    ratings = generate_ratings(6, n_users=2_000, n_items=200, n_ratings=30_000)
    ratings += [("asker", f"i{n}", 4.0) for n in range(3)] + [
        (f"u{n}", "rare", 2.0 + n) for n in range(3)
    ]
    matrix = RatingMatrix.build(make_df(spark, ratings, RATING_SCHEMA))
    pairs_df = make_df(spark, [("asker", "rare")], PAIR_SCHEMA)
    with measuring(spark) as metrics:
        prediction = predict_item_cf(pairs_df, matrix).first().prediction
    assert prediction == pytest.approx(
        ReferenceItemCF(ratings).predict("asker", "rare")
    )
    assert 0 < metrics["shuffleWriteRecords"] < 200


def test_approximate_query_matches_exact_predictions_for_every_pair(spark, odd_dir):
    expected = {
        row[:2]: row[2] for row in fetch_sql_rows(item_cf_sql.PREDICT_ITEM_CF, odd_dir)
    }
    assert collect_by_pair(
        item_cf.approx_predict_item_cf(spark, odd_dir), "prediction"
    ) == pytest.approx(expected)
