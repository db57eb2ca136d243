"""Tests for user-based CF against a reference model, with and without hub items, and with skewed keys."""

import csv
import math
import random
from functools import partial
from pathlib import Path

import pytest

from starcast import cli
from starcast.jobs.rating_jobs import run_user_cf_job
from starcast.operators import joins, like_minded
from starcast.operators.matrix import RatingMatrix
from starcast.operators.user_neighbors import predict_user_cf, user_neighborhoods
from starcast.plans import user_cf, user_cf_sql
from starcast.sources.rating_files import MalformedLineError
from starcast.sources.tables import RATING_SCHEMA
from tests.brute_force import ReferenceUserCF
from tests.comparing import assert_matches_sql, run_concurrently, measuring
from tests.datasets import make_df, generate_ratings

PAIR_SCHEMA = "user_id string, item_id string"


def generate_skewed_ratings(
    seed, n_users, hub_fractions, n_other_items, n_other_ratings
):
    """Generate ratings with one hub item per ``hub_fractions`` entry, rated by about that fraction of users."""
    rng = random.Random(seed)
    hub_ratings = [
        (f"u{user}", f"hub{hub}", rng.choice((1.0, 3.5, 5.0)))
        for hub, fraction in enumerate(hub_fractions)
        for user in range(n_users)
        if rng.random() < fraction
    ]
    return hub_ratings + generate_ratings(seed, n_users, n_other_items, n_other_ratings)


def assert_neighbors_match(spark, ratings, pairs, k):
    reference = ReferenceUserCF(ratings)
    matrix = RatingMatrix.build(make_df(spark, ratings, RATING_SCHEMA))
    rows = sorted(
        user_neighborhoods(make_df(spark, pairs, PAIR_SCHEMA), matrix, k).collect()
    )
    expected = [
        (*pair, *neighbor)
        for pair in sorted(set(pairs))
        for neighbor in reference.neighbors(*pair, k)
    ]
    assert [row[:5] for row in rows] == [row[:5] for row in expected] and expected
    assert [row.deviation for row in rows] == pytest.approx(
        [row[5] for row in expected], abs=1e-6
    )


def test_predictions_cover_neighbors_and_all_fallbacks(spark):
    ratings = [
        ("ann", "x", 1.0),
        ("ann", "y", 3.0),
        ("bob", "x", 2.0),
        ("bob", "y", 4.0),
        ("bob", "z", 9.0),
    ]
    ratings += [
        ("eve", "x", 5.0),
        ("eve", "y", 1.0),
        ("eve", "z", 1.0),
        ("eve", "w", 2.0),
    ]
    pairs = [("ann", item) for item in ("z", "z", "x", "w", "new")] + [
        ("new", "z"),
        ("new", "new"),
    ]
    matrix = RatingMatrix.build(make_df(spark, ratings, RATING_SCHEMA))
    assert sorted(
        predict_user_cf(
            make_df(spark, pairs, PAIR_SCHEMA), matrix, default=2.5
        ).collect()
    ) == [
        ("ann", "new", 2.0, "user_mean"),
        ("ann", "w", 2.0, "user_mean"),
        ("ann", "x", -1.0, "neighbors"),
        ("ann", "z", 6.0, "neighbors"),
        ("new", "new", 2.5, "default"),
        ("new", "z", 5.0, "item_mean"),
    ]


@pytest.mark.parametrize("n_hubs", [0, 1, 3, 8])
def test_neighborhoods_are_independent_of_hub_count(
    spark, monkeypatch, low_limits, n_hubs
):
    monkeypatch.setattr(like_minded, "HUB_RATERS", 0)
    monkeypatch.setattr(like_minded, "MAX_HUBS", n_hubs)
    monkeypatch.setattr(like_minded, "_RUN_LENGTH", 1)
    ratings = generate_skewed_ratings(
        n_hubs, 120, (0.9, 0.7, 0.5, 0.3), n_other_items=15, n_other_ratings=260
    )
    pairs = [
        (f"u{user}", item)
        for user in range(0, 120, 2)
        for item in ("hub0", "hub2", "i1", "i2")
    ]
    shifted_ratings = [(user, item, stars + 2.0**28) for user, item, stars in ratings]
    cases = {
        "few": (ratings, pairs, 2),
        "many, on another scale": (shifted_ratings, pairs, 25),
    }
    run_concurrently(
        {
            name: partial(assert_neighbors_match, spark, *case)
            for name, case in cases.items()
        }
    )


def test_edge_case_predictions_match_sql_with_hubs(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(like_minded, "HUB_RATERS", 15)
    assert_matches_sql(
        user_cf.predict_user_cf(spark, odd_dir), user_cf_sql.PREDICT_USER_CF, odd_dir
    )


def test_hub_items_shuffle_linearly_and_predictions_match_reference(spark):
    def measure_shuffle_records(n_users):
        ratings = generate_skewed_ratings(
            1, n_users, (1.0, 0.8, 0.6), n_users // 4, n_users // 2
        )
        ratings += [("keen", f"i{n}", float(n % 5)) for n in range(n_users // 4)]
        pairs = [(f"u{user}", "hub0") for user in range(n_users)] + [
            ("keen", "hub0"),
            ("keen", "i7"),
        ]
        matrix = RatingMatrix.build(make_df(spark, ratings, RATING_SCHEMA))
        reference = ReferenceUserCF(ratings)
        with measuring(spark) as metrics:
            rows = predict_user_cf(make_df(spark, pairs, PAIR_SCHEMA), matrix).collect()
        predictions = {row[:2]: row.prediction for row in rows}
        assert [predictions[pair] for pair in pairs[-12:]] == pytest.approx(
            [reference.predict(*pair) for pair in pairs[-12:]]
        )
        return metrics["shuffleWriteRecords"]

    shuffle_records = run_concurrently(
        {
            n_users: partial(measure_shuffle_records, n_users)
            for n_users in (2_000, 6_000)
        }
    )
    assert (
        shuffle_records[6_000] < 3.3 * shuffle_records[2_000]
        and shuffle_records[6_000] < 6_000**2 / 20
    )


def test_job_publishes_sorted_predictions_report_and_rejected_lines(
    spark, tmp_path, stop_before_publishing
):
    train_path, test_path, output_path = (
        str(tmp_path / name) for name in ("train.csv", "test.csv", "out")
    )
    Path(train_path).write_text(
        "user,item,stars\nu2,x,1\nu2,y,3\nu10,x,2\nu10,y,4\nu10,z,1\nu10,z,6\nu3,x\n"
    )
    Path(test_path).write_text("user,item,stars\nu2,z,5\nu10,new,4\nu2,z,5\n")
    with pytest.raises(MalformedLineError):
        run_user_cf_job(spark, train_path, test_path, output_path, strict=True)
    with stop_before_publishing():
        run_user_cf_job(spark, train_path, train_path, output_path)

    result = run_user_cf_job(
        spark, train_path, test_path, output_path, single_file=True
    )
    (predictions_file,) = Path(result.predictions_path).glob("*.csv")
    expected = [
        ["User ID", "Business ID", "Stars"],
        ["u10", "new", "4.0"],
        *[["u2", "z", "4.0"]] * 2,
    ]
    assert list(csv.reader(predictions_file.read_text().splitlines())) == expected
    assert result.summary() == f">=0 and <1: 1\n>=1 and <2: 2\nRMSE: {math.sqrt(2 / 3)}"
    assert result.rejected.select("file_name", "reason").collect() == [
        ("train.csv", "short_row")
    ]


def test_damping_shrinks_prediction_toward_user_mean(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    paths = [str(tmp_path / name) for name in ("train.csv", "test.csv", "out")]
    Path(paths[0]).write_text(
        "user,item,stars\nann,x,1\nann,y,3\nbob,x,2\nbob,y,4\nbob,z,9\n"
    )
    # The only neighbor has weight 1 and deviates +4 from their mean, so the prediction is 2 + 4 / (1 + 3).
    Path(paths[1]).write_text("user,item,stars\nann,z,3\n")
    cli.main(["user-cf", *paths, "--damping", "3"])
    assert "RMSE: 0.0\n" in capsys.readouterr().out


def test_dense_co_ratings_do_not_shuffle_all_user_pairs(spark):
    ratings = generate_ratings(8, n_users=400, n_items=8, n_ratings=1_600)
    with measuring(spark) as metrics:
        assert_neighbors_match(
            spark, ratings, [(f"u{user}", "i0") for user in range(400)], 3
        )
    assert metrics["shuffleWriteRecords"] < 400**2 / 4


def test_small_tiles_and_user_striping_preserve_neighborhoods(
    spark, monkeypatch, low_limits
):
    for name, value in {
        "HUB_RATERS": 0,
        "MAX_HUBS": 2,
        "MEETINGS_PER_TILE": 60,
    }.items():
        monkeypatch.setattr(like_minded, name, value)
    ratings = generate_skewed_ratings(
        9, 120, (0.9, 0.7, 0.3), n_other_items=15, n_other_ratings=260
    )
    pairs = [
        (f"u{n}", item)
        for n in range(0, 120, 3)
        for item in ("hub0", "hub2", "i1")[: 1 + n % 4]
    ]
    assert_neighbors_match(spark, ratings, pairs, 4)


def test_requests_join_only_raters_with_top_hub_rating_profiles(spark):
    rng = random.Random(10)
    ratings = [
        (f"u{n}", f"hub{hub}", float(rng.randint(1, 5)))
        for n in range(8_000)
        for hub in range(4)
    ]
    pairs = [(f"u{n}", "hub0") for n in range(400)]
    matrix = RatingMatrix.build(make_df(spark, ratings, RATING_SCHEMA))
    reference = ReferenceUserCF(ratings)
    join_row_counts = []
    original_join = like_minded.fan_out_join

    def spy_fan_out_join(*args):
        joined_df = original_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(like_minded, "fan_out_join", spy_fan_out_join)
        actual = {
            row[:2]: row[2]
            for row in predict_user_cf(
                make_df(spark, pairs, PAIR_SCHEMA), matrix
            ).collect()
        }
    assert [actual[pair] for pair in pairs[:3]] == pytest.approx(
        [reference.predict(*pair) for pair in pairs[:3]]
    )
    assert max(join_row_counts) < 400 * 8_000 / 10


def test_multi_pass_tile_scoring_preserves_neighborhoods(spark, monkeypatch):
    for name, value in {
        "HUB_RATERS": 0,
        "MAX_HUBS": 3,
        "MEETINGS_PER_TILE": 200,
    }.items():
        monkeypatch.setattr(like_minded, name, value)
    monkeypatch.setattr(joins, "ROWS_PER_PASS", 1)
    monkeypatch.setattr(joins, "MAX_PASSES", 3)
    request_counts = []
    original_pages_for = like_minded._pages_for

    def spy_pages_for(requests_df, pages):
        request_counts.append(requests_df.count())
        return original_pages_for(requests_df, pages)

    monkeypatch.setattr(like_minded, "_pages_for", spy_pages_for)
    ratings = generate_skewed_ratings(
        11, 120, (0.9, 0.5, 0.3), n_other_items=15, n_other_ratings=260
    )
    assert_neighbors_match(
        spark,
        ratings,
        [(f"u{n}", item) for n in range(90) for item in ("hub1", "i1")],
        4,
    )
    assert max(request_counts) < 0.7 * sum(request_counts)
