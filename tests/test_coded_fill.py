"""Test that the cold-start fallback reuses the factor model's training matrix for unscored pairs."""

from functools import partial

from starcast.operators import als, fallbacks
from starcast.operators.ratings import distinct_pairs
from starcast.plans.factor_model import union_predictions
from starcast.plans.inputs import load_test_rows, train_ratings
from tests.comparing import assert_same_table


def test_cold_start_fill_matches_without_rescanning_rating_log(
    spark, odd_dir, monkeypatch
):
    original_fill = fallbacks.cold_start_fill
    input_files = []

    def spy_fill(pairs, ratings):
        input_files.extend(ratings.inputFiles())
        return original_fill(pairs, ratings)

    monkeypatch.setattr(
        als, "als_fit", partial(als.als_fit, settings=als.AlsSettings(2, 1))
    )
    monkeypatch.setattr(fallbacks, "cold_start_fill", spy_fill)
    fallback_df = union_predictions(spark, odd_dir).filter("source != 'als'")
    expected_df = original_fill(
        distinct_pairs(load_test_rows(spark, odd_dir)), train_ratings(spark, odd_dir)
    )
    assert_same_table(
        fallback_df.toArrow(), expected_df.filter("source != 'pooled_mean'").toArrow()
    )
    assert input_files and not any("train_ratings" in uri for uri in input_files)
