"""ALS model training, scoring, top-k recommendations, tuning and comparison with other predictors."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.validity import has_ids
from starcast.jobs.saved_models import load_model, save_blend, save_model
from starcast.jobs.training import ModelRegistry, train_with_trace
from starcast.operators import als, evaluation, factor_lists, fallbacks, model_selection
from starcast.operators.concurrency import run_concurrently_if_small
from starcast.operators.ratings import (
    PAIR_KEY,
    distinct_pairs,
    get_latest_updates,
    upsert_ratings,
)
from starcast.plans.inputs import (
    load_test_rows,
    load_train_matrix,
    train_ratings,
    load_train_rows,
    resolve_work_dir,
)
from starcast.sources.scratch import materialize, materialize_and_measure
from starcast.sources.tables import read_table

SEARCH_GRID = [
    als.AlsSettings(rank=rank, reg=reg) for rank in (10, 20) for reg in (0.1, 0.3, 0.5)
]
TARGET_RECALL = 0.95

_FACTOR_COLUMNS = ["role", "id", "n_ratings", "features"]


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rank-20 factor vector for each user and item in the training set."""
    return _fit_model(spark, data_dir).vectors.select(_FACTOR_COLUMNS)


def als_training_trace(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return loss and training RMSE after each of 20 iterations. The run can be monitored and resumed."""
    rating_log = read_table(spark, data_dir, "train_ratings")
    return train_with_trace(rating_log, resolve_work_dir(spark, work_dir), is_log=True)


def predict_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test row with ALS, falling back to means for cold starts."""
    return als.predict_als(load_test_rows(spark, data_dir), _fit_model(spark, data_dir))


def als_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dot product for each test pair whose user and item both have a factor vector."""
    return als.score_known_pairs(
        distinct_pairs(load_test_rows(spark, data_dir)), _fit_model(spark, data_dir)
    )


def unscored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows ALS cannot score because their user or item is not in the training set."""
    test = load_test_rows(spark, data_dir)
    classified = fallbacks.classify_cold_start(test, load_train_rows(spark, data_dir))
    return classified.filter("NOT (user_known AND item_known)").select(test.columns)


def union_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ALS scores with mean fallbacks for unscored pairs, returning one row per test pair."""
    matrix = load_train_matrix(spark, data_dir)
    pairs = distinct_pairs(load_test_rows(spark, data_dir))
    scored = materialize(als.score_known_pairs(pairs, als.als_fit(matrix))).withColumn(
        "source", F.lit("als")
    )
    unscored = fallbacks.find_unscored_pairs(pairs, scored).withColumn(
        "asked", F.struct(*PAIR_KEY)
    )
    filled = fallbacks.cold_start_fill(
        matrix.encode(unscored, *PAIR_KEY), matrix.ratings
    )
    return fallbacks.union_predictions(
        scored, filled.select("asked.*", "prediction", "source")
    )


def als_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ALS model's error histogram and RMSE, including fallback rows."""
    return evaluation.build_accuracy_report(
        predict_als(spark, data_dir), keep_empty=True
    ).drop("mse")


def als_score_saved_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then score the requested pairs using only the saved model."""
    model_path = resolve_work_dir(spark, work_dir)
    save_model(_fit_model(spark, data_dir), model_path)
    return score_requests(spark, data_dir, model_path)


def score_requests(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Score each requested pair that has factors in the model at ``model_path``. Reads no ratings."""
    pairs = distinct_pairs(
        read_table(spark, data_dir, "score_requests").filter(has_ids())
    )
    return als.score_known_pairs(pairs, load_model(spark, model_path))


def als_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item factors plus folded-in factors for users seen only in the updates, without retraining."""
    model = _fit_model(spark, data_dir)
    updates = get_latest_updates(read_table(spark, data_dir, "rating_updates"))
    new_user_factors = als.fold_in(model, updates, "user").withColumn(
        "role", F.lit("new_user")
    )
    return (
        model.vectors.filter("role = 'item'")
        .select(_FACTOR_COLUMNS)
        .unionByName(new_user_factors)
    )


def als_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search rank and regularization, reporting RMSE on a 10% holdout of the training set."""
    ratings = materialize(train_ratings(spark, data_dir))
    is_held_out = F.col("seq") % 10 == 0
    return model_selection.parameter_search(
        ratings.filter(~is_held_out), ratings.filter(is_held_out), SEARCH_GRID
    )


def als_retrain_and_promote(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Retrain with the updates and promote the new version only if its test RMSE is lower.

    ``serving`` marks the better of this run's two models. That model does not replace a better
    version from an earlier run.
    """
    ratings = train_ratings(spark, data_dir)
    test = load_test_rows(spark, data_dir)
    updates = read_table(spark, data_dir, "rating_updates")
    registry = ModelRegistry(spark, resolve_work_dir(spark, work_dir))
    current = registry.train("current", ratings, test)
    if registry.serving_name is None:
        registry.promote_if_better(current, test)
    candidate = registry.train("candidate", upsert_ratings(ratings, updates), test)
    best_version = registry.best_of(current, candidate)
    registry.promote_if_better(best_version, test)
    return registry.describe(current, candidate, marked=best_version)


def recommend_als(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each user's top 10 unrated items by score, and save the factors used."""
    return factor_lists.recommend_items(
        *_get_saved_model_and_ratings(spark, data_dir, work_dir)
    )


def approx_recommend_als(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Approximate :func:`recommend_als`, targeting 95% recall on any catalog."""
    model, ratings = _get_saved_model_and_ratings(spark, data_dir, work_dir)
    return factor_lists.recommend_items(model, ratings, recall=TARGET_RECALL)


def als_item_audiences(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each item's 10 highest-scoring users who have not rated it, and save the factors used."""
    return factor_lists.item_audiences(
        *_get_saved_model_and_ratings(spark, data_dir, work_dir)
    )


def als_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's factors and 10 nearest items by cosine similarity. No co-raters are required."""
    return factor_lists.nearest_items(_fit_model(spark, data_dir))


def approx_als_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`als_similar_items`, targeting 95% recall on any catalog."""
    return factor_lists.nearest_items(_fit_model(spark, data_dir), recall=TARGET_RECALL)


def blend_als_item_cf(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a blend of ALS and item CF on the training set, save it, and predict each test row."""
    ratings = train_ratings(spark, data_dir).select(*PAIR_KEY, "stars")
    ratings, stats = materialize_and_measure(ratings, rows=F.count("*"))
    fit = partial(model_selection.fit_blend, ratings)
    predict = partial(
        model_selection.predict_with_both, load_test_rows(spark, data_dir), ratings
    )
    blend, model_predictions = run_concurrently_if_small(
        spark, stats["rows"], [fit, predict]
    )
    save_blend(spark, blend, resolve_work_dir(spark, work_dir))
    return model_predictions.select(
        "seq",
        "stars",
        "cf_prediction",
        "als_prediction",
        blend.prediction().alias("prediction"),
    )


def compare_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE and MAE of the global mean, mean baseline, item CF and ALS on the same test rows."""
    ratings, stats = materialize_and_measure(
        train_ratings(spark, data_dir), mean=F.avg("stars")
    )
    model_predictions = model_selection.predict_with_both(
        load_test_rows(spark, data_dir), ratings
    )
    scored = materialize(fallbacks.cold_start_fill(model_predictions, ratings))
    predictors = {
        "global_mean": F.coalesce(F.lit(stats["mean"]), F.lit(fallbacks.DEFAULT_STARS)),
        "mean_baseline": F.col("prediction"),
        "item_cf": F.col("cf_prediction"),
        "als": F.col("als_prediction"),
    }
    summaries = (
        evaluation.compute_error_metrics(
            scored.withColumn("prediction", prediction)
        ).select(F.lit(name).alias("predictor"), "n", "rmse", "mae")
        for name, prediction in predictors.items()
    )
    return reduce(DataFrame.union, summaries)


def _fit_model(spark: SparkSession, data_dir: str) -> als.FactorModel:
    return als.als_fit(load_train_matrix(spark, data_dir, compact=True))


def _get_saved_model_and_ratings(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> tuple[als.FactorModel, DataFrame]:
    model = save_model(_fit_model(spark, data_dir), resolve_work_dir(spark, work_dir))
    return model, load_train_rows(spark, data_dir)
