"""Mean and bias baseline predictions and their accuracy metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.validity import has_ids
from starcast.operators import biases, evaluation, fallbacks, timeline
from starcast.operators.ratings import PAIR_KEY, distinct_pairs
from starcast.plans.inputs import load_test_rows, load_train_matrix, train_ratings
from starcast.sources.tables import read_table

ERROR_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def predict_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test pair with the first available of pooled mean, item mean, user mean and default."""
    pairs = distinct_pairs(load_test_rows(spark, data_dir))
    return fallbacks.cold_start_fill(pairs, train_ratings(spark, data_dir))


def pooled_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled mean for each test pair whose user and item are both in the training set."""
    pairs = distinct_pairs(load_test_rows(spark, data_dir))
    return fallbacks.pooled_mean(pairs, train_ratings(spark, data_dir))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean baseline's signed, absolute and squared error for each test row."""
    return evaluation.with_prediction_errors(
        score_test_rows(spark, data_dir).drop("source")
    )


def mean_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean baseline's error histogram, MSE and RMSE."""
    return evaluation.build_accuracy_report(score_test_rows(spark, data_dir)).drop(
        "n_test"
    )


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mean baseline's absolute errors in one-star buckets."""
    return evaluation.error_histogram(score_test_rows(spark, data_dir))


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean baseline's row count, MSE and RMSE."""
    return evaluation.rmse(score_test_rows(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the mean baseline's absolute errors."""
    return evaluation.error_quantiles(score_test_rows(spark, data_dir), ERROR_QUANTILES)


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item means adjusted for user bias and user means adjusted for item bias."""
    return biases.compute_adjusted_means(load_train_matrix(spark, data_dir))


def predict_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test row as the global mean plus the user and item biases."""
    return biases.predict_from_biases(
        load_test_rows(spark, data_dir), load_train_matrix(spark, data_dir)
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the mean baseline by month, predicting each pair's first review from all prior months."""
    return timeline.monthly_backtest(read_table(spark, data_dir, "reviews"))


def point_in_time_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged request using the means as of its timestamp."""
    requests = (
        read_table(spark, data_dir, "score_requests")
        .filter(has_ids() & F.col("requested_at").isNotNull())
        .select("request_id", *PAIR_KEY, "requested_at")
        .distinct()
    )
    updates = read_table(spark, data_dir, "rating_updates")
    return timeline.point_in_time_baseline(
        requests, train_ratings(spark, data_dir), updates
    )


def score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the mean baseline prediction to each test row."""
    return fallbacks.cold_start_fill(
        load_test_rows(spark, data_dir), train_ratings(spark, data_dir)
    )
