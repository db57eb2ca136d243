"""User-based collaborative filtering (CF) queries over the train and test tables."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import user_neighbors
from starcast.plans.inputs import load_test_rows, load_train_matrix

SWEEP_SIZES = (5, 10, 25, 50)
SWEEP_DAMPINGS = (0.0, 1.0, 4.0)


def predict_user_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test pair from the 25 most similar users who rated the item, falling back to means."""
    return user_neighbors.predict_user_cf(
        load_test_rows(spark, data_dir), load_train_matrix(spark, data_dir)
    )


def user_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test pair's user neighbors with their similarity weights and mean-centered ratings."""
    return user_neighbors.user_neighborhoods(
        load_test_rows(spark, data_dir), load_train_matrix(spark, data_dir)
    )


def user_neighborhood_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate test accuracy for four neighborhood sizes and three damping values from one neighbor search."""
    test = load_test_rows(spark, data_dir)
    matrix = load_train_matrix(spark, data_dir)
    return user_neighbors.sweep_user_cf_params(
        test, matrix, SWEEP_SIZES, SWEEP_DAMPINGS
    )
