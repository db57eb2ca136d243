"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import get_latest_ratings, filter_valid_ratings
from starcast.sources.scratch import new_scratch_path
from starcast.sources.tables import read_table


def load_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid training rows, including duplicates."""
    return filter_valid_ratings(read_table(spark, data_dir, "train_ratings"))


def train_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training ratings, deduplicated to the last row per pair in file order."""
    return get_latest_ratings(read_table(spark, data_dir, "train_ratings"))


def load_train_matrix(
    spark: SparkSession, data_dir: str, compact: bool = False
) -> RatingMatrix:
    """Load the training ratings as a rating matrix; see ``RatingMatrix.of_log``."""
    return RatingMatrix.of_log(read_table(spark, data_dir, "train_ratings"), compact)


def load_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid test rows, including duplicates."""
    return filter_valid_ratings(read_table(spark, data_dir, "test_ratings"))


def load_review_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review ratings, deduplicated to the highest ``review_id`` per pair."""
    return get_latest_ratings(read_table(spark, data_dir, "reviews"), "review_id")


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return ``work_dir``, or a new scratch directory if it is None."""
    return work_dir or new_scratch_path(spark, "work")
