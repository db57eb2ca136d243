"""Data profiling queries to run before model training."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import profiling
from starcast.operators.components import find_connected_components
from starcast.operators.fallbacks import classify_cold_start
from starcast.operators.overlap import find_overlapping_items
from starcast.operators.ratings import PAIR_KEY, distinct_pairs, filter_valid_ratings
from starcast.plans.inputs import load_test_rows, load_train_matrix, load_train_rows
from starcast.sources.tables import read_table


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile size, invalid rows, duplicates, sparsity and skew for the reviews, train and test tables."""
    order_cols = {"reviews": "review_id", "train_ratings": "seq", "test_ratings": "seq"}
    profiles = (
        profiling.profile_matrix(
            read_table(spark, data_dir, table_name), order_col
        ).select(F.lit(table_name).alias("dataset"), "*")
        for table_name, order_col in order_cols.items()
    )
    return reduce(DataFrame.union, profiles)


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket users and items by rating count, and count the co-rating pairs each bucket generates."""
    return profiling.activity_distribution(
        distinct_pairs(load_train_rows(spark, data_dir))
    )


def holdout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test rows that are invalid, leaked from the training set, warm-start or cold-start."""
    test, train = (
        read_table(spark, data_dir, name) for name in ("test_ratings", "train_ratings")
    )
    return profiling.audit_holdout(test, train)


def cold_start_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each test pair's user and item appear in the training set."""
    pairs = (
        load_test_rows(spark, data_dir)
        .groupBy(PAIR_KEY)
        .agg(F.count("*").alias("n_rows"))
    )
    is_cold_start = ~(F.col("user_known") & F.col("item_known"))
    return classify_cold_start(pairs, load_train_rows(spark, data_dir)).select(
        *PAIR_KEY, "user_known", "item_known", is_cold_start.alias("unscored"), "n_rows"
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the rating graph. Models have no signal across components."""
    return find_connected_components(load_train_matrix(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per item directly from the raw reviews."""
    return profiling.approx_distinct_raters(
        filter_valid_ratings(read_table(spark, data_dir, "reviews"))
    )


def approx_most_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and items that each account for at least 0.1% of the training rows."""
    return profiling.approx_most_active(load_train_rows(spark, data_dir), share=0.001)


def approx_overlapping_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with at least two co-raters and a Jaccard similarity of at least 0.2."""
    return find_overlapping_items(
        load_train_matrix(spark, data_dir), min_overlap=0.2, min_corated=2
    )
