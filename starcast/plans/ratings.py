"""Queries that clean, encode, aggregate, filter and split ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.jobs import preparation
from starcast.operators import ids, means, subsets
from starcast.operators.ratings import PAIR_KEY
from starcast.plans.inputs import (
    load_test_rows,
    load_review_ratings,
    train_ratings,
    load_train_rows,
    resolve_work_dir,
)
from starcast.sources.scratch import materialize


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest training rating per user-item pair by file order, with the pair's row count."""
    return train_ratings(spark, data_dir)


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, sum and mean. The mean is the fallback for unknown items."""
    return means.user_means(train_ratings(spark, data_dir))


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's rating count, sum and mean. The mean is the fallback for unknown users."""
    return means.item_means(train_ratings(spark, data_dir))


def known_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users and items in the training set."""
    return means.get_known_entities(load_train_rows(spark, data_dir))


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's rated items and ratings into one row."""
    return means.user_histories(train_ratings(spark, data_dir))


def user_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's rated items and ratings into pages of 1,000 to support histories of any length."""
    return means.user_history_pages(train_ratings(spark, data_dir))


def item_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each item's raters into pages of 1,000."""
    return means.item_raters(train_ratings(spark, data_dir))


def id_dictionary_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map IDs to dense integer codes in first-seen order, numbering users and items separately."""
    return ids.id_dictionary(
        load_train_rows(spark, data_dir), load_test_rows(spark, data_dir)
    )


def id_dictionary_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map IDs to dense integer codes in first-seen order, using one sequence for users and items."""
    train = load_train_rows(spark, data_dir)
    test = load_test_rows(spark, data_dir)
    return ids.id_dictionary(train, test, shared=True).select("id", "code")


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test rows with the training ID dictionary. Cold-start users and items get null codes."""
    dictionary = materialize(ids.id_dictionary(load_train_rows(spark, data_dir)))
    return ids.encode_ids(load_test_rows(spark, data_dir), dictionary)


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the test rows through the shared ID dictionary, returning the codes and decoded IDs."""
    dictionary = materialize(id_dictionary_shared(spark, data_dir))
    encoded = ids.encode_ids(load_test_rows(spark, data_dir), dictionary).drop(
        *PAIR_KEY
    )
    return ids.decode_ids(encoded, dictionary)


def encode_ratings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the train and test rows as integer triples, with an ID dictionary verified to decode them."""
    train = load_train_rows(spark, data_dir)
    test = load_test_rows(spark, data_dir)
    return preparation.encode_ratings(train, test, resolve_work_dir(spark, work_dir))


def ratings_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the review ratings to the 30,000 most active users and 30,000 most rated items."""
    ratings = load_review_ratings(spark, data_dir).select(*PAIR_KEY, "stars")
    return subsets.filter_most_active(
        ratings, preparation.SUBSET_SIZE, preparation.SUBSET_SIZE
    )


def most_active_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the review ratings to the top 20% of users and top 20% of items by rating count."""
    ratings = load_review_ratings(spark, data_dir).select(
        *PAIR_KEY, "review_id", "stars"
    )
    return subsets.filter_most_active_fraction(ratings, one_in=5)


def dense_core_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 5-core: the largest subset of reviews where every user and item has at least five ratings."""
    return subsets.extract_k_core(
        load_review_ratings(spark, data_dir).select(*PAIR_KEY, "stars"), min_ratings=5
    )


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the review ratings deterministically, flagging about 10% as test rows."""
    return subsets.split_ratings(
        load_review_ratings(spark, data_dir).select(*PAIR_KEY, "stars")
    )


def split_newest_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the review ratings by time, flagging each user's most recent 10% as test rows."""
    newest_first = [F.desc_nulls_last("reviewed_at"), F.desc("review_id")]
    split = subsets.split_newest_per_user(
        load_review_ratings(spark, data_dir), newest_first, one_in=10
    )
    return split.select(*PAIR_KEY, "stars", "is_test")
