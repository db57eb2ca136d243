"""Filter sparse ratings to a denser subset, and split ratings into train and test sets."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.peeling import peel
from starcast.operators.fallbacks import with_entity_columns
from starcast.operators.joins import lookup_join, task_count
from starcast.operators.ordering import with_group_row_number
from starcast.operators.ratings import ROLES, unpivot_roles, select_role
from starcast.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_and_measure,
)

RATINGS_PER_PEEL = 1_000_000

_NEAR_THRESHOLD_MARGIN = 4
_HASH_DIGITS = 8


def filter_most_active(ratings: DataFrame, n_users: int, n_items: int) -> DataFrame:
    """Keep ratings between the ``n_users`` and ``n_items`` most active ids, breaking ties by smaller id."""
    return _filter_by_activity_rank(
        ratings, F.when(F.col("role") == "user", n_users).otherwise(n_items)
    )


def filter_most_active_fraction(ratings: DataFrame, one_in: int) -> DataFrame:
    """Keep ratings between the most active ``1 / one_in`` of users and of items, rounded up."""
    return _filter_by_activity_rank(ratings, F.ceil(F.col("n_ids") / one_in))


def _filter_by_activity_rank(ratings: DataFrame, max_rank: Column) -> DataFrame:
    """Keep ratings whose user and item both rank within ``max_rank`` by rating count.

    A histogram of counts determines the cutoff, so only the ids tied at the cutoff are sorted.
    """
    ratings = materialize(ratings)
    activity = materialize(unpivot_roles(ratings).groupBy("role", "id").count())
    role_window = Window.partitionBy("role")
    higher_counts_window = role_window.orderBy(F.desc("count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoffs = materialize(
        activity.groupBy("role", "count")
        .agg(F.count("*").alias("tied"))
        .withColumn("n_ids", F.sum("tied").over(role_window))
        .withColumn(
            "room", max_rank - F.zeroifnull(F.sum("tied").over(higher_counts_window))
        )
        .filter("room > 0")
        .groupBy("role")
        .agg(F.min("count").alias("cut"), F.min("room").alias("room"))
    )
    with_cutoffs = activity.join(F.broadcast(cutoffs), "role")
    selected_ties = (
        with_group_row_number(with_cutoffs.filter("count = cut"), ["role"], ["id"])
        .filter("rank <= room")
        .drop("rank")
    )
    selected_ids = materialize(
        with_cutoffs.filter("count > cut").union(selected_ties).select("role", "id")
    )
    filtered = ratings
    for role in ROLES:
        filtered = lookup_join(
            filtered, select_role(selected_ids, role), f"{role}_id", "left_semi"
        )
    return filtered.select(ratings.columns)


def extract_k_core(ratings: DataFrame, min_ratings: int) -> DataFrame:
    """Return the largest subset in which every user and every item has at least ``min_ratings`` ratings.

    Each pass counts the remaining ratings and repartitions those of users and items near the threshold.
    Each task then prunes ratings for as long as its own partition shows an id to be below the threshold.
    Cascading removals therefore need another pass only when they cross partitions.
    """
    remaining = materialize(ratings.select("*"))
    while True:
        counts = (
            unpivot_roles(remaining).groupBy("role", "id").agg(F.count("*").alias("n"))
        )
        near_threshold, metrics = materialize_and_measure(
            counts.filter(F.col("n") < _NEAR_THRESHOLD_MARGIN * min_ratings),
            least=F.min("n"),
            ratings=F.sum("n"),
        )
        if (metrics["least"] or min_ratings) >= min_ratings:
            return remaining

        with_counts = with_entity_columns(remaining, near_threshold, "n").select(
            *ratings.columns, "user_n", "item_n"
        )
        # Partition each rating by its lower-degree endpoint, which has few ratings, to avoid hot keys.
        partition_key = F.expr(
            "if(item_n IS NULL OR user_n <= item_n, hash(user_id), hash(item_id))"
        )
        n_partitions = task_count(
            ratings.sparkSession, metrics["ratings"], RATINGS_PER_PEEL
        )
        is_high_degree = F.expr("user_n IS NULL AND item_n IS NULL")
        candidates = with_counts.filter(~is_high_degree).repartition(
            n_partitions, partition_key
        )
        pruned = candidates.mapInArrow(
            partial(peel, min_ratings=min_ratings), with_counts.schema
        )
        retained = (
            with_counts.filter(is_high_degree).union(pruned).select(ratings.columns)
        )
        previous = remaining
        remaining = materialize(retained)
        drop_materialized(previous)
        drop_materialized(near_threshold)


def split_ratings(
    ratings: DataFrame, test_fraction: float = 0.1, salt: str = ""
) -> DataFrame:
    """Add ``is_test`` from a hash of the pair, so the split is deterministic and independent of row order.

    A different ``salt`` gives an independent split, which is required to split a training set again.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"test_fraction must lie between 0 and 1, not {test_fraction}")
    digest = F.md5(F.concat(F.lit(salt), "user_id", F.lit("|"), "item_id"))
    hash_value = F.conv(F.substring(digest, 1, _HASH_DIGITS), 16, 10).cast("bigint")
    return ratings.withColumn("is_test", hash_value < test_fraction * 16**_HASH_DIGITS)


def split_newest_per_user(
    ratings: DataFrame, newest_first: list[Column], one_in: int
) -> DataFrame:
    """Add ``is_test``, flagging the newest ``1 / one_in`` of each user's ratings, rounded down."""
    ranked = with_group_row_number(ratings, ["user_id"], newest_first)
    user_counts = ranked.groupBy("user_id").count()
    is_test = F.col("rank") * one_in <= F.col("count")
    return lookup_join(ranked, user_counts, "user_id").select(
        *ratings.columns, is_test.alias("is_test")
    )
