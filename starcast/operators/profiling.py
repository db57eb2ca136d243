"""Profile rating data before modeling: size, data quality, skew and train/test leakage."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.validity import is_valid_rating
from starcast.operators.evaluation import aggregate_to_rows
from starcast.operators.fallbacks import classify_cold_start
from starcast.operators.ratings import (
    PAIR_KEY,
    ROLES,
    unpivot_roles,
    distinct_pairs,
    filter_valid_ratings,
)
from starcast.sources.scratch import materialize

_DISTINCT_SKETCH_BITS = 14
_COUNTERS_PER_FREQUENT_ID = 16


def profile_matrix(log: DataFrame, order_col: str) -> DataFrame:
    """Return a one-row summary of a raw log in one scan, using each pair's latest rating by ``order_col``.

    Columns: ``n_rows, n_skipped, n_ratings, n_users, n_items, density, mean_stars, top_item_share``.
    """
    pairs = _group_by_valid_pair(log).agg(
        F.count("*").alias("n_rows"), F.max_by("stars", order_col).alias("stars")
    )
    entities = (
        unpivot_roles(pairs, "n_rows", "stars")
        .groupBy("role", "id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n"),
            F.sum("stars").alias("total"),
        )
    )
    is_item = F.col("role") == "item"
    is_valid = F.col("id").isNotNull()

    def item_value_if(column: str, condition: Column) -> Column:
        return F.when(is_item & condition, F.col(column))

    n_ratings = F.zeroifnull(F.sum(item_value_if("n", is_valid)))
    n_users = F.count_if(~is_item & is_valid)
    n_items = F.count_if(is_item & is_valid)
    return entities.agg(
        F.zeroifnull(F.sum(item_value_if("n_rows", F.lit(True)))).alias("n_rows"),
        F.zeroifnull(F.sum(item_value_if("n_rows", ~is_valid))).alias("n_skipped"),
        n_ratings.alias("n_ratings"),
        n_users.alias("n_users"),
        n_items.alias("n_items"),
        F.try_divide(n_ratings, n_users.cast("double") * n_items).alias("density"),
        F.try_divide(F.sum(item_value_if("total", is_valid)), n_ratings).alias(
            "mean_stars"
        ),
        F.try_divide(F.max(item_value_if("n", is_valid)), n_ratings).alias(
            "top_item_share"
        ),
    )


def activity_distribution(ratings: DataFrame) -> DataFrame:
    """Return ``role, degree_from, n_ids, n_ratings, n_pairs`` per power-of-two bucket of rating count."""
    degree = F.col("count")
    bucket = F.pow(2, F.length(F.bin(degree)) - 1).cast("bigint")
    return (
        unpivot_roles(ratings)
        .groupBy("role", "id")
        .count()
        .groupBy("role", bucket.alias("degree_from"))
        .agg(
            F.count("*").alias("n_ids"),
            F.sum(degree).alias("n_ratings"),
            F.sum(F.shiftright(degree * (degree - 1), 1)).alias("n_pairs"),
        )
    )


def audit_holdout(test_log: DataFrame, train_log: DataFrame) -> DataFrame:
    """Summarize raw test rows by their overlap with the training set.

    Columns: ``kind, n_rows, share, n_pairs, mean_stars``.
    """
    train_pairs = materialize(distinct_pairs(filter_valid_ratings(train_log)))
    test_pairs = _group_by_valid_pair(test_log).agg(
        F.count("*").alias("n"), F.sum("stars").alias("total")
    )
    test_pairs = test_pairs.join(
        train_pairs.withColumn("leaked", F.lit(True)), PAIR_KEY, "left"
    )
    kind = (
        F.when(F.col("user_id").isNull(), "unusable")
        .when(F.col("leaked"), "leaked")
        .when(F.col("user_known") & F.col("item_known"), "warm")
        .when(F.col("user_known"), "new_item")
        .when(F.col("item_known"), "new_user")
        .otherwise("both_new")
    )
    is_valid = F.col("user_id").isNotNull()
    kind_stats = (
        classify_cold_start(test_pairs, train_pairs)
        .groupBy(kind.alias("kind"))
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(is_valid, 1)).alias("n_pairs"),
            (F.sum(F.when(is_valid, F.col("total"))) / F.sum("n")).alias("mean_stars"),
        )
    )
    share = F.col("n_rows") / F.col("all_rows")
    return (
        kind_stats.agg(
            F.collect_list(F.struct(*kind_stats.columns)).alias("kinds"),
            F.sum("n_rows").alias("all_rows"),
        )
        .select(F.inline("kinds"), "all_rows")
        .select("kind", "n_rows", share.alias("share"), "n_pairs", "mean_stars")
    )


def approx_distinct_raters(df: DataFrame) -> DataFrame:
    """Return ``item_id, n_rows, approx_raters`` using a single shuffle of HyperLogLog sketches.

    A sketch grows with the item's rater count up to a few kilobytes, where its standard error is 0.8%.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _DISTINCT_SKETCH_BITS)
    estimate = F.least(F.hll_sketch_estimate(sketch), F.count("*"))
    return df.groupBy("item_id").agg(
        F.count("*").alias("n_rows"), estimate.alias("approx_raters")
    )


def approx_most_active(df: DataFrame, share: float) -> DataFrame:
    """Return ``role, id, approx_rows`` for ids with at least ``share`` of the rows, in one scan.

    Only fixed-size frequent-item sketches are shuffled. Their error is within a quarter of
    ``share``, so no id above ``share`` is missed and none below half of it is reported.
    """
    max_candidates = math.ceil(2 / share)
    n_counters = math.ceil(_COUNTERS_PER_FREQUENT_ID / share)
    sketches = [
        F.struct(
            F.lit(role).alias("role"),
            F.count("*").alias("all_rows"),
            F.expr(f"approx_top_k({role}_id, {max_candidates}, {n_counters})").alias(
                "top"
            ),
        )
        for role in ROLES
    ]
    return (
        aggregate_to_rows(df, sketches)
        .select("role", "all_rows", F.inline("top").alias("id", "approx_rows"))
        .filter(F.col("approx_rows") >= 0.75 * share * F.col("all_rows"))
        .drop("all_rows")
    )


def _group_by_valid_pair(log: DataFrame):
    """Group a raw log by user-item pair, with all invalid rows under a single null key."""
    return log.groupBy(
        *(F.when(is_valid_rating(), F.col(name)).alias(name) for name in PAIR_KEY)
    )
