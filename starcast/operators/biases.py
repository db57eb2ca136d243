"""User and item biases: jointly estimated offsets from the global mean rating.

See Koren, "Factorization Meets the Neighborhood", KDD 2008, section 2.1.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.fallbacks import DEFAULT_STARS, with_entity_columns
from starcast.operators.joins import lookup_join
from starcast.operators.matrix import RatingMatrix, is_heavy_user
from starcast.operators.ratings import ROLES
from starcast.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_and_measure,
)


def compute_adjusted_means(
    matrix: RatingMatrix, damping: float = 5.0, tolerance: float = 2e-4
) -> DataFrame:
    """Return ``role, id, n, adjusted_mean``: the global mean plus each id's ridge-regression bias.

    The biases minimize the squared error of ``mean + user bias + item bias`` plus an L2 penalty
    weighted by ``damping``. User biases follow from item biases in closed form, and the item
    biases are found by preconditioned conjugate gradients, one pass over the ratings per step.

    The system is diagonally dominant by ``damping``, so the error of any bias is at most the largest
    residual divided by ``damping``. Iteration stops once this bound is within ``tolerance``.
    """
    mean = matrix.mean_stars
    ratings = matrix.ratings.withColumn("offset", F.col("stars") - mean)
    items = _solve_item_biases(ratings, damping, tolerance, matrix.busy_cost > 0)
    users = _compute_user_biases(
        lookup_join(ratings, items, "item_id"), F.col("offset") - F.col("bias"), damping
    )
    biases = matrix.entities.join(users.union(items).toDF("code", "bias"), "code")
    return biases.select(
        "role", "id", "n", (F.col("bias") + mean).alias("adjusted_mean")
    )


def predict_from_biases(
    pairs: DataFrame, matrix: RatingMatrix, default: float = DEFAULT_STARS
) -> DataFrame:
    """Add ``prediction``: the global mean plus both biases. Unknown users and items have zero bias."""
    mean = F.lit(matrix.mean_stars if matrix.n_ratings else float(default))
    joined = with_entity_columns(
        pairs, materialize(compute_adjusted_means(matrix)), "adjusted_mean"
    )
    user_mean, item_mean = (F.coalesce(f"{role}_adjusted_mean", mean) for role in ROLES)
    return joined.select(
        *pairs.columns, (user_mean + item_mean - mean).alias("prediction")
    )


def _compute_user_biases(
    ratings: DataFrame, value: Column, damping: float
) -> DataFrame:
    return ratings.groupBy("user_id").agg(
        (F.sum(value) / (F.count("*") + damping)).alias("bias")
    )


def _sum_item_residuals(
    ratings: DataFrame, value: Column, damping: float, has_heavy_users: bool
) -> DataFrame:
    """Return ``item_id, n, left``, where ``left`` is the sum of ``value`` after subtracting user biases.

    Biases of regular (non-heavy) users are computed with a window, which saves a shuffle and a join.
    """
    bias = F.sum(value).over(Window.partitionBy("user_id")) / (
        F.col("user_n") + damping
    )
    with_bias = ratings.filter(~is_heavy_user()).withColumn("bias", bias)
    if has_heavy_users:
        heavy = ratings.filter(is_heavy_user())
        with_bias = with_bias.unionByName(
            lookup_join(heavy, _compute_user_biases(heavy, value, damping), "user_id")
        )
    residual_sum = F.sum(value - F.col("bias"))
    return with_bias.groupBy("item_id").agg(
        F.count("*").alias("n"), residual_sum.alias("left")
    )


def _solve_item_biases(
    ratings: DataFrame, damping: float, tolerance: float, has_heavy_users: bool
) -> DataFrame:
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    preconditioned = residual / (F.col("n") + damping)
    metric_aggs = {
        "size": F.sum(residual * preconditioned),
        "worst": F.max(F.abs(residual)),
    }

    initial_residuals = _sum_item_residuals(
        ratings, F.col("offset"), damping, has_heavy_users
    )
    checkpoint, metrics = materialize_and_measure(
        initial_residuals.withColumnRenamed("left", "residual"), **metric_aggs
    )
    items = checkpoint.withColumns({"bias": F.lit(0.0), "direction": preconditioned})
    while (metrics["worst"] or 0.0) > tolerance * damping:
        with_direction = lookup_join(
            ratings, items.select("item_id", "direction"), "item_id"
        )
        item_sums = _sum_item_residuals(
            with_direction, direction, damping, has_heavy_users
        ).select("item_id", "left")
        next_checkpoint, step_metrics = materialize_and_measure(
            items.join(item_sums, "item_id").select(
                *items.columns, (F.col("left") + damping * direction).alias("image")
            ),
            curvature=F.sum(direction * matvec),
        )
        drop_materialized(checkpoint)
        checkpoint = next_checkpoint

        step_size = metrics["size"] / step_metrics["curvature"]
        items = checkpoint.withColumns(
            {
                "bias": F.col("bias") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        ).drop("image")
        next_metrics = items.agg(
            *(agg.alias(name) for name, agg in metric_aggs.items())
        ).first()
        items = items.withColumn(
            "direction",
            preconditioned + next_metrics["size"] / metrics["size"] * direction,
        )
        metrics = next_metrics
    return items.select("item_id", "bias")
