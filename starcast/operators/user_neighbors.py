"""User-based collaborative filtering: predict from similar users' mean-centered ratings of the item.

See Resnick et al., "GroupLens: An Open Architecture for Collaborative Filtering of Netnews", CSCW 1994.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.evaluation import join_ground_truth, aggregate_to_rows
from starcast.operators.fallbacks import DEFAULT_STARS, coalesce_predictions
from starcast.operators.like_minded import find_similar_raters
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import DEFAULT_NUM_NEIGHBORS
from starcast.operators.ordering import top_k_per_group
from starcast.operators.ratings import PAIR_KEY


def predict_user_cf(
    pairs: DataFrame,
    matrix: RatingMatrix,
    k: int = DEFAULT_NUM_NEIGHBORS,
    default: float = DEFAULT_STARS,
    damping: float = 0.0,
) -> DataFrame:
    """Return ``user_id, item_id, prediction, source`` for each distinct pair, without clamping.

    The prediction is the user mean plus the weighted average ``deviation`` of the pair's
    :func:`user_neighborhoods`. With no neighbors, it falls back to the user mean, then the item
    mean, then ``default``.

    Two users with only two co-rated items correlate perfectly or not at all, so small neighborhoods are
    noisy. ``damping`` shrinks the prediction toward the user mean, acting as the weight of an extra
    neighbor with zero deviation.
    """
    offset = _weighted_deviation(k, damping).alias("shift")
    requests = matrix.requests(pairs)
    pair_offsets = (
        _find_encoded_neighborhoods(requests, matrix, k).groupBy(PAIR_KEY).agg(offset)
    )
    means = {name: F.col(name) for name in ("user_mean", "item_mean")}
    prediction = coalesce_predictions(
        default, neighbors=F.col("user_mean") + F.col("shift"), **means
    )
    return requests.join(pair_offsets, PAIR_KEY, "left").select("asked.*", *prediction)


def user_neighborhoods(
    pairs: DataFrame, matrix: RatingMatrix, k: int = DEFAULT_NUM_NEIGHBORS
) -> DataFrame:
    """Return ``user_id, item_id, rank, rater_id, weight, deviation`` for each distinct pair's neighbors.

    Neighbors are up to ``k`` other raters of the item with the highest positive correlation with the
    user over co-rated items; ties go to the smaller id. ``deviation`` is the rater's rating of
    the item minus that rater's overall mean.
    """
    requests = matrix.requests(pairs)
    neighbors = _find_encoded_neighborhoods(requests, matrix, k)
    neighbors = neighbors.select(*PAIR_KEY, "rank", "rater_id", "weight", "deviation")
    return matrix.decode_answers(neighbors, requests, "rater_id")


def sweep_user_cf_params(
    test: DataFrame,
    matrix: RatingMatrix,
    k_values: Sequence[int],
    damping_values: Sequence[float],
    default: float = DEFAULT_STARS,
) -> DataFrame:
    """Return ``k, damping, n, n_fallback, rmse, mae`` on the test rows for each parameter combination.

    Neither parameter affects neighbor ranking, so one search at the largest ``k`` covers the whole grid.
    """
    param_grid = list(product(k_values, damping_values))
    requests = matrix.requests(test)
    offsets = F.array(*(_weighted_deviation(*params) for params in param_grid)).alias(
        "shifts"
    )
    pair_offsets = (
        _find_encoded_neighborhoods(requests, matrix, max(k_values))
        .groupBy(PAIR_KEY)
        .agg(offsets)
    )
    scored = requests.join(pair_offsets, PAIR_KEY, "left").select(
        "asked.*", "shifts", "user_mean", "item_mean"
    )

    def build_metrics_struct(index: int, k: int, damping: float) -> Column:
        score = F.col("user_mean") + F.col("shifts")[index]
        error = F.col("stars") - F.coalesce(
            score, "user_mean", "item_mean", F.lit(default)
        )
        return F.struct(
            F.lit(k).alias("k"),
            F.lit(float(damping)).alias("damping"),
            F.count("*").alias("n"),
            F.count_if(score.isNull()).alias("n_fallback"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        )

    metrics_structs = [
        build_metrics_struct(index, *params) for index, params in enumerate(param_grid)
    ]
    return aggregate_to_rows(join_ground_truth(test, scored), metrics_structs)


def _weighted_deviation(k: int, damping: float) -> Column:
    """Build an aggregate for the damped weighted mean deviation of a request's top ``k`` neighbors."""
    if k < 1 or not damping >= 0:
        raise ValueError(
            f"k must be positive and damping at least 0, not {k} and {damping}"
        )
    weight = F.when(F.col("rank") <= k, F.col("weight"))
    return F.sum(weight * F.col("deviation")) / (F.sum(weight) + damping)


def _find_encoded_neighborhoods(
    requests: DataFrame, matrix: RatingMatrix, k: int
) -> DataFrame:
    return top_k_per_group(
        find_similar_raters(requests, matrix, k),
        PAIR_KEY,
        [F.desc("weight"), "rater_id"],
        k,
    )
