"""The item-neighborhood model: predict a rating from the user's ratings of similar items.

See Sarwar et al., "Item-Based Collaborative Filtering Recommendation Algorithms", WWW 2001.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.numbers import BILLION, round_to_nine_decimals
from starcast.operators.candidates import (
    CANDIDATE_COLUMNS,
    shortlist_candidates,
    get_all_candidates,
)
from starcast.operators.fallbacks import DEFAULT_STARS, apply_neighbor_fallback
from starcast.operators.joins import lookup_join, task_count
from starcast.operators.matrix import RatingMatrix, is_heavy_user
from starcast.operators.ordering import top_k_per_group
from starcast.operators.pair_tiles import compute_candidate_moments
from starcast.operators.ratings import PAIR_KEY
from starcast.operators.similarity import (
    encoded_similar_items,
    build_request_scope,
    compute_pair_weights,
    with_weights,
)
from starcast.sources.scratch import materialize

DEFAULT_NUM_NEIGHBORS = 25
GATHERED_HISTORY = 20_000


def neighbor_candidates(
    pairs: DataFrame, matrix: RatingMatrix, mode: str = "diluted"
) -> DataFrame:
    """For each distinct pair, return every item the user rated with its similarity ``weight`` to the target."""
    requests = matrix.requests(pairs)
    weighted = get_weighted_candidates(requests, matrix, None, weight=mode)
    return matrix.decode_answers(weighted, requests, "neighbor_id")


def get_weighted_candidates(
    requests: DataFrame, matrix: RatingMatrix, k: int | None, **modes: str
) -> DataFrame:
    """Return encoded ``CANDIDATE_COLUMNS`` rows with one weight column per keyword in ``modes``.

    Includes at least each request's top ``k`` candidates, or all of them if ``k`` is None.
    """
    if matrix.is_dominated:
        candidates = (
            get_all_candidates(requests, matrix)
            if k is None
            else shortlist_candidates(requests, matrix, k)
        )
        weighted = compute_pair_weights(
            candidates, matrix, build_request_scope(requests, matrix), **modes
        )
    else:
        weighted = with_weights(
            compute_candidate_moments(requests, matrix, modes.values()), **modes
        )
    return weighted.select(*CANDIDATE_COLUMNS, *modes)


def repartition_by_request(candidates: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Repartition candidates by request, provided the longest user history fits in one task.

    Otherwise ranking would also sort them before the shuffle, to trim groups that are rarely large.
    """
    return (
        candidates.repartition(*PAIR_KEY)
        if matrix.longest_history <= GATHERED_HISTORY
        else candidates
    )


def top_k_neighbors(
    candidates: DataFrame, k: int = DEFAULT_NUM_NEIGHBORS, *extra_keys: str
) -> DataFrame:
    """Return each request's top ``k`` candidates by signed weight, with their ``rank``.

    Zero weights qualify and outrank negative ones, the target may be its own neighbor, and ties go
    to the smaller id.
    """
    return top_k_per_group(
        candidates, [*PAIR_KEY, *extra_keys], [F.desc("weight"), "neighbor_id"], k
    )


def weighted_mean_stars(condition: Column | None = None) -> Column:
    """Return the aggregate ``sum(neighbor_stars * weight) / sum(|weight|)``; null if either sum is 0.

    Weights are scaled by 1e9 and rounded to whole numbers, so that opposing terms cancel exactly.
    """
    weight = F.rint(F.col("weight") * BILLION)
    if condition is not None:
        weight = F.when(condition, weight)
    weighted_sum = F.sum(F.col("neighbor_stars") * weight)
    return F.when(weighted_sum != 0, F.try_divide(weighted_sum, F.sum(F.abs(weight))))


def predict_from_neighbors(neighbors: DataFrame) -> DataFrame:
    """Return ``user_id, item_id, prediction``, dropping null predictions. Values are not clamped."""
    scored = neighbors.groupBy(PAIR_KEY).agg(weighted_mean_stars().alias("prediction"))
    return scored.filter(F.col("prediction").isNotNull())


def find_neighborhoods(
    pairs: DataFrame,
    matrix: RatingMatrix,
    k: int = DEFAULT_NUM_NEIGHBORS,
    mode: str = "diluted",
) -> DataFrame:
    """Return ``user_id, item_id, rank, neighbor_id, neighbor_stars, weight`` for each distinct pair."""
    requests = matrix.requests(pairs)
    neighbors = _find_encoded_neighborhoods(requests, matrix, k, mode)
    neighbors = neighbors.select(
        *PAIR_KEY, "rank", "neighbor_id", "neighbor_stars", "weight"
    )
    return matrix.decode_answers(
        neighbors, requests, "neighbor_id", are_ranked=k <= GATHERED_HISTORY
    )


def predict_item_cf(
    pairs: DataFrame,
    matrix: RatingMatrix,
    k: int = DEFAULT_NUM_NEIGHBORS,
    mode: str = "diluted",
    default: float = DEFAULT_STARS,
) -> DataFrame:
    """Return ``user_id, item_id, prediction, source`` for each distinct pair, falling back to means."""
    requests = matrix.requests(pairs)
    scored = predict_from_neighbors(
        _find_encoded_neighborhoods(requests, matrix, k, mode)
    )
    return apply_neighbor_fallback(requests, scored, default).select(
        "asked.*", "prediction", "source"
    )


def recommend_item_cf(
    matrix: RatingMatrix,
    n: int = 10,
    k: int = DEFAULT_NUM_NEIGHBORS,
    min_corated: int = 3,
) -> DataFrame:
    """Return each user's top ``n`` unrated items as ``user_id, rank, item_id, score, n_support``.

    Candidates are the ``similar_items`` of the items the user rated, and ``n_support`` counts the
    rated items that have the candidate as a neighbor.
    """
    entry = F.struct(F.col("neighbor_id").alias("item_id"), "weight")
    neighbor_lists = encoded_similar_items(matrix, k, min_corated, "diluted").groupBy(
        "item_id"
    )
    neighbor_lists = materialize(
        neighbor_lists.agg(F.collect_list(entry).alias("listed"))
    )

    def join_neighbor_lists(user_filter: Column) -> DataFrame:
        return lookup_join(
            matrix.ratings.filter(user_filter).select(*PAIR_KEY, "stars"),
            neighbor_lists,
            "item_id",
        )

    # A regular user's candidate rows are bounded, so one shuffle of the packed lists serves both the
    # aggregation and the ranking. Heavy users' rows are shuffled by candidate instead, to avoid skew.
    n_tasks = task_count(neighbor_lists.sparkSession, matrix.n_ratings * k)
    top_items = _rank_unrated_items(
        join_neighbor_lists(~is_heavy_user()).repartition(n_tasks, "user_id"), n
    )
    if matrix.busy_cost:
        top_items = top_items.union(
            _rank_unrated_items(join_neighbor_lists(is_heavy_user()), n)
        )
    return matrix.decode(top_items, *PAIR_KEY)


def _find_encoded_neighborhoods(
    requests: DataFrame, matrix: RatingMatrix, k: int, mode: str
) -> DataFrame:
    return top_k_neighbors(
        repartition_by_request(
            get_weighted_candidates(requests, matrix, k, weight=mode), matrix
        ),
        k,
    )


def _rank_unrated_items(ratings: DataFrame, n: int) -> DataFrame:
    # Each rating also emits a null-weight row for its own item, marking that item as already rated.
    rated_marker = F.array(
        F.struct("item_id", F.lit(None).cast("double").alias("weight"))
    )
    contributions = ratings.select(
        "user_id",
        F.col("stars").alias("neighbor_stars"),
        F.inline(F.coalesce(F.concat("listed", rated_marker), rated_marker)),
    )
    candidates = (
        contributions.groupBy(PAIR_KEY)
        .agg(
            round_to_nine_decimals(F.zeroifnull(weighted_mean_stars())).alias("score"),
            F.count("weight").alias("n_support"),
            F.count("*").alias("n_votes"),
        )
        .filter("n_support = n_votes")
    )
    order = [F.desc("score"), F.desc("n_support"), "item_id"]
    top_items = top_k_per_group(candidates, ["user_id"], order, n)
    return top_items.select("user_id", "rank", "item_id", "score", "n_support")
