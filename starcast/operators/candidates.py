"""Candidate generation: select which of a user's rated items to compare with a requested item.

By definition, every rated item is a candidate. That is too expensive for users with long histories
and many requests, so :func:`shortlist_candidates` prunes the candidates without changing any result.

Requests come from ``RatingMatrix.requests``, and all ids are encoded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.co_ratings import as_neighbor
from starcast.operators.joins import fan_out_join, lookup_join, filter_by_keys
from starcast.operators.matrix import RatingMatrix, is_heavy_user
from starcast.operators.ordering import with_group_row_number
from starcast.operators.ratings import PAIR_KEY
from starcast.sources.scratch import materialize

CANDIDATE_COLUMNS = [*PAIR_KEY, "neighbor_id", "neighbor_stars"]

_RUN_LENGTH = 32


def get_all_candidates(requests: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Join each distinct request to all of its user's ratings, returning ``CANDIDATE_COLUMNS`` rows."""
    return fan_out_join(
        requests.select(PAIR_KEY), _get_user_histories(requests, matrix), "user_id"
    ).select(CANDIDATE_COLUMNS)


def shortlist_candidates(
    requests: DataFrame, matrix: RatingMatrix, k: int
) -> DataFrame:
    """Return ``CANDIDATE_COLUMNS`` rows that include each distinct request's top ``k`` in every weight mode."""
    if not matrix.is_lopsided:
        return get_all_candidates(requests, matrix)
    prunable_requests = materialize(_filter_cheaper_by_target(requests, matrix))
    co_rated = materialize(
        _find_co_rated_candidates(prunable_requests, matrix).select(CANDIDATE_COLUMNS)
    )
    pruned = co_rated.union(
        _backfill_candidates(prunable_requests, co_rated, matrix, k)
    ).distinct()
    unpruned = get_all_candidates(
        requests.join(prunable_requests, PAIR_KEY, "left_anti"), matrix
    )
    return materialize(unpruned.union(pruned))


def _get_user_histories(
    requests: DataFrame, matrix: RatingMatrix, *extra_columns: Column
) -> DataFrame:
    return as_neighbor(
        filter_by_keys(matrix.ratings, requests, "user_id").select(
            *PAIR_KEY, "stars", *extra_columns
        )
    )


def _filter_cheaper_by_target(requests: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Keep heavy users' requests where the target's other raters have fewer ratings in total than the user."""
    heavy_requests = requests.filter(is_heavy_user())
    raters = filter_by_keys(matrix.ratings, heavy_requests, "item_id")
    total_fan_out = raters.groupBy("item_id").agg(F.sum("user_n").alias("reach"))
    user_fan_out = raters.filter(is_heavy_user()).select(
        *PAIR_KEY, F.col("user_n").alias("own_reach")
    )
    with_fan_out = lookup_join(heavy_requests, total_fan_out, "item_id").join(
        user_fan_out, PAIR_KEY, "left"
    )
    other_fan_out = F.zeroifnull("reach") - F.zeroifnull("own_reach")
    return with_fan_out.filter(other_fan_out < F.col("user_n")).select(PAIR_KEY)


def _find_co_rated_candidates(requests: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Return the user's rated items that another user has co-rated with the target item."""
    rated_items = matrix.ratings.select(F.col("user_id").alias("rater_id"), "item_id")
    raters = fan_out_join(
        requests, filter_by_keys(rated_items, requests, "item_id"), "item_id"
    )
    raters = materialize(raters.filter("rater_id != user_id"))
    co_rated = fan_out_join(
        raters, as_neighbor(filter_by_keys(rated_items, raters, "rater_id")), "rater_id"
    )
    co_rated = co_rated.drop("rater_id").distinct()
    return lookup_join(
        co_rated,
        _get_user_histories(requests, matrix),
        ["user_id", "neighbor_id"],
        "inner",
    )


def _backfill_candidates(
    requests: DataFrame, co_rated: DataFrame, matrix: RatingMatrix, k: int
) -> DataFrame:
    """Return enough of the user's remaining items to fill a neighborhood of size ``k``.

    Such an item shares no rater with the target except possibly the user. Its weight is then -1, 0 or 1
    and depends only on its category: the sign of its rating, or 0 if it has no other rater. Ties go to
    the smaller id, so only each category's first ``k`` items outside ``co_rated`` can be selected.
    """
    category = F.when(F.col("item_n") > 1, F.signum("stars")).otherwise(0).cast("int")
    history = _get_user_histories(requests, matrix, category.alias("kind"))
    runs = with_group_row_number(
        history, ["user_id", "kind"], ["neighbor_id"]
    ).withColumn("run", F.ceil(F.col("rank") / _RUN_LENGTH))
    last_run = F.ceil((F.zeroifnull("count") + k) / _RUN_LENGTH)
    required_runs = requests.join(
        co_rated.groupBy(PAIR_KEY).count(), PAIR_KEY, "left"
    ).select(
        *PAIR_KEY, F.explode(F.sequence(F.lit(1).cast("bigint"), last_run)).alias("run")
    )
    return fan_out_join(required_runs, runs, ["user_id", "run"]).select(
        CANDIDATE_COLUMNS
    )
