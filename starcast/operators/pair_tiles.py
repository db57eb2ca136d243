"""Compute the moments for item similarity weights without shuffling one row per co-rating.

Ratings are partitioned into *blocks* of users. Each block generates its co-ratings, packs them into a
few bytes each, and shuffles them to *tiles* of item pairs for aggregation. A block of requesting users
then receives only the aggregates its requests need. To bound block and tile sizes, a heavy user is
split into a grid of cells, and a popular item into stripes. All ids are encoded matrix ids.
"""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starcast.functions.pair_sums import PAYLOAD_SCHEMA, PairSums
from starcast.operators.joins import (
    MAX_STRIPES,
    MAX_TASKS,
    lookup_join,
    filter_by_keys,
    build_partition_filters,
    stripes,
    task_count,
)
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import PAIR_KEY
from starcast.sources.scratch import materialize, materialize_and_measure

CO_RATINGS_PER_TILE = 1_000_000
CANDIDATES_PER_BLOCK = 500_000
POPULAR_ITEM_RATERS = 256

_COUNTS_SCHEMA = "item_n bigint, neighbor_n bigint, n_corated bigint"


def compute_all_moments(
    matrix: RatingMatrix, mode: str, n_parts: int = 1
) -> list[DataFrame]:
    """Compute the moments ``mode`` needs for all co-rated item pairs, split into parts by ``item_id``.

    ``item_id`` is the smaller id of each pair, and pairs with the same ``item_id`` are co-located.
    """
    n_co_ratings = max(matrix.most_item_pairs / n_parts, matrix.n_ratings)
    sums = _build_pair_sums(
        _get_group_count(matrix.ratings, n_co_ratings, CO_RATINGS_PER_TILE),
        [mode],
        all_pairs=True,
    )
    schema = _columns("item_id bigint, neighbor_id bigint", sums)
    parts = []
    for partition_filter in build_partition_filters("item_id", n_parts):
        payloads = _pack_co_ratings(
            matrix.ratings.withColumn("leads", partition_filter), n_co_ratings, sums
        )
        tiles = _repartition_and_group(payloads, "tile", sums.n_tiles)
        parts.append(tiles.applyInArrow(lambda tile: sums.moments(tile), schema))
    return parts


def compute_candidate_moments(
    requests: DataFrame, matrix: RatingMatrix, modes: Collection[str]
) -> DataFrame:
    """Pair each ``RatingMatrix.requests`` row with its user's ratings and add the moments ``modes`` need."""
    requests = requests.filter(F.isnotnull("user_n"))
    striped, n_candidates = _stripe_requests(requests, matrix)
    ratings, n_co_ratings = _get_target_rater_histories(requests, matrix)
    n_blocks = _get_group_count(striped, n_candidates, CANDIDATES_PER_BLOCK)
    n_tiles = _get_group_count(
        striped, n_co_ratings + n_candidates, CO_RATINGS_PER_TILE
    )
    sums = _build_pair_sums(n_tiles, modes, all_pairs=False)

    def group_requests() -> GroupedData:
        # Re-alias the columns to avoid ambiguity: both sides of the cogroup derive from this DataFrame.
        return _repartition_and_group(
            _assign_blocks(striped.toDF(*striped.columns), "stripe", n_blocks),
            "block",
            n_blocks,
        )

    queries = group_requests().applyInArrow(
        lambda block: sums.questions(block), PAYLOAD_SCHEMA
    )
    tiles = _repartition_and_group(
        _pack_co_ratings(ratings, n_co_ratings, sums).union(queries), "tile", n_tiles
    )
    responses = _repartition_and_group(
        tiles.applyInArrow(lambda tile: sums.answers(tile), PAYLOAD_SCHEMA),
        "block",
        n_blocks,
    )
    schema = _columns(
        "user_id bigint, item_id bigint, neighbor_id bigint, neighbor_stars double",
        sums,
    )
    return (
        group_requests()
        .cogroup(responses)
        .applyInArrow(lambda block, response: sums.candidates(block, response), schema)
    )


def _stripe_requests(
    requests: DataFrame, matrix: RatingMatrix
) -> tuple[DataFrame, float]:
    """Return the union of the requests and their users' ratings, and the estimated candidate count.

    For a user with many candidates, requests are split across stripes and the full rating history is
    replicated to each stripe.
    """
    candidate_count = F.expr("sum(double(user_n + 1)) AS reach")
    users = requests.groupBy("user_id").agg(candidate_count, F.count("*").alias("n"))
    users, metrics = materialize_and_measure(users, reach=F.sum("reach"))
    n_stripes = F.least("n", F.ceil(F.col("reach") * 2 / CANDIDATES_PER_BLOCK))
    users = users.select("user_id", n_stripes.cast("int").alias("n_stripes"))

    request_rows = requests.selectExpr(
        *PAIR_KEY, "nvl(item_n, 0) AS item_n", "0D AS stars", "true AS is_request"
    )
    rows = request_rows.union(
        matrix.ratings.selectExpr(*PAIR_KEY, "item_n", "stars", "false")
    )
    stripes_expr = "if(is_request, array(pmod(hash(item_id), n_stripes)), sequence(0, n_stripes - 1))"
    rows = lookup_join(rows, users, "user_id", "inner").withColumn(
        "stripe", F.explode(F.expr(stripes_expr))
    )
    return rows.drop("n_stripes"), metrics["reach"] or 0


def _get_target_rater_histories(
    requests: DataFrame, matrix: RatingMatrix
) -> tuple[DataFrame, float]:
    """Return the histories of the requested items' raters, and an upper bound on those items' co-ratings.

    If the requested items account for most ratings, returning all ratings is cheaper than filtering.
    """
    targets = requests.select("item_id", "item_n").dropna().distinct()
    targets, metrics = materialize_and_measure(targets, raters=F.sum("item_n"))
    if (metrics["raters"] or 0) > matrix.n_ratings / 2:
        return matrix.ratings.withColumn("leads", F.lit(True)), matrix.most_item_pairs
    raters = materialize(
        filter_by_keys(matrix.ratings, targets, "item_id").select("user_id").distinct()
    )
    target_flags = targets.selectExpr("item_id", "true AS leads")
    histories = lookup_join(
        filter_by_keys(matrix.ratings, raters, "user_id"), target_flags, "item_id"
    ).fillna(False, ["leads"])
    histories, metrics = materialize_and_measure(
        histories, cost=F.expr("sum(if(leads, double(user_n), 0))")
    )
    return histories, metrics["cost"] or 0


def _pack_co_ratings(
    ratings: DataFrame, n_co_ratings: float, sums: PairSums
) -> DataFrame:
    """Generate co-ratings and pack them into payloads.

    Each pair of stripes in a user's history, including a stripe with itself, maps to exactly one cell.
    """
    n_blocks = _get_group_count(ratings, n_co_ratings, CO_RATINGS_PER_TILE)
    n_stripes = stripes(F.col("user_n"))
    stripe = F.pmod(F.hash("item_id"), n_stripes)
    other_stripe = F.col("other")
    cells = ratings.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_stripes - 1))
    ).select(
        *PAIR_KEY,
        "item_n",
        "leads",
        *(F.col(name).cast("double") for name in sums.values),
        (
            F.least(stripe, other_stripe) * MAX_STRIPES
            + F.greatest(stripe, other_stripe)
        ).alias("cell"),
        F.signum(stripe - other_stripe).cast("tinyint").alias("side"),
    )
    blocks = _repartition_and_group(
        _assign_blocks(cells, "cell", n_blocks), "block", n_blocks
    )
    return blocks.applyInArrow(lambda block: sums.co_ratings(block), PAYLOAD_SCHEMA)


def _build_pair_sums(n_tiles: int, modes: Collection[str], all_pairs: bool) -> PairSums:
    value_cols = sorted(
        {"centered" if mode == "pearson" else "stars" for mode in modes}, reverse=True
    )
    return PairSums(
        n_tiles, tuple(value_cols), "as_coded" in modes, all_pairs, POPULAR_ITEM_RATERS
    )


def _columns(first: str, sums: PairSums) -> str:
    return ", ".join([first, _COUNTS_SCHEMA, *(f"{name} double" for name in sums.sums)])


def _get_group_count(rows: DataFrame, total_size: float, group_size: int) -> int:
    return max(
        task_count(rows.sparkSession, total_size, group_size),
        math.ceil(total_size / group_size),
    )


def _assign_blocks(rows: DataFrame, salt_col: str, n_blocks: int) -> DataFrame:
    return rows.withColumn(
        "block", F.pmod(F.xxhash64("user_id", salt_col), F.lit(n_blocks)).cast("int")
    )


def _repartition_and_group(rows: DataFrame, number: str, n_groups: int) -> GroupedData:
    return rows.repartitionById(min(n_groups, MAX_TASKS), number).groupBy(number)
