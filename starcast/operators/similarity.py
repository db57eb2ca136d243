"""Compute item-item similarity weights for given pairs, all pairs, or each item's top-k neighbors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.weights import raw_weight, finalize_weight
from starcast.operators.co_ratings import (
    ITEM_PAIR_KEY,
    as_neighbor,
    distinct_sized_pairs,
    select_co_rating_columns,
    canonicalize_pairs,
    moments,
    join_on_user,
    probe,
    estimate_probe_cost,
    merge_moments,
)
from starcast.operators.joins import (
    fan_out_join,
    hint_hash_join_if_fits,
    lookup_join,
    filter_by_keys,
)
from starcast.operators.matrix import RatingMatrix, is_heavy_user
from starcast.operators.ordering import top_k_per_group
from starcast.operators.pair_tiles import compute_all_moments
from starcast.operators.ratings import PAIR_KEY
from starcast.sources.scratch import materialize, materialize_and_measure


def with_weights(pair_moments: DataFrame, **modes: str) -> DataFrame:
    """Add one weight column for each ``column_name=mode`` keyword argument."""
    raw_weights = pair_moments.withColumns(
        {name: raw_weight(mode) for name, mode in modes.items()}
    )
    return raw_weights.withColumns(
        {name: finalize_weight(F.col(name)) for name in modes}
    )


def look_up_pairs(
    pairs: DataFrame, table: DataFrame, values: list[str], *extra_keys: str
) -> DataFrame:
    """Join the ``values`` columns from ``table`` onto ``pairs``, defaulting to zero.

    ``table`` must contain each item pair once, smaller id first.
    """
    lookup = table.selectExpr(
        "item_id AS _low", "neighbor_id AS _high", *extra_keys, *values
    )
    keyed_pairs = pairs.withColumns(
        {"_low": F.least(*ITEM_PAIR_KEY), "_high": F.greatest(*ITEM_PAIR_KEY)}
    )
    value_exprs = (f"zeroifnull({name}) AS {name}" for name in values)
    return lookup_join(keyed_pairs, lookup, ["_low", "_high", *extra_keys]).selectExpr(
        *pairs.columns, *value_exprs
    )


def compute_pair_weights(
    pairs: DataFrame, matrix: RatingMatrix, scope: DataFrame, **modes: str
) -> DataFrame:
    """Add ``n_corated`` and the :func:`with_weights` columns to encoded ``item_id, neighbor_id`` rows.

    Pairs may be duplicated, in either order. Pairs without a common rater get weight 0. ``scope`` must
    cover the pairs; no rating outside it is shuffled. Weights are exact over all common raters,
    although heavy users' co-ratings are never fully enumerated.
    """
    scope = materialize(scope)
    pair_lookup = _build_pair_lookup(pairs)
    if matrix.is_lopsided:
        sized_pairs = distinct_sized_pairs(pairs, matrix)
        pair_moments = _compute_moments_by_self_join(
            matrix.ratings.filter(~is_heavy_user()), scope, pair_lookup
        )
        pair_moments = merge_moments(
            pair_moments.unionByName(
                _compute_heavy_user_moments(sized_pairs, matrix, scope, pair_lookup)
            )
        )
    else:
        pair_moments = _compute_moments_by_self_join(matrix.ratings, scope, pair_lookup)
    weights = hint_hash_join_if_fits(
        with_weights(pair_moments, **modes), matrix.most_item_pairs
    )
    return look_up_pairs(pairs, weights, ["n_corated", *modes])


def build_item_scope(targets: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return ``item_id, is_target, is_neighbor`` for ids in ``targets.item_id`` or ``neighbors.neighbor_id``."""
    tagged_items = targets.selectExpr("item_id", "true AS first").union(
        neighbors.selectExpr("neighbor_id", "false")
    )
    role_exprs = ("any(first) AS is_target", "any(NOT first) AS is_neighbor")
    return tagged_items.groupBy("item_id").agg(*map(F.expr, role_exprs))


def build_request_scope(requests: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Apply :func:`build_item_scope` to the requested items and the items the requesting users rated."""
    return build_item_scope(
        requests, as_neighbor(filter_by_keys(matrix.ratings, requests, "user_id"))
    )


def _build_pair_lookup(pairs: DataFrame) -> DataFrame:
    """Build a lookup table of distinct pairs, smaller id first, for filtering co-ratings."""
    pair_lookup, metrics = materialize_and_measure(
        canonicalize_pairs(pairs.select(ITEM_PAIR_KEY)).distinct(), rows=F.count("*")
    )
    return hint_hash_join_if_fits(pair_lookup, metrics["rows"])


def _compute_heavy_user_moments(
    sized_pairs: DataFrame,
    matrix: RatingMatrix,
    scope: DataFrame,
    pair_lookup: DataFrame,
) -> DataFrame:
    """Compute heavy users' moments for ``sized_pairs`` by probe or self-join, whichever is cheaper."""
    items = sized_pairs.select(F.explode(F.array(*ITEM_PAIR_KEY)).alias("item_id"))
    heavy_ratings = materialize(
        filter_by_keys(matrix.ratings.filter(is_heavy_user()), items, "item_id")
    )
    if estimate_probe_cost(sized_pairs, heavy_ratings) < matrix.busy_cost:
        return moments(probe(sized_pairs, heavy_ratings))
    return _compute_moments_by_self_join(heavy_ratings, scope, pair_lookup)


def _compute_moments_by_self_join(
    ratings: DataFrame, scope: DataFrame, pair_lookup: DataFrame
) -> DataFrame:
    """Compute moments for ``pair_lookup`` by joining target item ratings to the same users' other ratings.

    Most co-ratings in the scope match no requested pair. They are filtered out while the rows are still
    narrow, before aggregation and weighting.
    """

    def select_ratings(role: str, other_role: str) -> DataFrame:
        items = scope.filter(role).select("item_id", other_role)
        return lookup_join(select_co_rating_columns(ratings), items, "item_id", "inner")

    targets, metrics = materialize_and_measure(
        select_ratings("is_target", "is_neighbor"),
        cost=F.sum(F.col("user_n").cast("double")),
    )
    neighbors = as_neighbor(
        filter_by_keys(select_ratings("is_neighbor", "is_target"), targets, "user_id")
    )
    # If both items have both roles, the join emits the pair in both orders. Keep one to avoid double counting.
    dedup_condition = "item_id <= neighbor_id OR NOT (is_neighbor AND is_target)"
    co_ratings = canonicalize_pairs(
        join_on_user(targets, neighbors, metrics["cost"] or 0).filter(dedup_condition)
    )
    return moments(lookup_join(co_ratings, pair_lookup, ITEM_PAIR_KEY, "left_semi"))


def item_similarity(
    matrix: RatingMatrix, pairs: DataFrame | None = None, mode: str = "diluted"
) -> DataFrame:
    """Return ``item_id, neighbor_id, n_corated, weight`` for each row of ``pairs``, or all pairs if omitted.

    The full table has a row for every two items in a user's history, so nothing can be pruned;
    tiling spreads a heavy user's work across many tasks.
    """
    if pairs is None:
        weights = with_weights(*compute_all_moments(matrix, mode), weight=mode)
        return matrix.decode_gathered(
            weights.select(*ITEM_PAIR_KEY, "n_corated", "weight")
        )
    requested = pairs.select(*ITEM_PAIR_KEY, F.struct(*ITEM_PAIR_KEY).alias("asked"))
    encoded = materialize(
        matrix.encode(requested, *ITEM_PAIR_KEY).fillna(-1, ITEM_PAIR_KEY)
    )
    return compute_pair_weights(
        encoded, matrix, build_item_scope(encoded, encoded), weight=mode
    ).select("asked.*", "n_corated", "weight")


def similar_items(
    matrix: RatingMatrix, k: int = 25, min_corated: int = 3, mode: str = "diluted"
) -> DataFrame:
    """Return each item's top ``k`` neighbors with a positive weight.

    Columns: ``item_id, rank, neighbor_id, n_corated, weight``.
    """
    return matrix.decode(
        encoded_similar_items(matrix, k, min_corated, mode), *ITEM_PAIR_KEY
    )


def encoded_similar_items(
    matrix: RatingMatrix, k: int, min_corated: int, mode: str
) -> DataFrame:
    """Return :func:`similar_items` with the matrix's encoded ids."""
    if matrix.is_lopsided:
        pairs = _find_candidate_pairs(matrix, min_corated)
        weights = compute_pair_weights(
            pairs, matrix, build_item_scope(pairs, pairs), weight=mode
        )
    else:
        weights = with_weights(*compute_all_moments(matrix, mode), weight=mode)
    reversed_pair = F.struct(
        F.col("neighbor_id").alias("item_id"), F.col("item_id").alias("neighbor_id")
    )
    directed_pairs = F.when(
        F.col("weight") > 0, F.array(F.struct(*ITEM_PAIR_KEY), reversed_pair)
    )
    supported = weights.filter(F.col("n_corated") >= min_corated)
    symmetric = supported.select(F.inline(directed_pairs), "n_corated", "weight")
    top_neighbors = top_k_per_group(
        symmetric, ["item_id"], [F.desc("weight"), "neighbor_id"], k
    )
    return top_neighbors.select("item_id", "rank", "neighbor_id", "n_corated", "weight")


def _find_candidate_pairs(matrix: RatingMatrix, min_corated: int) -> DataFrame:
    """Return a superset of the item pairs with at least ``min_corated`` common raters.

    Such a pair's least active common rater cannot be among either item's ``min_corated - 1`` most active
    raters. Excluding those therefore loses no qualifying pair, and the heaviest users generate no pairs.
    """
    top_raters = top_k_per_group(
        matrix.ratings, ["item_id"], [F.desc("user_n"), "user_id"], min_corated - 1
    )
    remaining = materialize(
        matrix.ratings.join(top_raters, PAIR_KEY, "left_anti").select(PAIR_KEY)
    )
    pairs = fan_out_join(remaining, as_neighbor(remaining), "user_id").filter(
        "item_id < neighbor_id"
    )
    return materialize(pairs.select(ITEM_PAIR_KEY).distinct())
