"""Co-ratings: one user's ratings of two items, the raw material of every item-to-item weight.

A user with ``d`` ratings has about ``d * d / 2`` of them, and there are two ways to get at those:

* :func:`pair_up` joins the ratings to themselves by user, in tiles of bounded size. For ordinary
  users this costs a bounded multiple of their ratings.
* :func:`probe` starts from given item pairs, walks the raters of the less rated item and looks up
  their rating of the other. Its cost does not depend on how busy those raters are.

Callers pair up ordinary users. When busy users would dominate the work, they take whichever way
is cheaper for those.
Apart from :func:`co_raters`, everything here works on the coded ids of a matrix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.weights import CENTERED_MOMENTS, MOMENTS, moment_terms
from starcast.operators.joins import (
    fan_out_join,
    hint_hash_join_if_fits,
    lookup_join,
    stripes,
    tiled_join,
)
from starcast.operators.matrix import RatingMatrix, is_heavy_user
from starcast.operators.ratings import PAIR_KEY
from starcast.sources.scratch import materialize

ITEM_PAIR_KEY = ["item_id", "neighbor_id"]
SIZED_PAIR_COLUMNS = [*ITEM_PAIR_KEY, "item_n", "neighbor_n"]

_CO_RATER_COLUMNS = [*ITEM_PAIR_KEY, "user_id", "stars", "neighbor_stars"]
_NEIGHBOR_COLUMN_MAP = {
    "item_id": "neighbor_id",
    "item_n": "neighbor_n",
    "stars": "neighbor_stars",
    "centered": "neighbor_centered",
}


def find_co_raters(matrix: RatingMatrix, needed: DataFrame | None = None) -> DataFrame:
    """``item_id, neighbor_id, user_id, stars, neighbor_stars`` for each common rater of two items.

    Covers every pair of different items, or only the ``needed`` pairs. The smaller id comes first.
    """
    if needed is None:
        rows = get_all_co_ratings(matrix).select(_CO_RATER_COLUMNS)
    else:
        pairs = distinct_sized_pairs(matrix.encode(needed, *ITEM_PAIR_KEY), matrix)
        if matrix.is_lopsided:
            rows = _find_co_raters_cost_based(
                pairs, matrix.ratings.filter(~is_heavy_user()), matrix.ordinary_cost
            )
            rows = rows.union(
                _find_co_raters_cost_based(
                    pairs, matrix.ratings.filter(is_heavy_user()), matrix.busy_cost
                )
            )
        else:
            rows = _find_co_raters_cost_based(pairs, matrix.ratings, matrix.cost)
    return matrix.decode_many(rows, "user_id", *ITEM_PAIR_KEY)


def get_all_co_ratings(matrix: RatingMatrix) -> DataFrame:
    """Every co-rating of two different items once, smaller id first."""
    ratings = select_co_rating_columns(matrix.ratings)
    return join_on_user(ratings, as_neighbor(ratings), matrix.cost).filter(
        "item_id < neighbor_id"
    )


def select_co_rating_columns(ratings: DataFrame, *keep: str) -> DataFrame:
    """The columns of a matrix's ratings that a co-rating needs."""
    return ratings.select(*PAIR_KEY, "stars", "centered", "user_n", "item_n", *keep)


def as_neighbor(ratings: DataFrame) -> DataFrame:
    """Rename an item's columns to those of the second item of a pair."""
    return ratings.withColumnsRenamed(_NEIGHBOR_COLUMN_MAP)


def join_on_user(ratings: DataFrame, neighbors: DataFrame, cost: float) -> DataFrame:
    """Match each of ``ratings`` with the same user's ``neighbors``. Both must have ``user_n``."""
    per_side = stripes(F.col("user_n"))
    return tiled_join(
        ratings, neighbors, ["user_id", "user_n"], per_side, per_side, cost
    )


def distinct_sized_pairs(pairs: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Each pair of known items once, smaller id first, as ``SIZED_PAIR`` rows."""
    sizes = matrix.side("item", "n")
    sized = lookup_join(
        canonicalize_pairs(pairs.select(ITEM_PAIR_KEY)).distinct(),
        sizes,
        "item_id",
        "inner",
    )
    return materialize(lookup_join(sized, as_neighbor(sizes), "neighbor_id", "inner"))


def probe(sized_pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """The co-ratings of :func:`distinct_sized_pairs`, found by walking the rarer item's ``ratings``."""
    rarer_first = _swap_pair_columns(sized_pairs, ~is_rarer_first())
    raters = fan_out_join(
        rarer_first, ratings.select(*PAIR_KEY, "stars", "centered"), "item_id"
    )
    others = as_neighbor(ratings.select(*PAIR_KEY, "stars", "centered"))
    return canonicalize_pairs(
        lookup_join(raters, others, ["user_id", "neighbor_id"], "inner")
    )


def estimate_probe_cost(sized_pairs: DataFrame, walked: DataFrame) -> float:
    """How many ratings :func:`probe` would walk."""
    rarer_first = _swap_pair_columns(sized_pairs, ~is_rarer_first())
    raters = lookup_join(rarer_first, walked.groupBy("item_id").count(), "item_id")
    return raters.agg(F.sum(F.col("count").cast("double"))).first()[0] or 0.0


def moments(co_ratings: DataFrame, *groups: str) -> DataFrame:
    """Sum co-ratings per item pair into what ``raw_weight`` reads. Unread sums cost nothing."""
    _, *centered = moment_terms("centered", "neighbor_centered").values()
    terms = moment_terms("stars", "neighbor_stars") | dict(
        zip(CENTERED_MOMENTS, centered)
    )
    return co_ratings.groupBy(*SIZED_PAIR_COLUMNS, *groups).agg(
        *(F.sum(term).alias(name) for name, term in terms.items()),
        *_last_rater_aggs("user_id", "stars", "neighbor_stars"),
    )


def merge_moments(parts: DataFrame) -> DataFrame:
    """Combine rows of :func:`moments` that were made from different users."""
    sums = (F.sum(name).alias(name) for name in (*MOMENTS, *CENTERED_MOMENTS))
    return parts.groupBy(SIZED_PAIR_COLUMNS).agg(
        *sums, *_last_rater_aggs("last_rater", "last_a", "last_b")
    )


def is_rarer_first() -> Column:
    """True if the pair's first item has the fewer raters, ties to the smaller id."""
    return F.expr(
        "item_n < neighbor_n OR (item_n = neighbor_n AND item_id <= neighbor_id)"
    )


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Turn each row so that the smaller item id comes first."""
    return _swap_pair_columns(pairs, F.expr("item_id > neighbor_id"))


def _find_co_raters_cost_based(
    sized_pairs: DataFrame, ratings: DataFrame, pairing_cost: float
) -> DataFrame:
    """The common raters of :func:`distinct_sized_pairs` among ``ratings``, which hold whole histories."""
    if estimate_probe_cost(sized_pairs, ratings) < pairing_cost:
        return probe(sized_pairs, ratings).select(_CO_RATER_COLUMNS)
    ratings = select_co_rating_columns(ratings)
    paired = join_on_user(ratings, as_neighbor(ratings), pairing_cost).filter(
        "item_id <= neighbor_id"
    )
    wanted = hint_hash_join_if_fits(
        sized_pairs.select(ITEM_PAIR_KEY), sized_pairs.count()
    )
    return lookup_join(paired, wanted, ITEM_PAIR_KEY, "left_semi").select(
        _CO_RATER_COLUMNS
    )


def _last_rater_aggs(user: str, a: str, b: str) -> list[Column]:
    return [
        F.max(user).alias("last_rater"),
        F.max_by(a, user).alias("last_a"),
        F.max_by(b, user).alias("last_b"),
    ]


def _swap_pair_columns(pairs: DataFrame, condition: Column) -> DataFrame:
    partners = {
        **_NEIGHBOR_COLUMN_MAP,
        **{second: first for first, second in _NEIGHBOR_COLUMN_MAP.items()},
    }
    return pairs.withColumns(
        {
            name: F.when(condition, F.col(partner)).otherwise(F.col(name))
            for name, partner in partners.items()
            if name in pairs.columns
        }
    )
