"""Find item pairs whose rater sets have high Jaccard similarity, without scoring every co-rated pair.

This is a prefix-filtered set similarity join; see Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", WWW 2008. It has no false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.co_ratings import (
    ITEM_PAIR_KEY,
    SIZED_PAIR_COLUMNS,
    as_neighbor,
    canonicalize_pairs,
)
from starcast.operators.joins import fan_out_join, lookup_join
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ordering import with_group_row_number
from starcast.operators.ratings import PAIR_KEY
from starcast.sources.scratch import materialize

_ROUNDING_FACTOR = 1 - 1e-12


def find_overlapping_items(
    matrix: RatingMatrix, min_overlap: float, min_corated: int
) -> DataFrame:
    """Return ``item_id, neighbor_id, n_corated, overlap``, where overlap is the rater sets' Jaccard index.

    Each item's raters are sorted by ascending rating count. If a pair needs ``m`` common raters, one
    of them must come before the last ``m - 1`` in both lists, so only those prefixes are joined. The
    heaviest users, who would generate the most pairs, fall in the suffixes and generate none.
    """
    required_corated = F.greatest(
        F.lit(min_corated), F.ceil(F.col("item_n") * min_overlap * _ROUNDING_FACTOR)
    )
    raters = matrix.ratings.select(*PAIR_KEY, "user_n", "item_n").filter(
        F.col("item_n") >= min_corated
    )
    raters = materialize(
        with_group_row_number(raters, ["item_id"], ["user_n", "user_id"]).select(
            *PAIR_KEY,
            "item_n",
            (required_corated - 1).alias("back"),
            (F.col("item_n") - F.col("rank")).alias("behind")
        )
    )
    in_prefix = F.col("behind") >= F.col("back")
    prefixes = raters.filter(in_prefix)
    suffixes = raters.filter(~in_prefix).select(PAIR_KEY)
    candidates = materialize(_prefix_filter_pairs(prefixes, min_overlap, min_corated))

    pairs = candidates.select(SIZED_PAIR_COLUMNS)
    swapped_pairs = pairs.toDF("neighbor_id", "item_id", "neighbor_n", "item_n")
    suffix_matches = _join_common_raters(pairs, suffixes, raters).unionByName(
        _join_common_raters(swapped_pairs, suffixes, prefixes)
    )
    counts = candidates.unionByName(
        canonicalize_pairs(suffix_matches).withColumn("n_corated", F.lit(1))
    )
    union_size = F.col("item_n") + F.col("neighbor_n") - F.col("n_corated")
    overlapping = (
        counts.groupBy(SIZED_PAIR_COLUMNS)
        .agg(F.sum("n_corated").alias("n_corated"))
        .select(
            *ITEM_PAIR_KEY,
            "n_corated",
            (F.col("n_corated") / union_size).alias("overlap")
        )
        .filter((F.col("n_corated") >= min_corated) & (F.col("overlap") >= min_overlap))
    )
    return matrix.decode(overlapping, *ITEM_PAIR_KEY)


def _prefix_filter_pairs(
    prefixes: DataFrame, min_overlap: float, min_corated: int
) -> DataFrame:
    """Return the pairs that can still reach the thresholds, with their number of common prefix raters."""
    neighbors = as_neighbor(prefixes).withColumnsRenamed(
        {"back": "neighbor_back", "behind": "neighbor_behind"}
    )
    min_fraction = min_overlap / (1 + min_overlap) * _ROUNDING_FACTOR
    required_corated = F.greatest(
        F.lit(min_corated), (F.col("item_n") + F.col("neighbor_n")) * min_fraction
    )
    # Any remaining common raters are all in one item's suffix, and follow the last match in both lists.
    max_remaining = F.least(
        F.greatest("back", "neighbor_back"), "behind", "neighbor_behind"
    )
    return (
        fan_out_join(prefixes, neighbors, "user_id")
        .filter(
            (F.col("item_id") < F.col("neighbor_id"))
            & (F.least("item_n", "neighbor_n") >= required_corated)
        )
        .groupBy(SIZED_PAIR_COLUMNS)
        .agg(F.count("*").alias("n_corated"), F.min(max_remaining).alias("possible"))
        .filter(F.col("n_corated") + F.col("possible") >= required_corated)
        .drop("possible")
    )


def _join_common_raters(
    pairs: DataFrame, item_raters: DataFrame, neighbor_raters: DataFrame
) -> DataFrame:
    """Emit each pair once per user in both ``item_raters`` for its item and ``neighbor_raters`` for its neighbor."""
    raters = fan_out_join(pairs, item_raters, "item_id")
    neighbor_keys = as_neighbor(neighbor_raters.select(PAIR_KEY))
    return lookup_join(
        raters, neighbor_keys, ["user_id", "neighbor_id"], "left_semi"
    ).select(SIZED_PAIR_COLUMNS)
