"""Find the items that each user segment rates higher than the overall population does."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.numbers import round_to_nine_decimals
from starcast.operators.joins import lookup_join
from starcast.operators.ordering import top_k_per_group

DEFAULT_NUM_FAVORITES = 10
PRIOR_RATING_COUNT = 5


def rank_segment_favorites(
    ratings: DataFrame,
    segments: DataFrame,
    n: int = DEFAULT_NUM_FAVORITES,
    neutral_ratings: int = PRIOR_RATING_COUNT,
) -> DataFrame:
    """Return each segment's top ``n`` items by lift as ``segment, rank, item_id, n_ratings, mean, lift``.

    ``segments`` has one ``user_id, segment`` row per user. ``lift`` is the segment's mean rating minus
    the item's overall mean, smoothed with ``neutral_ratings`` pseudo-ratings at the overall mean so that
    a single high rating cannot dominate. Only positive lifts are returned, and ties go to the smaller
    item id. Users without a segment contribute only to the overall mean.

    Ratings are pre-aggregated by item and segment, so even the most rated item has one row per segment.
    """
    segmented_ratings = lookup_join(
        ratings, segments.select("user_id", "segment"), "user_id"
    )
    stats = segmented_ratings.groupBy("segment", "item_id").agg(
        F.count("*").alias("n_ratings"), F.sum("stars").alias("total")
    )
    count = F.col("n_ratings")
    total = F.col("total")
    item_window = Window.partitionBy("item_id")
    stats = stats.withColumn(
        "item_mean", F.sum(total).over(item_window) / F.sum(count).over(item_window)
    )
    lift = round_to_nine_decimals(
        (total - count * F.col("item_mean")) / (count + neutral_ratings)
    )
    item_lifts = stats.filter("segment IS NOT NULL").withColumns(
        {"mean": total / count, "lift": lift}
    )
    top_items = top_k_per_group(item_lifts, ["segment"], [F.desc("lift"), "item_id"], n)
    return top_items.filter("lift > 0").select(
        "segment", "rank", "item_id", "n_ratings", "mean", "lift"
    )
