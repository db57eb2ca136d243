"""Per-user and per-item aggregates of ratings that are unique per pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join, filter_by_keys
from starcast.operators.ordering import with_group_row_number
from starcast.operators.ratings import OTHER_ROLE, PAIR_KEY, unpivot_roles
from starcast.sources.scratch import materialize

PAGE_SIZE = 1_000


def user_means(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings by user into ``user_id, n, total, mean``."""
    return ratings.groupBy("user_id").agg(*_summary_aggs())


def item_means(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings by item into ``item_id, n, total, mean``."""
    return ratings.groupBy("item_id").agg(*_summary_aggs())


def entity_means(ratings: DataFrame) -> DataFrame:
    """Compute ``role, id, n, total, mean`` for both users and items in one pass."""
    return unpivot_roles(ratings, "stars").groupBy("role", "id").agg(*_summary_aggs())


def get_known_entities(ratings: DataFrame) -> DataFrame:
    """Return ``role, id`` for every user and item that has a rating."""
    return unpivot_roles(ratings).distinct()


def filter_entities_for_pairs(entities: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter a large ``role, id`` table to the entities referenced by a small batch of ``pairs``."""
    return materialize(filter_by_keys(entities, unpivot_roles(pairs), ["role", "id"]))


def user_histories(ratings: DataFrame) -> DataFrame:
    """Return one row per user with ascending ``item_ids``, the matching ``item_stars``, and ``n_items``.

    Each row holds a full history. Use :func:`user_history_pages` if that may be too large for one row.
    """
    return _collect_rating_lists(ratings, "item", ["user_id"]).withColumn(
        "n_items", F.size("item_ids").cast("bigint")
    )


def user_history_pages(ratings: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each user's history as ``user_id, page, item_ids, item_stars, n_items``."""
    pages = _paginate_ratings(ratings, "user", page_size)
    return pages.select(
        "user_id", "page", "item_ids", "item_stars", F.col("n").alias("n_items")
    )


def item_raters(ratings: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each item's raters, by ascending id, as ``item_id, page, user_ids, n_raters``."""
    pages = _paginate_ratings(ratings, "item", page_size)
    return pages.select("item_id", "page", "user_ids", F.col("n").alias("n_raters"))


def _summary_aggs() -> list[Column]:
    n, total = F.count("*"), F.sum("stars")
    return [n.alias("n"), total.alias("total"), (total / n).alias("mean")]


def _paginate_ratings(ratings: DataFrame, role: str, page_size: int) -> DataFrame:
    group_key = f"{role}_id"
    other_role = OTHER_ROLE[role]
    numbered = with_group_row_number(
        ratings.select(*PAIR_KEY, "stars"), [group_key], [f"{other_role}_id"]
    )
    paged = numbered.withColumn("page", F.ceil(F.col("rank") / page_size))
    group_sizes = numbered.groupBy(group_key).agg(F.count("*").alias("n"))
    return lookup_join(
        _collect_rating_lists(paged, other_role, [group_key, "page"]),
        group_sizes,
        group_key,
    )


def _collect_rating_lists(
    ratings: DataFrame, entry_role: str, keys: list[str]
) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct(f"{entry_role}_id", "stars"))).alias(
        "entries"
    )
    return (
        ratings.groupBy(keys)
        .agg(entries)
        .select(
            *keys,
            F.col(f"entries.{entry_role}_id").alias(f"{entry_role}_ids"),
            F.col("entries.stars").alias(f"{entry_role}_stars"),
        )
    )
