"""Deduplicate raw logs and feeds into ratings: one ``user_id, item_id, stars`` row per pair.

Deduplication uses aggregates rather than window functions, so partial aggregation reduces a pair
with millions of duplicates to one row per task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.validity import is_valid_rating, is_valid_update

PAIR_KEY = ["user_id", "item_id"]
ROLES = ("user", "item")
OTHER_ROLE = {"user": "item", "item": "user"}


def filter_valid_ratings(log: DataFrame) -> DataFrame:
    """Return the rows that have both ids and finite stars. Duplicates are kept."""
    return log.filter(is_valid_rating())


def get_latest_ratings(log: DataFrame, order_col: str = "seq") -> DataFrame:
    """Return each pair's latest valid row by ``order_col``, with its valid row count as ``n_rows``."""
    return deduplicate_by_pair(filter_valid_ratings(log), order_col)


def deduplicate_by_pair(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate already validated rows as in :func:`get_latest_ratings`. Ids may be of any type."""
    value_cols = [name for name in df.columns if name not in (*PAIR_KEY, order_col)]
    return df.groupBy(PAIR_KEY).agg(
        *(F.max_by(name, order_col).alias(name) for name in value_cols),
        F.max(order_col).alias(order_col),
        F.count("*").alias("n_rows"),
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each pair's latest valid update by ``rated_at``, breaking ties by highest ``update_id``."""
    latest = F.max(F.struct("rated_at", "update_id", "stars")).alias("winner")
    return (
        updates.filter(is_valid_update())
        .groupBy(PAIR_KEY)
        .agg(latest)
        .select(*PAIR_KEY, "winner.*")
    )


def upsert_ratings(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each pair into ``ratings``."""
    changes = get_latest_updates(updates).select(
        *PAIR_KEY, F.col("stars").alias("new_stars")
    )
    merged = ratings.join(changes, PAIR_KEY, "full")
    return merged.select(*PAIR_KEY, F.coalesce("new_stars", "stars").alias("stars"))


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs in ``df``."""
    return df.select(PAIR_KEY).distinct()


def unpivot_roles(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Unpivot each row into a user row and an item row of ``role, id``, followed by ``columns``."""
    role_structs = (
        F.struct(F.lit(role).alias("role"), F.col(f"{role}_id").alias("id"))
        for role in ROLES
    )
    return df.select(F.inline(F.array(*role_structs)), *columns)


def select_role(entities: DataFrame, role: str, *columns: str) -> DataFrame:
    """Select one role's rows from a ``role, id`` table, aliased as ``<role>_id`` and ``<role>_<column>``."""
    renamed = (F.col(name).alias(f"{role}_{name}") for name in ("id", *columns))
    return entities.filter(F.col("role") == role).select(*renamed)
