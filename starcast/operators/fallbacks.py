"""Mean-based fallback predictions for pairs that a model cannot score.

Each prediction has a ``source`` column identifying the strategy that produced it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.operators.means import entity_means, get_known_entities
from starcast.operators.ratings import PAIR_KEY, ROLES, select_role
from starcast.sources.scratch import materialize

DEFAULT_STARS = 3.0


def coalesce_predictions(default: float, **choices: Column) -> list[Column]:
    """Return ``prediction`` and ``source`` from the first non-null of ``choices``, or ``default``."""
    sources = (F.when(value.isNotNull(), name) for name, value in choices.items())
    return [
        F.coalesce(*choices.values(), F.lit(float(default))).alias("prediction"),
        F.coalesce(*sources, F.lit("default")).alias("source"),
    ]


def with_entity_columns(
    pairs: DataFrame, entities: DataFrame, *columns: str
) -> DataFrame:
    """Add ``user_<column>`` and ``item_<column>`` from a ``role, id`` table; null if unknown."""
    for role in ROLES:
        pairs = lookup_join(pairs, select_role(entities, role, *columns), f"{role}_id")
    return pairs


def pooled_mean_stars() -> Column:
    """Return the combined user and item star total over the combined count; null if both are unknown.

    Reads ``user_n``, ``user_total``, ``item_n`` and ``item_total``. The result is weighted by
    rating count, so it is not the simple average of the two means.
    """
    total, n = (
        F.zeroifnull(f"user_{name}") + F.zeroifnull(f"item_{name}")
        for name in ("total", "n")
    )
    return F.try_divide(total, n)


def classify_cold_start(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``user_known`` and ``item_known`` flags for whether each id appears in ``ratings``."""
    return with_known_flags(pairs, materialize(get_known_entities(ratings)))


def with_known_flags(pairs: DataFrame, entities: DataFrame) -> DataFrame:
    """Add ``user_known`` and ``item_known`` flags for whether each id appears in a ``role, id`` table."""
    flagged = with_entity_columns(
        pairs, entities.withColumn("known", F.lit(True)), "known"
    )
    return flagged.fillna(False, ["user_known", "item_known"]).select(
        *pairs.columns, "user_known", "item_known"
    )


def cold_start_fill(
    pairs: DataFrame, ratings: DataFrame, default: float = DEFAULT_STARS
) -> DataFrame:
    """Predict each row from the pooled mean, else the known user's or item's mean, else ``default``."""
    return predict_from_means(pairs, materialize(entity_means(ratings)), default)


def predict_from_means(
    pairs: DataFrame, means: DataFrame, default: float = DEFAULT_STARS
) -> DataFrame:
    """Predict like :func:`cold_start_fill`, using a precomputed ``entity_means`` table."""
    both_known = F.col("user_n").isNotNull() & F.col("item_n").isNotNull()
    prediction_columns = coalesce_predictions(
        default,
        pooled_mean=F.when(both_known, pooled_mean_stars()),
        item_mean=F.col("item_mean"),
        user_mean=F.col("user_mean"),
    )
    return with_entity_columns(pairs, means, "n", "total", "mean").select(
        *pairs.columns, *prediction_columns
    )


def pooled_mean(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the rows whose user and item are both known, with their pooled mean as ``prediction``."""
    return (
        cold_start_fill(pairs, ratings)
        .filter(F.col("source") == "pooled_mean")
        .drop("source")
    )


def apply_neighbor_fallback(
    pairs: DataFrame, scored: DataFrame, default: float = DEFAULT_STARS
) -> DataFrame:
    """Predict distinct pairs from their neighbor score, else ``user_mean``, ``item_mean`` or ``default``."""
    scores = scored.select(*PAIR_KEY, F.col("prediction").alias("neighbors"))
    choices = {name: F.col(name) for name in ("neighbors", "user_mean", "item_mean")}
    return pairs.join(scores, PAIR_KEY, "left").select(
        *pairs.columns, *coalesce_predictions(default, **choices)
    )


def find_unscored_pairs(pairs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the rows of ``pairs`` that have no prediction."""
    return lookup_join(
        pairs, predictions.select(PAIR_KEY), PAIR_KEY, "left_anti"
    ).select(pairs.columns)


def union_predictions(
    model_predictions: DataFrame, fallback_predictions: DataFrame
) -> DataFrame:
    """Union a model's predictions with the fallbacks for the pairs from :func:`find_unscored_pairs`."""
    return model_predictions.unionByName(fallback_predictions)
