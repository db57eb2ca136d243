"""Point-in-time evaluation of the mean baseline, without leakage from future ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.validity import is_valid_update
from starcast.operators.fallbacks import (
    DEFAULT_STARS,
    pooled_mean_stars,
    with_entity_columns,
)
from starcast.operators.joins import lookup_join
from starcast.operators.means import entity_means
from starcast.operators.ordering import with_running_sums, with_lag
from starcast.operators.ratings import (
    PAIR_KEY,
    ROLES,
    unpivot_roles,
    select_role,
    filter_valid_ratings,
)
from starcast.sources.scratch import materialize


def monthly_backtest(reviews: DataFrame, default: float = DEFAULT_STARS) -> DataFrame:
    """Predict each pair's first review from all prior months and return ``month, n, n_cold, rmse``."""
    first_review = F.min(F.struct("reviewed_at", "review_id", "stars")).alias("first")
    ratings = materialize(
        filter_valid_ratings(reviews)
        .filter(F.col("reviewed_at").isNotNull())
        .groupBy(PAIR_KEY)
        .agg(first_review)
        .select(
            *PAIR_KEY,
            "first.stars",
            F.trunc(F.to_date("first.reviewed_at"), "month").alias("month"),
        )
    )
    # Pre-aggregate so the window processes one row per month, however many ratings an id has.
    prior_months_window = (
        Window.partitionBy("role", "id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = materialize(
        unpivot_roles(ratings, "month", "stars")
        .groupBy("role", "id", "month")
        .agg(F.count("*").alias("n"), F.sum("stars").alias("total"))
        .withColumns(
            {name: F.sum(name).over(prior_months_window) for name in ("n", "total")}
        )
        .filter(F.col("n").isNotNull())
    )
    for role in ROLES:
        role_history = select_role(
            history, role, "month", "n", "total"
        ).withColumnRenamed(f"{role}_month", "month")
        ratings = lookup_join(ratings, role_history, [f"{role}_id", "month"])
    error = F.col("stars") - F.coalesce(pooled_mean_stars(), F.lit(default))
    return ratings.groupBy("month").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("user_n").isNull() | F.col("item_n").isNull()).alias("n_cold"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def point_in_time_baseline(
    requests: DataFrame,
    ratings: DataFrame,
    updates: DataFrame,
    default: float = DEFAULT_STARS,
) -> DataFrame:
    """Return ``request_id, n_user, n_item, prediction`` using ratings as of just before each request.

    ``requests`` has one row per ``request_id``, with ids and ``requested_at``. Updates are converted
    to count and total deltas, unioned with the requests, and accumulated as running sums per user
    and per item. This avoids a range join between each request and the updates that precede it.
    """
    ratings = materialize(ratings.select(*PAIR_KEY, "stars"))
    request_events = requests.select(
        *PAIR_KEY, "request_id", F.col("requested_at").alias("at")
    )
    events = request_events.withColumns(
        {"n": F.lit(0), "total": F.lit(0.0)}
    ).unionByName(_compute_update_deltas(ratings, updates), allowMissingColumns=True)
    # A null update_id sorts first, so a request precedes any updates with the same timestamp.
    timeline = with_running_sums(
        unpivot_roles(events, "at", "update_id", "request_id", "n", "total"),
        ["role", "id"],
        ["at", "update_id", "request_id"],
        n=F.col("n"),
        total=F.col("total"),
    )
    role_metrics = [(role, name) for role in ROLES for name in ("n", "total")]
    cumulative_deltas = (
        timeline.filter(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            *(
                F.sum(F.when(F.col("role") == role, F.col(name))).alias(
                    f"{role}_{name}_change"
                )
                for role, name in role_metrics
            )
        )
    )
    initial_stats = with_entity_columns(
        request_events, materialize(entity_means(ratings)), "n", "total"
    )
    as_of_stats = initial_stats.join(cumulative_deltas, "request_id").withColumns(
        {
            f"{role}_{name}": F.zeroifnull(f"{role}_{name}")
            + F.col(f"{role}_{name}_change")
            for role, name in role_metrics
        }
    )
    return as_of_stats.select(
        "request_id",
        F.col("user_n").alias("n_user"),
        F.col("item_n").alias("n_item"),
        F.coalesce(pooled_mean_stars(), F.lit(default)).alias("prediction"),
    )


def _compute_update_deltas(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the delta each update applies to its pair's rating count ``n`` and star ``total``."""
    deduplicated_updates = (
        updates.filter(is_valid_update())
        .groupBy(*PAIR_KEY, F.col("rated_at").alias("at"))
        .agg(
            F.max("update_id").alias("update_id"),
            F.max_by("stars", "update_id").alias("stars"),
        )
    )
    changes = with_lag(deduplicated_updates, PAIR_KEY, ["at"], "stars", "earlier_stars")
    changes = lookup_join(
        changes, ratings.withColumnRenamed("stars", "initial_stars"), PAIR_KEY
    )
    previous_stars = F.coalesce("earlier_stars", "initial_stars")
    return changes.select(
        *PAIR_KEY,
        "at",
        "update_id",
        previous_stars.isNull().cast("int").alias("n"),
        (F.col("stars") - F.zeroifnull(previous_stars)).alias("total"),
    )
