"""Error and ranking metrics for evaluating predictions against actual ratings."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.numbers import round_to_nine_decimals
from starcast.operators.joins import lookup_join
from starcast.operators.ratings import PAIR_KEY

# Report labels for absolute error buckets 1 to 5.
BUCKET_LABELS = (">=0 and <1:", ">=1 and <2:", ">=2 and <3:", ">=3 and <4:", ">=4:")


def join_ground_truth(test: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left join ``test`` to ``predictions``, which must have one row per user-item pair.

    Unmatched rows are kept with a null prediction, so evaluation fails instead of skipping them.
    """
    prediction_columns = [name for name in predictions.columns if name not in PAIR_KEY]
    return lookup_join(test, predictions, PAIR_KEY).select(
        *test.columns, *prediction_columns
    )


def checked_error(prediction: Column) -> Column:
    """Return ``stars`` minus the prediction.

    A null or NaN fails the job; averages would otherwise silently exclude it.
    """
    error = F.col("stars") - prediction
    failure = F.raise_error(
        "cannot measure a row whose prediction or stars is null or NaN"
    )
    return F.when(error.isNull() | F.isnan(error), failure).otherwise(error)


def with_prediction_errors(scored: DataFrame) -> DataFrame:
    """Add ``error`` (the :func:`checked_error` of ``prediction``), ``abs_error`` and ``sq_error``."""
    return scored.withColumn("error", checked_error(F.col("prediction"))).withColumns(
        {"abs_error": F.abs("error"), "sq_error": F.col("error") * F.col("error")}
    )


def compute_error_metrics(scored: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Return ``n, mse, rmse, mae`` per group, or as a single row if no ``group_columns`` are given."""
    return (
        with_prediction_errors(scored)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("n"),
            F.avg("sq_error").alias("mse"),
            F.sqrt(F.avg("sq_error")).alias("rmse"),
            F.avg("abs_error").alias("mae"),
        )
    )


def rmse(scored: DataFrame) -> DataFrame:
    """Return a single row of ``n, mse, rmse``."""
    return compute_error_metrics(scored).drop("mae")


def build_accuracy_report(scored: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return the error histogram with overall metrics: ``bucket, label, n, n_test, mse, rmse``.

    Errors are rounded to nine decimals before bucketing, so 0.9999999999999998 counts as 1.
    """
    bucket_index = F.floor(
        round_to_nine_decimals(F.least("abs_error", F.lit(len(BUCKET_LABELS) - 1)))
    )
    buckets = (
        F.struct(
            F.lit(index + 1).alias("bucket"),
            F.lit(label).alias("label"),
            F.count_if(F.col("whole_stars") == index).alias("n"),
        )
        for index, label in enumerate(BUCKET_LABELS)
    )
    report = (
        with_prediction_errors(scored)
        .withColumn("whole_stars", bucket_index)
        .agg(
            F.array(*buckets).alias("buckets"),
            F.count("*").alias("n_test"),
            F.avg("sq_error").alias("mse"),
        )
        .select(F.inline("buckets"), "n_test", "mse", F.sqrt("mse").alias("rmse"))
    )
    return report if keep_empty else report.filter(F.col("n") > 0)


def error_histogram(scored: DataFrame) -> DataFrame:
    """Return ``bucket, label, n`` for each non-empty, whole-star bucket of absolute error."""
    return build_accuracy_report(scored).select("bucket", "label", "n")


def error_quantiles(
    scored: DataFrame, quantiles: Sequence[float], relative_error: float = 1e-4
) -> DataFrame:
    """Return approximate quantiles of the absolute error as ``quantile, n, abs_error``.

    Uses a mergeable sketch with a rank error of at most ``relative_error * n``.
    """
    sketch = F.percentile_approx(
        "abs_error", list(quantiles), math.ceil(1 / relative_error)
    )
    summary = with_prediction_errors(scored).agg(
        F.count("*").alias("n"), sketch.alias("errors")
    )
    return summary.select(
        "n", F.posexplode("errors").alias("place", "abs_error")
    ).select(F.lit(list(quantiles))[F.col("place")].alias("quantile"), "n", "abs_error")


def compute_ranking_metrics(
    recommendations: DataFrame, relevant: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Evaluate ``recommendations`` (``user_id, rank, item_id``) against distinct ``relevant`` pairs.

    Returns one row per cutoff: ``k, n_users, precision, recall, ndcg, n_items``. Every user with a
    relevant item is included, even without recommendations. ``n_items`` is the catalog coverage:
    the number of distinct items in any user's top ``k``.
    """
    ideal_dcg = F.lit(
        list(accumulate(1 / math.log2(n + 2) for n in range(max(cutoffs))))
    )
    user_hits = (
        relevant.join(recommendations, PAIR_KEY, "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_relevant"), F.collect_list("rank").alias("hit_ranks")
        )
    )

    def metrics_at_k(k: int) -> Column:
        hits = F.filter("hit_ranks", lambda rank: rank <= k)
        dcg = F.aggregate(
            hits, F.lit(0.0), lambda acc, rank: acc + 1 / F.log2(rank + 1)
        )
        max_hits = F.least(F.lit(k), "n_relevant").cast("int")
        return F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("n_users"),
            F.avg(F.size(hits) / k).alias("precision"),
            F.avg(F.size(hits) / F.col("n_relevant")).alias("recall"),
            F.avg(dcg / F.element_at(ideal_dcg, max_hits)).alias("ndcg"),
        )

    def coverage_at_k(k: int) -> Column:
        return F.struct(
            F.lit(k).alias("k"), F.count_if(F.col("rank") <= k).alias("n_items")
        )

    best_item_ranks = recommendations.groupBy("item_id").agg(
        F.min("rank").alias("rank")
    )
    return aggregate_to_rows(user_hits, [metrics_at_k(k) for k in cutoffs]).join(
        aggregate_to_rows(best_item_ranks, [coverage_at_k(k) for k in cutoffs]), "k"
    )


def compute_list_recall(recommendations: DataFrame, relevant: DataFrame) -> DataFrame:
    """Return recall over the distinct ``relevant`` pairs as one row of ``n_wanted, n_listed, recall``."""
    flagged = relevant.join(
        recommendations.select(*PAIR_KEY, F.lit(True).alias("is_listed")),
        PAIR_KEY,
        "left",
    )
    counts = flagged.agg(
        F.count("*").alias("n_wanted"), F.count("is_listed").alias("n_listed")
    )
    return counts.withColumn("recall", F.try_divide("n_listed", "n_wanted"))


def aggregate_to_rows(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Compute each struct of ``aggregates`` in a single pass, returning one row each even for empty input."""
    return df.agg(F.array(*aggregates).alias("summaries")).select(F.inline("summaries"))
