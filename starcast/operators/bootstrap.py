"""Bootstrap estimates of the sampling uncertainty in holdout metrics.

A user's errors are correlated, so users are resampled rather than rows (Efron and Tibshirani, "An
Introduction to the Bootstrap", 1993). Each user's rows are first aggregated into a few sums. Every
resample draws exactly as many users as the input has, and all resamples are computed in one pass.
"""

import math
from collections.abc import Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.linear_algebra import to_matrix, to_vectors
from starcast.functions.resampling import BootstrapResamples
from starcast.operators.evaluation import checked_error, aggregate_to_rows
from starcast.operators.joins import task_count
from starcast.operators.ordering import with_global_row_number
from starcast.sources.scratch import materialize_and_measure

RESAMPLES = 10_000
ROWS_PER_BLOCK = 4_096
BLOCKS_PER_TASK = 40


def bootstrap_rmse_diff_intervals(
    scored: DataFrame,
    predictors: Mapping[str, Column],
    confidence: float = 0.95,
    n_resamples: int = RESAMPLES,
    seed: int = 42,
) -> DataFrame:
    """Return ``predictor, rival, n, n_users, rmse, rival_rmse, gap_low, gap_high`` per pair of ``predictors``.

    ``scored`` must have ``user_id``, ``stars`` and the predictors' input columns. ``predictor`` is the
    name that sorts first. ``gap_low`` and ``gap_high`` bound the percentile interval of ``rmse - rival_rmse``
    at the given ``confidence``, so an interval below 0 means that ``predictor`` is significantly better.
    All predictors are evaluated on the same user resamples. Empty input gives an empty result.
    """
    if len(predictors) < 2 or not 0 < confidence < 1 or n_resamples < 1:
        raise ValueError(
            "need two predictors, a level between 0 and 1, and at least one resample"
        )
    indices = {name: i for i, name in enumerate(sorted(predictors), start=1)}
    squared_error_sums = (
        F.sum(checked_error(predictors[name]) ** 2) for name in indices
    )
    user_sums, metrics = materialize_and_measure(
        scored.groupBy("user_id").agg(
            F.array(F.count("*").cast("double"), *squared_error_sums).alias("sums")
        ),
        n_users=F.count("*"),
        sums=_sum_elementwise(len(indices) + 1),
    )
    resampled = bootstrap_sums(
        user_sums, "user_id", metrics["n_users"], len(indices) + 1, n_resamples, seed
    )

    def rmse(sums: Column, name: str) -> Column:
        return F.sqrt(sums[indices[name]] / sums[0])

    def compare(predictor: str, baseline: str) -> Column:
        totals = F.lit(metrics["sums"]).cast("array<double>")
        rmse_diff = rmse(F.col("sums"), predictor) - rmse(F.col("sums"), baseline)
        return F.struct(
            F.lit(predictor).alias("predictor"),
            F.lit(baseline).alias("rival"),
            totals[0].cast("bigint").alias("n"),
            F.lit(metrics["n_users"]).cast("bigint").alias("n_users"),
            rmse(totals, predictor).alias("rmse"),
            rmse(totals, baseline).alias("rival_rmse"),
            F.percentile(rmse_diff, (1 - confidence) / 2).alias("gap_low"),
            F.percentile(rmse_diff, (1 + confidence) / 2).alias("gap_high"),
        )

    return aggregate_to_rows(
        resampled, [compare(*pair) for pair in combinations(indices, 2)]
    ).filter("n_users > 0")


def bootstrap_sums(
    df: DataFrame, key: str, n_rows: int, width: int, n_resamples: int, seed: int
) -> DataFrame:
    """Return ``resample, sums``: the element-wise total of ``sums`` over ``n_rows`` draws with replacement.

    ``df`` must have ``n_rows`` rows with a unique ``key`` and arrays of length ``width``. Sampling
    depends on the keys and the seed, not on partitioning.
    """
    resamples = BootstrapResamples(n_resamples, n_rows, ROWS_PER_BLOCK, seed)

    def resample_block(block: pa.Table) -> pa.Table:
        sums = resamples.sums_in(
            block["block"][0].as_py(), to_matrix(block.sort_by("place")["sums"], width)
        )
        return pa.table({"resample": np.arange(n_resamples), "sums": to_vectors(sums)})

    numbered = with_global_row_number(df, [key], "place")
    blocks = numbered.selectExpr(
        "place", "sums", f"int((place - 1) DIV {ROWS_PER_BLOCK}) AS block"
    )
    # Set the partition count explicitly: Spark would size this compute-heavy stage by its small input.
    n_tasks = task_count(
        df.sparkSession, math.ceil(n_rows / ROWS_PER_BLOCK), BLOCKS_PER_TASK
    )
    partial_sums = blocks.repartitionById(n_tasks, "block").groupBy("block")
    partial_sums = partial_sums.applyInArrow(
        resample_block, "resample bigint, sums array<double>"
    )
    return partial_sums.groupBy("resample").agg(_sum_elementwise(width).alias("sums"))


def _sum_elementwise(width: int) -> Column:
    return F.array(*(F.sum(F.col("sums")[i]) for i in range(width)))
