"""File-based jobs that read train and test CSVs and write sorted predictions and an accuracy report.

Each run atomically commits ``predictions`` (CSV), ``report`` and ``rejected`` as the next version of
the store at ``output_path``. A rerun replaces all three; an interrupted run leaves them unchanged.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs.ingestion import REJECTED, read_datasets
from starcast.operators.als import DEFAULT_SETTINGS, AlsSettings, als_fit, predict_als
from starcast.operators.evaluation import build_accuracy_report, join_ground_truth
from starcast.operators.fallbacks import DEFAULT_STARS
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import DEFAULT_NUM_NEIGHBORS, predict_item_cf
from starcast.operators.ratings import PAIR_KEY, get_latest_ratings
from starcast.operators.user_neighbors import predict_user_cf
from starcast.sources.csv_output import write_predictions
from starcast.sources.rating_files import get_accepted_lines, get_rejected_lines
from starcast.sources.scratch import materialize
from starcast.store import Store, Table

PREDICTIONS = "predictions"
REPORT = Table(
    "report",
    "bucket int, label string, n bigint, n_test bigint, mse double, rmse double",
)


@dataclass(frozen=True)
class JobResult:
    """Job outputs. ``scored`` has ``user_id, item_id, stars, prediction, source`` per accepted test line."""

    scored: DataFrame
    report: DataFrame
    rejected: DataFrame
    predictions_path: str

    def summary(self) -> str:
        """Format the report as one line per non-empty error bucket, followed by the RMSE."""
        buckets = sorted(self.report.collect())
        lines = [f"{bucket.label} {bucket.n}" for bucket in buckets]
        return "\n".join(
            [*lines, f"RMSE: {buckets[0].rmse if buckets else 'undefined'}"]
        )


def run_item_cf_job(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    k: int = DEFAULT_NUM_NEIGHBORS,
    mode: str = "diluted",
    default: float = DEFAULT_STARS,
    strict: bool = False,
    single_file: bool = False,
) -> JobResult:
    """Predict ratings for the test set with item-based collaborative filtering.

    Malformed lines go to the rejected table, or fail the job before training if ``strict`` is set.
    """

    def predict(test: DataFrame, ratings: DataFrame) -> DataFrame:
        return join_ground_truth(
            test, predict_item_cf(test, RatingMatrix.build(ratings), k, mode, default)
        )

    return _run_prediction_job(
        spark, predict, train_path, test_path, output_path, strict, single_file
    )


def run_user_cf_job(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    k: int = DEFAULT_NUM_NEIGHBORS,
    default: float = DEFAULT_STARS,
    strict: bool = False,
    single_file: bool = False,
    damping: float = 0.0,
) -> JobResult:
    """Predict ratings for the test set with user-based collaborative filtering.

    Malformed lines go to the rejected table, or fail the job before training if ``strict`` is set.
    """

    def predict(test: DataFrame, ratings: DataFrame) -> DataFrame:
        return join_ground_truth(
            test,
            predict_user_cf(test, RatingMatrix.build(ratings), k, default, damping),
        )

    return _run_prediction_job(
        spark, predict, train_path, test_path, output_path, strict, single_file
    )


def run_als_job(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    settings: AlsSettings = DEFAULT_SETTINGS,
    default: float = DEFAULT_STARS,
    strict: bool = False,
    single_file: bool = False,
) -> JobResult:
    """Predict ratings for the test set with ALS matrix factorization.

    Malformed lines go to the rejected table, or fail the job before training if ``strict`` is set.
    """

    def predict(test: DataFrame, ratings: DataFrame) -> DataFrame:
        return predict_als(test, als_fit(ratings, settings), default)

    return _run_prediction_job(
        spark, predict, train_path, test_path, output_path, strict, single_file
    )


def export_predictions(
    predictions: DataFrame, output_path: str, single_file: bool = False
) -> str:
    """Publish predictions as sorted CSV, replacing any previous ones, and return the output directory."""
    store = Store(predictions.sparkSession, output_path)
    with store.commit() as commit:
        write_predictions(
            materialize(predictions), commit.new_folder(PREDICTIONS), single_file
        )
    return store.folder(PREDICTIONS)


def _run_prediction_job(
    spark: SparkSession,
    predict: Callable[[DataFrame, DataFrame], DataFrame],
    train_path: str,
    test_path: str,
    output_path: str,
    strict: bool,
    single_file: bool,
) -> JobResult:
    lines = read_datasets(spark, {"train": train_path, "test": test_path}, strict)
    train, test = (
        get_accepted_lines(lines.filter(lines.dataset == name)).select(
            *PAIR_KEY, "stars", "seq"
        )
        for name in ("train", "test")
    )
    scored = materialize(predict(test, get_latest_ratings(train)))

    store = Store(spark, output_path)
    with store.commit() as commit:
        write_predictions(scored, commit.new_folder(PREDICTIONS), single_file)
        commit.replace(REPORT, build_accuracy_report(scored))
        commit.replace(REJECTED, get_rejected_lines(lines))
    return JobResult(
        scored.drop("seq"),
        store.read(REPORT),
        store.read(REJECTED),
        store.folder(PREDICTIONS),
    )
