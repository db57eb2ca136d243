"""Jobs that read or write CSV files.

A dataset stores its rating files as tables of raw lines, so these queries restore the files first.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs import ingestion, preparation, rating_jobs
from starcast.operators.concurrency import run_concurrently
from starcast.operators.ordering import with_global_row_number
from starcast.operators.ratings import PAIR_KEY
from starcast.plans import baselines
from starcast.plans.inputs import resolve_work_dir
from starcast.sources import csv_output, rating_files
from starcast.sources.scratch import new_scratch_path
from starcast.sources.tables import read_table


def item_cf_rating_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run item CF on the CSV files, write sorted predictions and a report, and return the scored rows."""
    train_dir, test_dir = restore_files(spark, data_dir, "train", "test").values()
    return rating_jobs.run_item_cf_job(
        spark, train_dir, test_dir, resolve_work_dir(spark, work_dir)
    ).scored


def user_cf_rating_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run user CF on the CSV files, write sorted predictions and a report, and return the scored rows."""
    train_dir, test_dir = restore_files(spark, data_dir, "train", "test").values()
    return rating_jobs.run_user_cf_job(
        spark, train_dir, test_dir, resolve_work_dir(spark, work_dir)
    ).scored


def als_rating_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run ALS on the CSV files, write sorted predictions and a report, and return the scored rows."""
    train_dir, test_dir = restore_files(spark, data_dir, "train", "test").values()
    return rating_jobs.run_als_job(
        spark, train_dir, test_dir, resolve_work_dir(spark, work_dir)
    ).scored


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ratings from the training files, with each row's source file and line number."""
    train_dir = restore_files(spark, data_dir, "train")["train"]
    return rating_files.read_ratings(spark, train_dir, strict=False).select(
        *PAIR_KEY, "stars", "seq.*"
    )


def validate_rating_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the line count and first line number for each file and validation status."""
    return ingestion.validate_files(
        spark, restore_files(spark, data_dir, "train", "test"), strict
    )


def ingest_rating_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the training and test files into a typed table, quarantining invalid lines."""
    input_dirs = restore_files(spark, data_dir, "train", "test")
    return ingestion.ingest_files(spark, input_dirs, resolve_work_dir(spark, work_dir))


def prepare_train_test_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Subset the reviews to 30,000 users and items, split 90/10, and write training and test files."""
    reviews = read_table(spark, data_dir, "reviews")
    return preparation.prepare_train_test_files(
        reviews, resolve_work_dir(spark, work_dir)
    )


def sort_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean baseline predictions in output file order."""
    return csv_output.sort_predictions(baselines.predict_mean_baseline(spark, data_dir))


def export_sorted_predictions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the mean baseline predictions as sorted CSV and read them back with global row numbers."""
    predictions = baselines.score_test_rows(spark, data_dir)
    output_dir = rating_jobs.export_predictions(
        predictions, resolve_work_dir(spark, work_dir), single_file
    )
    lines = csv_output.read_csv_output(spark, output_dir, "prediction")
    return with_global_row_number(lines, ["file", "place"], "position").select(
        "position", *PAIR_KEY, "prediction"
    )


def restore_files(spark: SparkSession, data_dir: str, *datasets: str) -> dict[str, str]:
    """Restore files from each ``<dataset>_lines`` table and return a dataset-to-directory mapping."""
    restore_tasks = (
        partial(
            ingestion.restore_files,
            read_table(spark, data_dir, f"{dataset}_lines"),
            new_scratch_path(spark, dataset),
        )
        for dataset in datasets
    )
    return dict(zip(datasets, run_concurrently(spark, restore_tasks)))
