"""Command-line interface. Run with ``python -m starcast <command> ...`` or through ``spark-submit``."""

import argparse
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from starcast.functions.validity import has_ids
from starcast.functions.weights import MODES
from starcast.jobs import ingestion, preparation, rating_jobs, segmentation
from starcast.jobs.erasure import MaintainedStatistics
from starcast.jobs.recommendation import LISTS, run_implicit_job
from starcast.jobs.saved_models import load_model, save_model
from starcast.operators.als import AlsSettings, als_fit, predict_als
from starcast.operators.fallbacks import DEFAULT_STARS
from starcast.operators.implicit import ImplicitSettings
from starcast.operators.neighbors import DEFAULT_NUM_NEIGHBORS
from starcast.operators.ratings import distinct_pairs, get_latest_ratings
from starcast.session import build_session
from starcast.sources.rating_files import MalformedLineError, read_ratings
from starcast.sources.tables import REVIEW_SCHEMA
from starcast.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its results or output location."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(), args)
    except MalformedLineError as error:
        raise SystemExit(f"malformed input: {error}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starcast", description="Predict star ratings on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, run, *parents, **paths: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        subparser.set_defaults(run=run)
        for arg_name, help_text in paths.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    read_options, write_options, als_options = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    read_options.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )
    write_options.add_argument(
        "--single-file", action="store_true", help="write one prediction file"
    )
    write_options.add_argument(
        "--default", type=float, default=DEFAULT_STARS, help="stars if nothing is known"
    )
    for setting in fields(AlsSettings):
        als_options.add_argument(
            f"--{setting.name}", type=setting.type, default=setting.default
        )

    csv_help = "CSV file, folder or pattern"
    output_help = "folder to publish the results in"
    job_paths = {"train": csv_help, "test": csv_help, "output": output_help}

    item_cf = add_command(
        "item-cf", _cmd_item_cf, read_options, write_options, **job_paths
    )
    item_cf.add_argument("--neighbors", type=int, default=DEFAULT_NUM_NEIGHBORS)
    item_cf.add_argument(
        "--mode", choices=MODES, default=MODES[0], help="how two items are weighed"
    )
    user_cf = add_command(
        "user-cf", _cmd_user_cf, read_options, write_options, **job_paths
    )
    user_cf.add_argument("--neighbors", type=int, default=DEFAULT_NUM_NEIGHBORS)
    user_cf.add_argument(
        "--damping",
        type=float,
        default=0.0,
        help="weight that pulls to the user's mean",
    )
    add_command("als", _cmd_als, read_options, write_options, als_options, **job_paths)
    recommend = add_command(
        "recommend", _cmd_recommend, read_options, als_options, **job_paths
    )
    recommend.add_argument(
        "--confidence", type=float, default=ImplicitSettings.confidence
    )
    recommend.add_argument("--items", type=int, default=10, help="length of each list")

    store_help = "folder of the stored ratings, means and item weights"
    add_command("index", _cmd_index, read_options, train=csv_help, store=store_help)
    erase = add_command(
        "erase", _cmd_erase, store=store_help, users="Parquet table with user_id"
    )
    erase.add_argument(
        "--purge",
        action="store_true",
        help="rewrite the files and list those to expire",
    )

    prepare = add_command(
        "prepare", _cmd_prepare, reviews="Parquet review dump", output=output_help
    )
    prepare.add_argument("--users", type=int, default=preparation.SUBSET_SIZE)
    prepare.add_argument("--items", type=int, default=preparation.SUBSET_SIZE)
    prepare.add_argument("--test-fraction", type=float, default=0.1)

    add_command("validate", _cmd_validate, read_options, files=csv_help)
    add_command(
        "train",
        _cmd_train,
        read_options,
        als_options,
        train=csv_help,
        model="folder to save the model in",
    )
    model_help = "folder of a saved model"
    pairs_help = "Parquet table with user_id and item_id"
    add_command(
        "score",
        _cmd_score,
        write_options,
        model=model_help,
        pairs=pairs_help,
        output=output_help,
    )
    segment = add_command(
        "segment",
        _cmd_segment,
        read_options,
        model=model_help,
        train=csv_help,
        output=output_help,
    )
    segment.add_argument(
        "--segments", type=int, default=segmentation.DEFAULT_NUM_SEGMENTS
    )
    return parser


def _cmd_item_cf(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict a test file with the item-neighborhood model and report its accuracy."""
    _run_job(rating_jobs.run_item_cf_job, spark, args, k=args.neighbors, mode=args.mode)


def _cmd_user_cf(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict a test file with the user-neighborhood model and report its accuracy."""
    _run_job(
        rating_jobs.run_user_cf_job, spark, args, k=args.neighbors, damping=args.damping
    )


def _cmd_als(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict a test file with the factor model and report its accuracy."""
    _run_job(rating_jobs.run_als_job, spark, args, settings=_settings(args))


def _cmd_recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """List new items for every user from who rated what, and compare the lists with popularity."""
    train, test = (
        read_ratings(spark, path, args.strict) for path in (args.train, args.test)
    )
    settings = _settings(args, ImplicitSettings)
    print(run_implicit_job(train, test, args.output, settings, args.items).summary())
    if (store := Store(spark, args.output)).holds(LISTS):
        print(f"lists: {store.folder(LISTS.name)}")


def _cmd_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store ratings with their means and item weights, unless that was done before."""
    ratings = get_latest_ratings(read_ratings(spark, args.train, args.strict))
    print(
        f"version: {MaintainedStatistics(spark, args.store).initialize(ratings).store.version}"
    )


def _cmd_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take users out of the stored ratings, means and item weights, as if they had never rated."""
    stats = MaintainedStatistics(spark, args.store).erase(
        spark.read.parquet(args.users)
    )
    for folder in stats.purge() if args.purge else ():
        print(f"expire: {folder}")
    print(f"version: {stats.store.version}")


def _cmd_prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cut a review dump down and split it into train and test files."""
    reviews = spark.read.schema(REVIEW_SCHEMA).parquet(args.reviews)
    preparation.prepare_train_test_files(
        reviews, args.output, args.users, args.items, args.test_fraction
    )
    for name in ("train", "test"):
        print(f"{name}: {Store(spark, args.output).folder(name)}")


def _cmd_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count each file's lines by what is wrong with them."""
    report = ingestion.validate_files(spark, {"files": args.files}, args.strict)
    for row in report.orderBy("file_name", "first_line_no").toLocalIterator():
        print(
            f"{row.file_name}: {row.n_lines} {row.status}, first at line {row.first_line_no}"
        )


def _cmd_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the factor model and save it."""
    ratings = get_latest_ratings(read_ratings(spark, args.train, args.strict))
    save_model(als_fit(ratings, _settings(args)), args.model)
    print(f"model: {args.model}")


def _cmd_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict user-item pairs from a saved factor model alone."""
    pairs = distinct_pairs(spark.read.parquet(args.pairs).filter(has_ids()))
    predictions = predict_als(pairs, load_model(spark, args.model), args.default)
    print(
        f"predictions: {rating_jobs.export_predictions(predictions, args.output, args.single_file)}"
    )


def _cmd_segment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Divide the users of a saved factor model into segments of similar taste, with their favorite items."""
    ratings = get_latest_ratings(read_ratings(spark, args.train, args.strict))
    model = load_model(spark, args.model)
    store = segmentation.run_segmentation_job(
        model, ratings, args.output, args.segments
    )
    for table in filter(
        store.holds, (segmentation.MEMBERS, segmentation.FAVORITE_ITEMS)
    ):
        print(f"{table.name}: {store.folder(table.name)}")


def _run_job(
    job, spark: SparkSession, args: argparse.Namespace, **model_options
) -> None:
    common_options = {
        name: getattr(args, name) for name in ("default", "strict", "single_file")
    }
    result = job(
        spark, args.train, args.test, args.output, **common_options, **model_options
    )
    print(result.summary())
    print(f"rejected lines: {result.rejected.count()}")
    print(f"predictions: {result.predictions_path}")


def _settings(
    args: argparse.Namespace, kind: type[AlsSettings] = AlsSettings
) -> AlsSettings:
    return kind(
        **{setting.name: getattr(args, setting.name) for setting in fields(kind)}
    )
