"""Prepare model inputs: train and test files from a review dump, and integer-encoded ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.ids import decode_ids, encode_ids, id_dictionary
from starcast.operators.ratings import PAIR_KEY, get_latest_ratings
from starcast.operators.subsets import filter_most_active, split_ratings
from starcast.sources.csv_output import read_csv_output, write_ratings
from starcast.sources.scratch import materialize
from starcast.store import Store, Table

SUBSET_SIZE = 30_000

CODED_RATINGS = Table(
    "coded_ratings",
    "dataset string, seq bigint, user_code bigint, item_code bigint, stars double",
)
CODES = Table("dictionary", "role string, id string, code bigint")


def prepare_train_test_files(
    reviews: DataFrame,
    output_path: str,
    n_users: int = SUBSET_SIZE,
    n_items: int = SUBSET_SIZE,
    test_fraction: float = 0.1,
) -> DataFrame:
    """Filter reviews to the most active users and items, split them, and publish two CSV folders.

    The outputs are named ``train`` and ``test`` and are replaced in one commit. Returns ``user_id,
    item_id, stars, split`` as read back from the files.
    """
    spark = reviews.sparkSession
    ratings = get_latest_ratings(reviews, "review_id").select(*PAIR_KEY, "stars")
    split = materialize(
        split_ratings(filter_most_active(ratings, n_users, n_items), test_fraction)
    )
    store = Store(spark, output_path)
    with store.commit() as commit:
        write_ratings(split.filter("NOT is_test"), commit.new_folder("train"))
        write_ratings(split.filter("is_test"), commit.new_folder("test"))
    train, test = (
        read_csv_output(spark, store.folder(name), "stars").select(
            *PAIR_KEY, "stars", F.lit(name).alias("split")
        )
        for name in ("train", "test")
    )
    return train.union(test)


def encode_ratings(train: DataFrame, test: DataFrame, output_path: str) -> DataFrame:
    """Publish valid rows to ``CODED_RATINGS`` and their id dictionary to ``CODES``; return the encoded rows.

    Nothing is published unless the written rows decode to exactly the original ids.
    """
    rows = train.withColumn("dataset", F.lit("train")).unionByName(
        test.withColumn("dataset", F.lit("test"))
    )
    store = Store(train.sparkSession, output_path)
    with store.commit() as commit:
        commit.replace(CODES, id_dictionary(train, test))
        commit.replace(CODED_RATINGS, encode_ids(rows, commit.read(CODES)))
        decoded = decode_ids(commit.read(CODED_RATINGS), commit.read(CODES))
        original, restored = (
            df.select("dataset", "seq", F.struct(*PAIR_KEY).alias(name))
            for name, df in (("original", rows), ("restored", decoded))
        )
        joined = original.join(restored, ["dataset", "seq"], "full")
        if n_mismatches := joined.filter("NOT original <=> restored").count():
            raise RuntimeError(
                f"{n_mismatches} coded ratings do not decode to their original ids"
            )
    return store.read(CODED_RATINGS)
