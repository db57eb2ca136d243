"""Shuffles and joins that pack large numbers of narrow rows into payloads for *buckets* of bounded size."""

from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starcast.functions.parcels import (
    PAYLOAD_SCHEMA,
    deal_batches,
    dealt_sums,
    joined_sums,
    looked_up,
)
from starcast.operators.joins import task_count
from starcast.sources.scratch import materialize

ROWS_PER_BUCKET = 1_000_000
# A key with more rows than this is *hot*, and is spread across buckets to avoid skew.
HOT_KEY_THRESHOLD = 100_000


def get_bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of buckets for ``n_rows`` rows, with one bucket per task."""
    return task_count(spark, n_rows, ROWS_PER_BUCKET)


def hash_bucket(n_buckets: int, *keys: str) -> Column:
    """Compute each row's bucket id by hashing ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the hot values of ``key``, which are few enough to broadcast."""
    counts = df.groupBy(key).count()
    return F.broadcast(
        materialize(counts.where(F.col("count") > HOT_KEY_THRESHOLD).select(key))
    )


def pack_rows(df: DataFrame) -> DataFrame:
    """Pack rows into payloads by ``bucket``. Packing works best when the first column has repeated values."""
    return df.mapInArrow(deal_batches, PAYLOAD_SCHEMA)


def group_by_bucket(payloads: DataFrame, n_buckets: int) -> GroupedData:
    """Repartition and group payloads by ``bucket``."""
    return payloads.repartitionById(n_buckets, "bucket").groupBy("bucket")


def packed_join(
    df: DataFrame, lookup: DataFrame, key: str, n_buckets: int
) -> DataFrame:
    """Left join and sort by ``key`` within each ``bucket``. Keys in ``lookup`` must be unique per bucket."""
    spark_schema = (
        df.join(lookup, [key, "bucket"], "left").drop("bucket").schema.toNullable()
    )
    arrow_schema = to_arrow_schema(spark_schema)
    cogrouped = group_by_bucket(pack_rows(df), n_buckets).cogroup(
        group_by_bucket(pack_rows(lookup), n_buckets)
    )
    return cogrouped.applyInArrow(
        lambda left, right: looked_up(left, right, key, arrow_schema), spark_schema
    )


def packed_lookup(
    df: DataFrame, lookup: DataFrame, key: str, count_column: str, n_buckets: int
) -> DataFrame:
    """Left join ``df`` to ``lookup``, which has one row per ``key`` with its ``df`` row count in ``count_column``.

    A hot key's lookup row is replicated to every bucket. Its ``df`` rows are spread by hash, so they should differ.
    """
    is_hot = F.col(count_column) > HOT_KEY_THRESHOLD
    key_bucket = hash_bucket(n_buckets, key)
    hot_keys = F.broadcast(
        lookup.where(is_hot).select(key, F.lit(True).alias("_is_heavy"))
    )
    bucket = F.when(F.col("_is_heavy"), hash_bucket(n_buckets, *df.columns)).otherwise(
        key_bucket
    )
    bucketed = (
        df.join(hot_keys, key, "left").withColumn("bucket", bucket).drop("_is_heavy")
    )
    lookup_buckets = F.when(
        is_hot, F.sequence(F.lit(0), F.lit(n_buckets - 1))
    ).otherwise(F.array(key_bucket))
    return packed_join(
        bucketed, lookup.withColumn("bucket", F.explode(lookup_buckets)), key, n_buckets
    )


def packed_join_sums(
    df: DataFrame, values: DataFrame, keys: list[str], n_buckets: int
) -> DataFrame:
    """Inner join the distinct rows of ``df`` to the non-key columns of ``values``, summed by ``keys``.

    Each task pre-aggregates before the shuffle, so hot keys cause little skew.
    """

    def pre_aggregate(side: DataFrame, sum_columns: list[str]) -> GroupedData:
        pack_batches = partial(
            deal_batches, deal=partial(dealt_sums, terms=sum_columns)
        )
        payloads = side.withColumn("bucket", hash_bucket(n_buckets, *keys)).mapInArrow(
            pack_batches, PAYLOAD_SCHEMA
        )
        return group_by_bucket(payloads, n_buckets)

    sum_columns = values.drop(*keys).columns
    spark_schema = df.join(values, keys).schema.toNullable()
    arrow_schema = to_arrow_schema(spark_schema)
    cogrouped = pre_aggregate(df, []).cogroup(pre_aggregate(values, sum_columns))
    return cogrouped.applyInArrow(
        lambda left, right: joined_sums(left, right, sum_columns, arrow_schema),
        spark_schema,
    )
