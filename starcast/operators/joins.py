"""Joins that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.session import get_memory_per_core
from starcast.sources.scratch import materialize

TILE_SIDE = 1_000
ROWS_PER_TASK = 4_000_000
MAX_TASKS = 200_000
MAX_STRIPES = 10_000
MAX_SALTED_KEYS = 10_000
MAX_BROADCAST_ROWS = 2_000_000
MAX_PUSHDOWN_VALUES = 500
ROWS_PER_PASS = 20_000_000
MAX_PASSES = 8

_HASHED_ROW_BYTES = 128
_ID_BYTES_PER_ROW = 16


def task_count(
    spark: SparkSession, rows: float, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a task count for ``rows`` rows that bounds task size and uses the available cores.

    Parallelism is limited for small inputs, to avoid tasks below about 1/40 of ``rows_per_task``.
    """
    min_tasks = min(
        math.ceil(40 * rows / rows_per_task), spark.sparkContext.defaultParallelism
    )
    return max(min(math.ceil(rows / rows_per_task), MAX_TASKS), min_tasks, 1)


def get_join_task_count(
    spark: SparkSession, rows: float, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return :func:`task_count` for a join input, but at least the session's shuffle partition count.

    With fewer, Spark would add partitions itself and then stop splitting hot keys in upstream lookups.
    """
    return max(task_count(spark, rows, rows_per_task), _get_shuffle_partitions(spark))


def get_shuffle_pass_count(rows: float) -> int:
    """Return the number of passes for shuffling ``rows`` rows, with one pass's files on disk at a time.

    Every pass rescans the input, so the count is capped at ``MAX_PASSES`` and passes get larger instead.
    """
    return min(max(math.ceil(rows / ROWS_PER_PASS), 1), MAX_PASSES)


def build_partition_filters(column: str, n: int) -> list[Column]:
    """Return ``n`` predicates that hash-partition ``column``, so each value matches exactly one."""
    bucket = F.pmod(F.xxhash64(F.lit("share"), column), F.lit(n))
    return [bucket == index for index in range(n)] if n > 1 else [F.lit(True)]


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with one row per key.

    Spark broadcasts ``table`` if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if both sides come directly from a shuffle and no downstream step
    relies on the join's partitioning. Adding a temporary join column derived from the key ensures both.
    The column is nearly constant, so it compresses to almost nothing. If the session's configuration
    prevents skew detection, hot keys are counted and salted instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if _is_skew_join_supported(rows.sparkSession):
        rows, table = (
            side.withColumn("_salt", F.hash(*keys) == 0) for side in (rows, table)
        )
    else:
        rows, table = _salt_hot_keys(materialize(rows), table, keys)
    return rows.join(table, ["_salt", *keys], how).drop("_salt")


def hint_hash_join_if_fits(table: DataFrame, max_rows: float) -> DataFrame:
    """Hint a shuffled hash join for a narrow lookup ``table`` if each partition safely fits in memory."""
    spark = table.sparkSession
    partition_bytes = max_rows * _HASHED_ROW_BYTES / _get_shuffle_partitions(spark)
    # AQE may coalesce small partitions, up to about ROWS_PER_TASK narrow rows.
    coalesced_bytes = (
        min(max_rows / spark.sparkContext.defaultParallelism, ROWS_PER_TASK)
        * _HASHED_ROW_BYTES
    )
    fits_in_memory = (
        max(partition_bytes, coalesced_bytes) <= get_memory_per_core(spark) / 3
    )
    return table.hint("shuffle_hash") if fits_in_memory else table


def broadcast_if_few_rows(table: DataFrame, n_rows: int) -> DataFrame:
    """Mark a narrow, numeric ``table`` for broadcast if ``n_rows`` is within the broadcast limit."""
    return F.broadcast(table) if n_rows <= MAX_BROADCAST_ROWS else table


def broadcast_if_small(table: DataFrame, id_column: str) -> DataFrame:
    """Like :func:`broadcast_if_few_rows` for a materialized table, weighting rows by string id length."""
    return F.broadcast(table) if is_broadcastable(table, id_column) else table


def is_broadcastable(table: DataFrame, id_column: str) -> bool:
    """Return whether :func:`broadcast_if_small` would broadcast ``table``."""
    size = table.agg(
        F.sum(F.ceil(F.octet_length(id_column) / _ID_BYTES_PER_ROW))
    ).first()[0]
    return (size or 0) <= MAX_BROADCAST_ROWS


def filter_by_keys(
    table: DataFrame, few: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows of a large ``table`` whose keys occur in ``few``.

    Most joins from a small DataFrame would shuffle the whole table. This semi-join only scans it, as
    long as ``few`` is small enough to broadcast, so a subsequent join shuffles only the matching rows.
    """
    return lookup_join(table, few.select(on).distinct(), on, "left_semi").select(
        table.columns
    )


def build_pushdown_filter(few: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate that matches every non-null value of ``column`` in ``few``.

    Uses an IN list for up to ``MAX_PUSHDOWN_VALUES`` distinct values, and a min/max range otherwise.
    """
    values = few.select(column).filter(F.isnotnull(column))
    distinct_values = [
        value for (value,) in values.distinct().limit(MAX_PUSHDOWN_VALUES + 1).collect()
    ]
    if len(distinct_values) <= MAX_PUSHDOWN_VALUES:
        return F.col(column).isin(distinct_values)
    return F.col(column).between(*values.agg(F.min(column), F.max(column)).first())


def stripes(size: Column, rows_per_stripe: Column | int | None = None) -> Column:
    """Return the number of stripes (salt buckets) for a key with ``size`` rows on one side of a join."""
    rows_per_stripe = TILE_SIDE if rows_per_stripe is None else rows_per_stripe
    return F.least(F.ceil(size / rows_per_stripe), F.lit(MAX_STRIPES)).cast("int")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_stripes: Column,
    right_stripes: Column,
    rows: float,
) -> DataFrame:
    """Inner join with both sides salted, splitting each key's matches into a grid of independent tiles.

    Each row is hashed to one stripe of its own side and replicated to every stripe of the other, so
    any two rows with the same key match in exactly one tile. The stripe counts must be computable on
    both sides and be the same for all rows of a key. ``rows`` is the estimated workload; it sets the
    partition count, because Spark would size the stage by its much smaller input.
    """

    def assign_tiles(
        df: DataFrame,
        salt_column: str,
        n_salts: Column,
        replica_column: str,
        n_replicas: Column,
    ):
        tiled = df.select(
            "*",
            F.pmod(F.hash(*df.columns), n_salts).alias(salt_column),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(replica_column),
        )
        return tiled.repartition(get_join_task_count(df.sparkSession, rows), *tile_keys)

    tile_keys = [*on, "_row", "_column"]
    left = assign_tiles(left, "_row", left_stripes, "_column", right_stripes)
    right = assign_tiles(right, "_column", right_stripes, "_row", left_stripes)
    return left.join(right.hint("merge"), tile_keys).drop("_row", "_column")


def fan_out_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides. Each side is read twice.

    A first pass counts rows per key, and keys that would overload a task are tiled. AQE cannot
    do this, since it sees only the size of a join's input and not of its output.
    """
    keys = [on] if isinstance(on, str) else list(on)
    tagged_keys = left.selectExpr(*keys, "1D AS _n_left", "0D AS _n_right")
    tagged_keys = tagged_keys.union(right.selectExpr(*keys, "0D", "1D"))
    key_counts = (
        tagged_keys.groupBy(keys).sum("_n_left", "_n_right").toDF(*tagged_keys.columns)
    )
    n_left = F.col("_n_left")
    n_right = F.col("_n_right")
    key_cost = n_left * n_right + n_left + n_right
    is_hot = key_cost > TILE_SIDE**2
    total_cost, n_hot_keys = key_counts.agg(F.sum(key_cost), F.count_if(is_hot)).first()
    if not n_hot_keys:
        return tiled_join(left, right, keys, F.lit(1), F.lit(1), total_cost or 0)

    def get_stripe_count(size: Column, other_size: Column) -> Column:
        return stripes(
            size + 1, TILE_SIDE**2 / F.least(other_size + 1, F.lit(TILE_SIDE))
        )

    grid_shape = {
        "_rows": get_stripe_count(n_left, n_right),
        "_columns": get_stripe_count(n_right, n_left),
    }
    hot_key_grids = materialize(
        key_counts.filter(is_hot).withColumns(grid_shape).select(*keys, *grid_shape)
    )
    stripe_counts = (F.coalesce(name, F.lit(1)) for name in grid_shape)
    left = lookup_join(left, hot_key_grids, keys)
    right = lookup_join(right, hot_key_grids, keys)
    return tiled_join(left, right, keys, *stripe_counts, total_cost).drop(*grid_shape)


def _is_skew_join_supported(spark: SparkSession) -> bool:
    """Return whether AQE skew joins are enabled and shuffles report accurate, not averaged, block sizes."""
    get_conf = spark.conf.get
    required_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    if any(get_conf(name).lower() != "true" for name in required_flags):
        return False
    if float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0:
        return True
    max_accurate_partitions = int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    return _get_shuffle_partitions(spark) <= max_accurate_partitions


def _get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in materialized ``rows``, and replicate their ``table`` rows for each ``_salt``.

    Only the most frequent keys are salted, which bounds the broadcast size. Any other key holds less
    than ``1 / MAX_SALTED_KEYS`` of the rows and is joined unsalted.
    """
    counts = (
        rows.groupBy(keys)
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > TILE_SIDE**2)
    )
    hot_keys = counts.orderBy(F.desc("_size")).limit(MAX_SALTED_KEYS)
    salt_counts = F.broadcast(
        materialize(hot_keys.withColumn("_size", stripes(F.col("_size"), TILE_SIDE**2)))
    )
    n_salts = F.coalesce("_size", F.lit(1))
    # Row ids from a file scan are deterministic across task retries.
    row_salt = F.pmod(F.hash(F.monotonically_increasing_id()), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return (
        rows.join(salt_counts, keys, "left")
        .withColumn("_salt", row_salt)
        .drop("_size"),
        table.join(salt_counts, keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_size"),
    )
