"""Skew-tolerant window functions: ranks and running values over groups of any size.

A plain window sends a whole group to one task. Here rows are first range-partitioned into chunks of
similar size, so a large group spans many. Windows run within each chunk and are combined with a
carry-over value from the group's earlier chunks. Only the first group of a chunk can have started
earlier, so the carry-over table has at most one row per chunk and is safe to broadcast.

``keys`` must not be null, and ``order`` should be unique within a group.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.sources.scratch import materialize, materialize_and_measure

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row number in these low bits and the partition id above them.
_ROW_BITS = 33


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **terms: Column
) -> DataFrame:
    """Add a per-group running sum for each of ``terms``, up to and including the current row."""
    chunks, n_chunks = _split_into_chunks(rows, keys, order)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = chunks.groupBy(*keys, "_chunk").agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    carry_expr = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in terms)
    )
    carry_expr = F.when(F.count("*").over(preceding_window) > 0, carry_expr)
    running_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: F.sum(term).over(running_window)
        + F.coalesce(F.col("_carried")[name], F.lit(0))
        for name, term in terms.items()
    }
    joined = _with_carry(chunks, n_chunks, keys, totals, carry_expr)
    return joined.withColumns(sums).drop("_chunk", "_carried")


def with_group_row_number(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, name: str = "rank"
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return with_running_sums(rows, keys, order, **{name: F.lit(1)})


def with_global_row_number(rows: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add a 1-based bigint row number across the whole table, using a single shuffle."""
    sorted_rows = materialize(
        rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    )
    chunk_expr = f"int(shiftright(_place, {_ROW_BITS}))"
    offset_expr = f"_place % {2**_ROW_BITS}"
    chunk_sizes = dict(sorted_rows.groupBy(F.expr(chunk_expr)).count().collect())
    chunk_starts = accumulate(
        (chunk_sizes.get(i, 0) for i in range(max(chunk_sizes, default=0))), initial=1
    )
    row_number = F.expr(
        f"array({', '.join(map(str, chunk_starts))})[{chunk_expr}] + {offset_expr}"
    )
    return sorted_rows.withColumn(name, row_number).drop("_place")


def with_lag(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the value of ``column`` in the group's preceding row, by ascending ``order``."""
    chunks, n_chunks = _split_into_chunks(rows, keys, order)
    last_values = chunks.groupBy(*keys, "_chunk").agg(
        F.max_by(column, F.struct(*order)).alias(column)
    )
    carry_expr = F.lag(column).over(Window.partitionBy(*keys).orderBy("_chunk"))
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    previous = F.when(
        F.row_number().over(chunk_window) == 1, F.col("_carried")
    ).otherwise(F.lag(column).over(chunk_window))
    joined = _with_carry(chunks, n_chunks, keys, last_values, carry_expr)
    return joined.withColumn(name, previous).drop("_chunk", "_carried")


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Keep each group's first ``k`` rows and add their 1-based ``rank``.

    For small ``k``, Spark applies a window group limit before the shuffle, so no task sees a whole group.
    That optimization does not apply to large ``k``, so rows are ranked in chunks instead.
    """
    if k <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = rows.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        rows = with_group_row_number(rows, keys, order)
    return rows.filter(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def _split_into_chunks(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> tuple[DataFrame, int]:
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_chunk", F.spark_partition_id()
    )
    chunks, metrics = materialize_and_measure(partitioned, last=F.max("_chunk"))
    return chunks, (metrics["last"] or 0) + 1


def _with_carry(
    chunks: DataFrame,
    n_chunks: int,
    keys: Sequence[str],
    summaries: DataFrame,
    carry_expr: Column,
) -> DataFrame:
    """Repartition to one chunk per task and add ``carry_expr``, evaluated over the per-chunk ``summaries``."""
    carry = summaries.select(*keys, "_chunk", carry_expr.alias("_carried"))
    carry = carry.filter(F.col("_carried").isNotNull())
    joined = chunks.repartitionById(n_chunks, "_chunk").join(
        F.broadcast(carry), [*keys, "_chunk"], "left"
    )
    return joined.select(*chunks.columns, "_carried")
