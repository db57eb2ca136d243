"""Apply each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.operators.joins import build_pushdown_filter, filter_by_keys
from starcast.sources.scratch import materialize, scratch_scope
from starcast.store import Commit, Store, Table


def start_stream(
    stream: DataFrame,
    store: Store,
    merge_batch: Callable[[DataFrame, Commit], None],
    trigger_interval: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Call ``merge_batch(batch, commit)`` for each micro-batch after dropping its exact duplicates.

    The query processes the available data and stops, or keeps running if ``trigger_interval`` is set.
    Spark replays interrupted batches. The query and batch IDs are committed atomically with the
    batch's writes, so a replay is applied only if the batch was not already committed.

    ``prepare`` replaces the default deduplication. It must return a DataFrame in the store's session,
    since the stream's session may have adaptive query execution disabled.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        progress = {"query": query_id, "batch": batch_id}
        if store.notes.get("progress") == progress:
            return
        with scratch_scope(store.spark), store.commit(progress=progress) as commit:
            prepared_batch = (
                prepare(batch)
                if prepare
                else materialize(batch.distinct(), store.spark)
            )
            merge_batch(prepared_batch, commit)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", get_checkpoint_folder(store))
        .trigger(**trigger)
        .start()
    )


def get_checkpoint_folder(store: Store) -> str:
    """Return the checkpoint location (offsets and state) of the stream that writes to ``store``."""
    return f"{store.root}/_checkpoint"


def pin_settings(store: Store, **settings: float) -> None:
    """Record the settings that a stream's stored results depend on, and reject changes on restart."""
    stored_settings = {
        name: store.notes.get(name, value) for name, value in settings.items()
    }
    if stored_settings != settings:
        raise ValueError(
            f"{store.root} was started with {stored_settings}; use a new path for {settings}"
        )
    store.note(**settings)


def drop_seen_ids(batch: DataFrame, seen_ids: DataFrame, id_column: str) -> DataFrame:
    """Return the rows of ``batch`` whose ID is not in ``seen_ids``.

    Only files that may contain the batch's IDs are read, which skips most of a long history when IDs
    are roughly increasing. However late an ID arrives, only the duplicate IDs pass the scan stage.
    """
    candidate_ids = seen_ids.select(id_column).filter(
        build_pushdown_filter(batch, id_column)
    )
    return materialize(
        batch.join(
            filter_by_keys(candidate_ids, batch, id_column), id_column, "left_anti"
        )
    )


def make_seen_ids_table(id_column: str) -> Table:
    """Define the table of IDs that a stream has already processed."""
    return Table("delivered", f"{id_column} bigint")


def deduplicate_across_batches(
    batch: DataFrame, commit: Commit, id_column: str
) -> DataFrame:
    """Apply :func:`drop_seen_ids` using the store's table of seen IDs, and record the new IDs in it."""
    seen_ids_table = make_seen_ids_table(id_column)
    new_rows = drop_seen_ids(batch, commit.read(seen_ids_table), id_column)
    commit.merge(seen_ids_table, new_rows)
    return new_rows


def accumulate_totals(
    batch_totals: DataFrame, commit: Commit, table: Table
) -> DataFrame:
    """Return the column-wise sum of ``batch_totals`` and the totals in ``table`` for the same keys."""
    batch_totals = materialize(batch_totals)
    stored_totals = commit.read_for(table, batch_totals).select(batch_totals.columns)
    sum_exprs = (
        F.sum(name).alias(name)
        for name in batch_totals.columns
        if name not in table.key
    )
    return batch_totals.union(stored_totals).groupBy(*table.key).agg(*sum_exprs)
