"""Partition functions for blocked ALS, where each block's ratings and factors stay in their partition.

Most functions consume and yield ``(block id, value)`` pairs. Blocks exchange factor vectors as
losslessly compressed messages.

This module is pickled by value, so executors need numpy and pyarrow but not this package.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from starcast.functions.linear_algebra import to_lists, to_matrix
from starcast.functions.parcels import pack, unpack
from starcast.functions.ridge import Ridge, lay_out
from starcast.functions.workers import freeze_loaded_modules, releasing_memory

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KeyedPairs = Iterable[tuple[int, Any]]

# Sentinel block for ids that are sliced across blocks and so belong to none.
_NO_BLOCK = -1
_VECTORS_PER_BATCH = 50_000


def laid_out(rating_payloads: KeyedPairs, role: str, other: str) -> KeyedPairs:
    """Build each block's layout of least-squares problems for ``role``.

    The serialized ratings must include the ``block`` and ``is_slice`` columns for both ids.
    """
    columns = [
        f"{role}_block",
        f"{role}_id",
        f"{other}_id",
        "stars",
        f"{role}_is_slice",
        f"{other}_block",
    ]
    for block, payloads in _group_by_block(rating_payloads):
        if len(layout := _build_block_layout(block, payloads, columns)):
            yield block, layout


def needed_ids(layouts: KeyedPairs) -> Iterator[tuple[bytes]]:
    """Yield serialized ``id, bucket`` rows mapping each opposite-side vector to the blocks that need it."""
    for block, layout in layouts:
        problems = pa.ipc.open_stream(layout["problems"][0].as_buffer()).read_all()
        ids = pc.list_flatten(problems["other_ids"]).unique()
        yield (
            pack(pa.table({"id": ids, "bucket": np.full(len(ids), block, np.int32)})),
        )


def solved(block_tables: KeyedPairs, ridge: Ridge) -> KeyedPairs:
    """Solve each block from its layout and factor tables, yielding solutions and per-slice partial sums."""
    for block, tables in _group_by_block(block_tables):
        vectors = [table for table in tables if "features" in table.column_names]
        for layout in (table for table in tables if "problems" in table.column_names):
            yield block, _solutions(layout, vectors, ridge)


def slices(solutions: KeyedPairs) -> KeyedPairs:
    """Yield each slice's partial sums, keyed by id instead of by block."""
    freeze_loaded_modules()
    for _, table in solutions:
        partial_sums = table.filter(table["gram"].is_valid())
        for row_idx, key in enumerate(partial_sums["id"].to_pylist()):
            yield key, partial_sums.take([row_idx])


def finished(partial_sums: KeyedPairs, ridge: Ridge) -> KeyedPairs:
    """Merge the partial sums from :func:`slices` and solve for each sliced id."""
    freeze_loaded_modules()
    batches = (batch for _, partial in partial_sums for batch in partial.to_batches())
    return ((_NO_BLOCK, table) for table in ridge.finish_slices(batches) if len(table))


def mailed(solutions: KeyedPairs, rank: int) -> KeyedPairs:
    """Yield a compressed factor message for each destination in ``blocks``, except the source block."""
    freeze_loaded_modules()
    for source_block, table in solutions:
        table = _drop_slices(table)
        ids = np.asarray(table["id"])
        vectors = to_matrix(table["features"], rank)
        routes = table["blocks"].combine_chunks()
        blocks = np.asarray(pc.list_flatten(routes))
        rows = np.asarray(pc.list_parent_indices(routes))[
            np.argsort(blocks, kind="stable")
        ]
        blocks, sizes = np.unique(blocks, return_counts=True)
        for block, indices in zip(blocks.tolist(), np.split(rows, np.cumsum(sizes))):
            if block != source_block:
                yield block, (
                    _compress_array(np.diff(ids[indices], prepend=0)),
                    _compress_array(vectors[indices]),
                )


def received(messages: KeyedPairs, rank: int) -> KeyedPairs:
    """Decode factor messages into ``id, features`` tables."""
    freeze_loaded_modules()
    for block, (id_deltas, values) in messages:
        ids = np.cumsum(_decompress_array(id_deltas, np.int64))
        features = to_lists(
            _decompress_array(values, np.float32), np.full(len(ids), rank)
        )
        yield block, pa.table({"id": ids, "features": features})


def losses(solutions: KeyedPairs) -> Iterator[np.ndarray]:
    """Yield the total ``sq_error`` and ``penalty`` of each table."""
    freeze_loaded_modules()
    for _, table in solutions:
        yield np.array(
            [
                pc.sum(table[name], min_count=0).as_py()
                for name in ("sq_error", "penalty")
            ]
        )


def packed_vectors(solutions: KeyedPairs) -> Iterator[tuple[bytes]]:
    """Yield serialized batches of ``id, features, blocks`` rows."""
    for _, table in solutions:
        table = _drop_slices(table).select(["id", "features", "blocks"])
        for start in range(0, len(table), _VECTORS_PER_BATCH):
            yield (pack(table.slice(start, _VECTORS_PER_BATCH)),)


def _group_by_block(pairs: KeyedPairs) -> KeyedPairs:
    freeze_loaded_modules()
    groups = defaultdict(list)
    for block, value in pairs:
        groups[block].append(value)
    return groups.items()


@releasing_memory
def _build_block_layout(
    block: int, payloads: list[bytes], columns: list[str]
) -> pa.Table:
    tables = (unpack([payload]).select(columns) for payload in payloads)
    ratings = pa.concat_tables(
        table.filter(pc.equal(table[0], block)) for table in tables
    ).combine_chunks()
    ratings = ratings.rename_columns(
        ["block", "id", "other_id", "stars", "is_slice", "onward"]
    )
    return lay_out(ratings) if len(ratings) else ratings


@releasing_memory
def _solutions(layout: pa.Table, vectors: list[pa.Table], ridge: Ridge) -> pa.Table:
    return ridge.solve_block_in_part(
        layout, pa.concat_tables(map(_flatten_vectors, vectors))
    )


def _drop_slices(solutions: pa.Table) -> pa.Table:
    """Drop the slice rows, which are always at the end of the table."""
    return solutions.slice(0, len(solutions) - solutions["features"].null_count)


def _flatten_vectors(vectors: pa.Table) -> pa.Table:
    """Flatten the vectors into the single-row ``ids, vectors`` table that ``Ridge`` expects."""
    vectors = _drop_slices(vectors)
    flat = {
        "ids": np.asarray(vectors["id"]),
        "vectors": np.asarray(pc.list_flatten(vectors["features"])),
    }
    return pa.table(
        {
            name: to_lists(values, np.array([len(values)]))
            for name, values in flat.items()
        }
    )


def _compress_array(values: np.ndarray) -> tuple[int, list[bytes]]:
    """Compress each byte plane separately, since high-order bytes vary little and low-order ones are noise."""
    planes = values.reshape(-1, 1).view(np.uint8).T
    return values.size, [
        pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
    ]


def _decompress_array(compressed: tuple[int, list[bytes]], dtype: type) -> np.ndarray:
    size, planes = compressed
    planes = [
        np.frombuffer(pa.decompress(plane, size, "zstd"), np.uint8) for plane in planes
    ]
    return np.column_stack(planes).view(dtype).ravel()
