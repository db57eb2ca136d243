"""Task-side serialization of narrow rows to reduce shuffle size.

Spark shuffles a row of a few small numbers in about twenty bytes. Sorted and stored by column, the same
row takes about five. A *payload* is a ``PAYLOAD_SCHEMA`` row: one task's rows for one bucket, as Parquet.

This module is pickled by value, so executors need numpy and pyarrow but not this package.
"""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

from starcast.functions.workers import releasing_memory

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAYLOAD_SCHEMA = "bucket int, rows binary"

_ROWS_PER_BATCH = 1_000_000
# Rows wider than this count as multiple rows toward the batch limit.
_BYTES_PER_ROW = 128
_MAX_NARROW_INTEGER = 2**48


def pack(rows: pa.Table) -> bytes:
    """Serialize rows losslessly to Parquet, with byte stream split encoding for vectors and small integers."""
    vector_columns = [
        f"{field.name}.list.element"
        for field in rows.schema
        if pa.types.is_list(field.type)
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=[
            field.name for field in rows.schema if field.type == pa.float64()
        ],
        use_byte_stream_split=vector_columns
        + [name for name in rows.column_names if _is_narrow(rows[name])],
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def unpack(blobs: Iterable[bytes]) -> pa.Table:
    """Deserialize and concatenate one or more outputs of :func:`pack`."""
    return pa.concat_tables(
        pq.ParquetFile(pa.BufferReader(blob)).read(use_threads=False) for blob in blobs
    )


def unpack_payloads(payloads: pa.Table | pa.RecordBatch) -> pa.Table:
    """Deserialize one or more payloads into a single table."""
    return unpack(payloads["rows"].to_pylist())


@releasing_memory
def dealt(rows: pa.Table) -> pa.Table:
    """Partition rows into one payload per ``bucket``, each sorted by the first column."""
    rows = rows.combine_chunks().sort_by(
        [("bucket", "ascending"), (rows.column_names[0], "ascending")]
    )
    buckets, starts, sizes = np.unique(
        rows["bucket"], return_index=True, return_counts=True
    )
    data = rows.drop_columns("bucket")
    blobs = pa.array(
        [pack(data.slice(start, size)) for start, size in zip(starts, sizes)],
        pa.binary(),
    )
    return pa.table({"bucket": buckets.astype(np.int32), "rows": blobs})


def dealt_sums(rows: pa.Table, terms: list[str]) -> pa.Table:
    """Sum ``terms`` grouped by all other columns, then partition the result with :func:`dealt`."""
    return dealt(_summed(rows, terms))


def deal_batches(
    batches: Iterator[pa.RecordBatch], deal: Callable[[pa.Table], pa.Table] = dealt
) -> Iterator[pa.RecordBatch]:
    """Partition a stream of batches with ``deal``, buffering a bounded number of rows at a time."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += max(len(batch), batch.nbytes // _BYTES_PER_ROW)
        if n_buffered >= _ROWS_PER_BATCH:
            yield from deal(pa.Table.from_batches(buffer)).to_batches()
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from deal(pa.Table.from_batches(buffer)).to_batches()


@releasing_memory
def looked_up(
    rows: pa.Table, lookup: pa.Table, key: str, schema: pa.Schema
) -> pa.Table:
    """Left join two sets of payloads and sort by the join ``key``, which must be unique in ``lookup``."""
    if not len(rows):
        return schema.empty_table()
    rows = unpack_payloads(rows).combine_chunks().sort_by(key)
    lookup = unpack_payloads(lookup) if len(lookup) else schema.empty_table()
    matched = lookup.take(
        pc.index_in(rows[key], lookup[key].combine_chunks(), skip_nulls=True)
    )
    columns = [
        (rows if name in rows.column_names else matched)[name] for name in schema.names
    ]
    return pa.table(columns, schema=schema)


@releasing_memory
def joined_sums(
    rows: pa.Table, sums: pa.Table, terms: list[str], schema: pa.Schema
) -> pa.Table:
    """Inner join the deduplicated ``rows`` to the aggregated ``sums``, keyed on its non-``terms`` columns."""
    if not len(rows) or not len(sums):
        return schema.empty_table()
    rows = _summed(unpack_payloads(rows), [])
    sums = _summed(unpack_payloads(sums), terms)
    joined = rows.join(
        sums,
        sums.drop_columns(terms).column_names,
        join_type="inner",
        use_threads=False,
    )
    return joined.select(schema.names).cast(schema).combine_chunks()


@releasing_memory
def last_of_each(payloads: pa.Table, keys: list[str], order_by: str) -> pa.Table:
    """Deduplicate on integer ``keys``, keeping the row with the highest ``order_by``, then drop that column."""
    rows = unpack_payloads(payloads).combine_chunks()
    rows = rows.take(
        pc.sort_indices(rows, [(name, "descending") for name in (*keys, order_by)])
    )
    is_new_key = np.logical_or.reduce([np.diff(rows[name]) != 0 for name in keys])
    return rows.drop_columns(order_by).filter(np.append(True, is_new_key))


def _summed(rows: pa.Table, terms: list[str]) -> pa.Table:
    keys = rows.drop_columns(terms).column_names
    sums = rows.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in terms]
    )
    return sums.select(keys + [f"{name}_sum" for name in terms]).rename_columns(
        keys + terms
    )


def _is_narrow(values: pa.ChunkedArray) -> bool:
    if not pa.types.is_integer(values.type):
        return False
    return all(
        abs(bound or 0) <= _MAX_NARROW_INTEGER
        for bound in pc.min_max(values).as_py().values()
    )
