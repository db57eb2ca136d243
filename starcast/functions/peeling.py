"""Task-local k-core pruning of users and items with too few ratings. This module is pickled by value."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def peel(
    batches: Iterator[pa.RecordBatch], min_ratings: int
) -> Iterator[pa.RecordBatch]:
    """Iteratively drop the ratings of ids with fewer than ``min_ratings`` and yield the rest.

    ``user_n`` and ``item_n`` are an id's global rating counts, or null if it is safely above the threshold.
    Only this task's removals are subtracted, so no rating that could belong to the k-core is dropped.
    """
    if not (batches := list(batches)):
        return
    ratings = pa.Table.from_batches(batches)
    roles = ("user", "item")
    codes = [
        np.asarray(ratings[f"{role}_id"].combine_chunks().dictionary_encode().indices)
        for role in roles
    ]
    endpoints = np.stack([codes[0], codes[1] + len(ratings)])
    degrees = np.empty(2 * len(ratings))
    degrees[endpoints] = [
        np.asarray(ratings[f"{role}_n"].cast(pa.float64()).fill_null(np.inf))
        for role in roles
    ]

    remaining = np.arange(len(ratings))
    while (below_min := (degrees[endpoints] < min_ratings).any(axis=0)).any():
        np.subtract.at(degrees, endpoints[:, below_min], 1)
        remaining = remaining[~below_min]
        endpoints = endpoints[:, ~below_min]
    yield from ratings.take(remaining).to_batches()
