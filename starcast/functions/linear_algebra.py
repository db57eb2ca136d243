"""Executor-side dense linear algebra on Arrow batches of bounded size.

This module is pickled by value, so executors need numpy and pyarrow but not this package.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCORE_TOLERANCE = 1e-9

_QUERIES_PER_BATCH = 512
_SCORES_PER_BATCH = 2**22


def to_matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(-1, width)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split flat ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of ``matrix`` to a list column."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of the nearest center for each point."""
    half_sq_norms = np.square(centers).sum(axis=1) / 2
    batch_size = rows_per_batch(len(centers))
    batches = np.split(points, range(batch_size, len(points), batch_size))
    return np.concatenate(
        [(batch @ centers.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute the squared distance from each point to each of a small number of centers.

    Unlike a matrix product, direct subtraction is precise enough to distinguish nearby centers.
    """
    differences = (points - center for center in centers)
    return np.column_stack([np.einsum("ij,ij->i", diff, diff) for diff in differences])


def cell_totals(
    points: np.ndarray, weights: np.ndarray, cells: np.ndarray, n_cells: int
) -> np.ndarray:
    """Return one row per cell: the weighted sum of its points, followed by their total weight."""
    return np.column_stack(
        [np.bincount(cells, weights * values, n_cells) for values in (*points.T, 1.0)]
    )


def rows_per_batch(n_columns: int) -> int:
    """Return the number of rows per batch that keeps the size of the score matrix bounded."""
    return max(min(_QUERIES_PER_BATCH, _SCORES_PER_BATCH // max(n_columns, 1)), 1)


def scan_page(
    queries: pa.Table, page: pa.Table, rank: int, k: int, select_cells: Callable | None
):
    """Score ``queries`` (``query, features, floor, excluded``) against a page of ``id, features``.

    Yields batches of ``query, features, floor, ids, scores, cells``: up to ``k`` top matches that meet
    the score threshold ``floor``, the updated threshold, and the next cells chosen by ``select_cells``.
    """
    page = page.sort_by("id")
    ids = page["id"].combine_chunks()
    corpus = to_matrix(page["features"], rank).astype(float)
    buffer = np.empty((_QUERIES_PER_BATCH, len(ids)))
    for batch in queries.combine_chunks().to_batches(_QUERIES_PER_BATCH):
        vectors = to_matrix(batch["features"], rank)
        excluded = batch["excluded"]
        scores = np.matmul(vectors, corpus.T, out=buffer[: len(batch)])
        excluded_idx = np.asarray(pc.index_in(pc.list_flatten(excluded), ids))
        scores[
            np.repeat(np.arange(len(batch)), pc.list_value_length(excluded)),
            excluded_idx,
        ] = -np.inf
        rows, columns, thresholds = _filter_by_top_k_threshold(
            scores, np.array(batch["floor"]), k
        )

        # Matrix product scores for equal vectors can differ in the last bit; row-wise sums preserve ties.
        exact_scores = (vectors[rows] * corpus[columns]).sum(axis=1)
        top_idx = top_k_per_row(rows, columns, exact_scores, k)
        n_matches = np.bincount(rows[top_idx], minlength=len(batch))

        cells = (
            select_cells(vectors, thresholds)
            if select_cells
            else to_lists(np.zeros(0, np.int32), 0 * n_matches)
        )
        result = {
            "query": batch["query"],
            "features": batch["features"],
            "floor": thresholds,
            "ids": to_lists(ids.take(columns[top_idx]), n_matches),
            "scores": to_lists(exact_scores[top_idx], n_matches),
            "cells": cells,
        }
        yield pa.record_batch(result).filter(
            n_matches + np.asarray(cells.value_lengths()) > 0
        )


def _filter_by_top_k_threshold(
    scores: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Raise each row's threshold in place to its k-th highest score, if at least ``k`` scores meet it.

    Returns the row and column indices of the scores that meet the updated thresholds, and the thresholds.
    """
    meets_threshold = scores >= thresholds[:, None] - SCORE_TOLERANCE
    full_rows = np.flatnonzero(
        meets_threshold.view(np.uint8).sum(axis=1, dtype=np.int32) >= k
    )
    if len(full_rows):
        thresholds[full_rows] = np.partition(scores[full_rows], -k, axis=1)[:, -k]
        meets_threshold[full_rows] = (
            scores[full_rows] >= thresholds[full_rows, None] - SCORE_TOLERANCE
        )
    return (
        *np.divmod(np.flatnonzero(meets_threshold), max(scores.shape[1], 1)),
        thresholds,
    )


def top_k_per_row(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's top ``k`` entries, descending, breaking ties by lowest column."""
    order = np.lexsort((columns, -values, rows))
    return order[np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k]


def range_join_indices(
    sorted_values: np.ndarray, lower_bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs joining each lower bound to every value in ``[bound, bound + width)``."""
    starts = sorted_values.searchsorted(lower_bounds)
    counts = sorted_values.searchsorted(lower_bounds + width) - starts
    rows = np.repeat(np.arange(len(lower_bounds)), counts)
    return rows, np.arange(len(rows)) + (starts - np.cumsum(counts) + counts)[rows]
