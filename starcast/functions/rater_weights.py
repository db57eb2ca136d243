"""Task-side computation of similarity weights between query users and their co-raters.

This module is pickled by value, so executors need numpy and pyarrow but not this package.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from starcast.functions.linear_algebra import top_k_per_row, range_join_indices
from starcast.functions.numbers import BILLION
from starcast.functions.weights import CANCELLATION_TOLERANCE

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RATER_WEIGHT_SCHEMA = (
    "user_id bigint, item_id bigint, rater_id bigint, weight double, n_hubs int"
)
LIKED_LIST_SCHEMA = (
    "item_id bigint, kind bigint, depth bigint, rater_id bigint, weight double"
)


def compute_tile_weights(
    queries: pa.Table, postings: pa.Table, hubs: list[int], k: int
) -> pa.Table:
    """Return ``RATER_WEIGHT_SCHEMA`` rows for each requested item's raters who overlap with the query user.

    Candidates must have co-rated an item in ``postings`` with the user. Each request keeps its top ``k``
    candidates with a positive weight, plus all who share at least two hub items with the user.
    ``queries`` has ``user_id, item_id``, with ``centered`` for a rating and ``hub_stars`` for a request.
    ``postings`` has an ``item_id`` and its raters' ``rater_ids, centered, hub_stars`` as flat lists.
    """
    postings = postings.sort_by("item_id")
    items = np.repeat(
        np.asarray(postings["item_id"]),
        np.asarray(pc.list_value_length(postings["rater_ids"])),
    )
    rater_ids, first_idx, raters = np.unique(
        _flatten(postings["rater_ids"]), return_index=True, return_inverse=True
    )
    ratings = queries.filter(queries["centered"].is_valid())
    requests = queries.filter(queries["centered"].is_null())
    users = np.asarray(requests["user_id"])
    target_items = np.asarray(requests["item_id"])
    user_hubs = _flatten(requests["hub_stars"]).reshape(len(requests), len(hubs))
    rater_hubs = _flatten(postings["hub_stars"]).reshape(len(items), len(hubs))[
        first_idx
    ]
    user_hub_mask = ~np.isnan(user_hubs)
    rater_hub_mask = ~np.isnan(rater_hubs)
    stride = max(len(rater_ids), 1)

    def join_postings(rows: pa.Table) -> tuple[np.ndarray, ...]:
        """Join on ``item_id`` and return row indices, posting entry indices and composite user-rater keys."""
        row, entry = range_join_indices(items, np.asarray(rows["item_id"]), 1)
        return row, entry, np.asarray(rows["user_id"])[row] * stride + raters[entry]

    row, entry, keys = join_postings(ratings)
    pairs, pair = np.unique(keys, return_inverse=True)
    sums = _compute_moments(
        pair,
        np.asarray(ratings["centered"])[row],
        _flatten(postings["centered"])[entry],
        len(pairs),
    )

    request, _, keys = join_postings(requests)
    row, pair = range_join_indices(pairs, keys, 1)
    candidates = [(request[row], pair)]
    for hub_idx, hub in enumerate(hubs):
        hub_requests = np.flatnonzero(target_items == hub)
        row, pair = range_join_indices(pairs, users[hub_requests] * stride, stride)
        has_rated = rater_hub_mask[pairs[pair] % stride, hub_idx]
        candidates.append((hub_requests[row[has_rated]], pair[has_rated]))
    request, pair = map(np.concatenate, zip(*candidates))

    rater = pairs[pair] % stride
    row, hub = np.nonzero(user_hub_mask[request] & rater_hub_mask[rater])
    hub_sums = _compute_moments(
        row, user_hubs[request[row], hub], rater_hubs[rater[row], hub], len(pair)
    )
    weights = _pearson_correlation(*sums[:, pair] + hub_sums)
    is_other_user = rater_ids[rater] != users[request]
    selected = is_other_user & (hub_sums[0] >= 2)
    positive = np.flatnonzero(is_other_user & (weights > 0))
    selected[
        positive[
            top_k_per_row(request[positive], rater[positive], weights[positive], k)
        ]
    ] = True
    columns = {
        "user_id": users[request[selected]],
        "item_id": target_items[request[selected]],
        "rater_id": rater_ids[rater[selected]],
        "weight": weights[selected],
        "n_hubs": hub_sums[0, selected].astype(np.int32),
    }
    return pa.table(columns)


def weigh_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``LIKED_LIST_SCHEMA`` rows where ``hub_stars`` and ``rater_hub_stars`` correlate positively."""
    for batch in filter(len, batches):
        user_hubs, rater_hubs = (
            _flatten(batch[f"{side}hub_stars"]).reshape(len(batch), -1)
            for side in ("", "rater_")
        )
        row, hub = np.nonzero(~np.isnan(user_hubs) & ~np.isnan(rater_hubs))
        weights = _pearson_correlation(
            *_compute_moments(
                row, user_hubs[row, hub], rater_hubs[row, hub], len(batch)
            )
        )
        keys = batch.select(["item_id", "kind", "depth", "rater_id"])
        yield keys.append_column("weight", pa.array(weights)).filter(weights > 0)


def _flatten(lists: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists))


def _compute_moments(
    groups: np.ndarray, a: np.ndarray, b: np.ndarray, n_groups: int
) -> np.ndarray:
    terms = (None, a, b, a * a, b * b, a * b)
    return np.array([np.bincount(groups, term, n_groups) for term in terms], float)


def _pearson_correlation(n, sum_a, sum_b, sum_aa, sum_bb, sum_ab) -> np.ndarray:
    """Compute the rounded ``pearson`` weight with the same operations as ``weights``, so that ties match."""

    def stable_difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(
            np.abs(left - right) > CANCELLATION_TOLERANCE * np.abs(left),
            left - right,
            0,
        )

    with np.errstate(all="ignore"):
        sq_norm_a = stable_difference(n * n * sum_aa, n * sum_a * sum_a)
        sq_norm_b = stable_difference(n * n * sum_bb, n * sum_b * sum_b)
        corr = stable_difference(n * n * sum_ab, n * sum_a * sum_b) / np.sqrt(
            sq_norm_a * sq_norm_b
        )
        return np.where(
            np.isfinite(corr),
            np.sign(corr) * np.floor(np.abs(corr) * BILLION + 0.5) / BILLION,
            0,
        )
