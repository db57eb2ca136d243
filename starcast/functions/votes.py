"""Task-side computation of one label propagation step for the ids in a bucket.

A *message* is an ``id, partner`` row for a rating. It carries the partner's ``label`` as one vote, or 0 for
no vote. Initial messages carry a ``votes`` count instead and use the partner's code as the label.

This module is pickled by value, so executors need numpy and pyarrow but not this package.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from starcast.functions.parcels import dealt, unpack_payloads
from starcast.functions.workers import releasing_memory

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@releasing_memory
def elected(payloads: pa.Table) -> pa.Table:
    """Return ``code, label`` with the plurality label of each id that received a vote."""
    codes, labels, _ = _select_plurality_labels(unpack_payloads(payloads))
    return pa.table({"code": codes, "label": labels}).filter(labels > 0)


@releasing_memory
def answered(
    payloads: pa.Table, n_buckets: int, max_degree: int, is_final: bool
) -> pa.Table:
    """Build the reply messages from each id to its neighbors, partitioned into payloads.

    If their labels are final, the ids also vote for themselves, so the next aggregation includes them.
    These last messages get no reply, so they omit ``partner`` and those without a vote are dropped.
    """
    messages = unpack_payloads(payloads)
    codes, labels, node_idx = _select_plurality_labels(messages)
    outgoing_labels = np.where(np.bincount(node_idx) <= max_degree, labels, 0)
    if is_final:
        ids = np.append(messages["partner"], codes)
        votes = np.append(outgoing_labels[node_idx], labels)
        replies = {"label": votes[votes > 0], "id": ids[votes > 0]}
    else:
        replies = {
            "id": np.asarray(messages["partner"]),
            "partner": codes[node_idx],
            "label": outgoing_labels[node_idx],
        }
    return dealt(
        pa.table(replies | {"bucket": (_hash_codes(replies["id"]) >> 32) % n_buckets})
    )


def _select_plurality_labels(
    messages: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ids, the label with the most votes for each, and each message's index into the ids.

    Ties are broken by label hash, consistently across ids.
    """
    is_initial = "votes" in messages.column_names
    message_labels = np.asarray(messages["partner" if is_initial else "label"])
    votes = np.asarray(messages["votes"]) if is_initial else message_labels > 0
    codes, node_idx = np.unique(messages["id"], return_inverse=True)
    labels, label_idx = np.unique(message_labels, return_inverse=True)
    pairs, pair_idx = np.unique(node_idx * len(labels) + label_idx, return_inverse=True)
    nodes = pairs // len(labels)
    labels = labels[pairs % len(labels)]
    totals = np.bincount(pair_idx, votes)

    scores = totals + _hash_codes(labels) / 2.0**65
    max_scores = np.zeros(len(codes))
    np.maximum.at(max_scores, nodes, scores)
    is_best = (scores == max_scores[nodes]) & (totals > 0)
    best_labels = np.zeros_like(codes)
    best_labels[nodes[is_best]] = labels[is_best]
    return codes, best_labels, node_idx


def _hash_codes(codes: np.ndarray) -> np.ndarray:
    return codes.astype(np.uint64) * _HASH_MULTIPLIER
