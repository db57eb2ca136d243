"""Brute-force reference implementations of periodic runs and prefix tries, for small inputs."""

import hashlib
from collections import Counter, defaultdict

import numpy as np


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def find_periodic_runs(words, min_length=12):
    """Return ``(start, length, period)`` runs sorted by start and period, checking every period at every offset."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(word_ids) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        long_enough = lengths >= max(min_length, 2 * period)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def kept_words(words, runs):
    dropped_positions = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return [word for n, word in enumerate(words) if n not in dropped_positions]


def build_repetition_report(doc_id, words):
    runs = find_periodic_runs(words)
    longest = min(runs, key=lambda run: (-run[1], *run[::2]), default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    return (
        doc_id,
        len(runs),
        *longest_stats,
        sha256(serialized_runs),
        sha256(" ".join(kept_words(words, runs))),
    )


def build_trie_report(conversations):
    """Return the sorted trie node rows for ``{conv_id: [(role, text), ...]}``."""
    ids_by_node = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_node[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(node[:-1] for node in ids_by_node if node)
    n_leaves = Counter()
    saved_chars = Counter()
    for node, ids in ids_by_node.items():
        for depth in range(len(node) + 1):
            n_leaves[node[:depth]] += not n_children[node]
            saved_chars[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1]) if node else 0
            )

    def build_row(node, ids):
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent_id = ids_by_node[node[:-1]][0] if node else None
        counts = len(ids), n_children[node], n_leaves[node], saved_chars[node]
        return ids[0], len(node), parent_id, *counts, sha256(terminal_ids)

    return sorted(build_row(node, ids) for node, ids in ids_by_node.items())
