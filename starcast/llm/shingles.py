"""Word shingling and prefix filtering for Jaccard similarity joins.

Under a global token ordering, two sets with enough overlap must share a token in their prefixes (the
first few tokens of each). This holds for every ordering, so a candidate pair is pruned if it fails
under any one of several. See Rong et al., "Efficient and Scalable Processing of String Similarity Join",
TKDE 2013, and Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import (
    HASH_MULTIPLIER,
    hash_strings,
    lengths_to_offsets,
    split_words,
)


@dataclass(frozen=True)
class JaccardRule:
    """Match texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Shingles are compared as 64-bit hashes, called tokens. ``orders`` is the number of global
    orderings used for filtering and affects only performance.
    """

    width: int = 5
    percent: int = 80
    orders: int = 3

    def token_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct tokens of each text, in ascending order."""
        words, text_indices = split_words(pc.ascii_lower(texts))
        n_words = np.bincount(text_indices, minlength=len(texts))
        # Zero-pad each text so that one shorter than the shingle width still yields a single shingle.
        starts = lengths_to_offsets(n_words + self.width)
        hashes = np.zeros(starts[-1] + self.width, np.uint64)
        hashes[np.arange(len(words)) + text_indices * self.width] = hash_strings(words)
        tokens = hashes[: starts[-1]]
        for offset in range(1, self.width):
            tokens = (tokens ^ tokens >> np.uint64(29)) * HASH_MULTIPLIER + hashes[
                offset : offset + len(tokens)
            ]
        ends = starts[:-1] + np.maximum(n_words - self.width + 1, n_words > 0)
        sorted_runs = (
            np.sort(tokens[start:end].view(np.int64))
            for start, end in zip(starts, ends)
        )
        return [np.append(run[:1], run[1:][run[1:] != run[:-1]]) for run in sorted_runs]

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap of a set of ``size`` with any match, also the match's minimum size."""
        return -(-size * self.percent // 100)

    def needed_overlap(self, size: int, other_size: int) -> int:
        """Return how many tokens two sets of these sizes must share to match."""
        return -(-(size + other_size) * self.percent // (100 + self.percent))

    def long_prefix(self, tokens: np.ndarray) -> tuple[np.ndarray, int]:
        """Return an extended prefix in hash order and its minimum overlap with any match's extended prefix.

        Extending both prefixes by one token raises the required overlap by one, which prunes sets
        that share only some boilerplate with others.
        """
        min_overlap = self.least_overlap(len(tokens))
        return (
            tokens[: len(tokens) - min_overlap + 1 + min_overlap // 8],
            1 + self.least_overlap(min_overlap) // 8,
        )

    def in_order(
        self, tokens: np.ndarray, counts: np.ndarray, ordering: int
    ) -> np.ndarray:
        """Sort ``tokens`` by one of the global orderings, given their document frequencies in ``counts``.

        Ordering 0 sorts by frequency. Later orderings use increasingly coarse frequency buckets and
        permute the tokens within each bucket, so the orderings differ widely but all put rare tokens first.
        """
        frequency_key = np.frexp(counts)[1] // ordering if ordering else counts
        return tokens[
            np.lexsort(
                (
                    (tokens ^ tokens >> 7 + ordering).view(np.uint64) * HASH_MULTIPLIER,
                    frequency_key,
                )
            )
        ]

    def spanning_links(self, sets: pa.Table) -> pa.Table:
        """Return ``node, other`` edges forming a spanning forest of the match graph over ``group`` values.

        ``sets`` has columns ``group, size, tokens, counts``. The last two cover only tokens shared with
        other sets; unique tokens sort first in every ordering and match nothing. Sets are processed in
        ascending size. Sets of rows are stored as integer bitmaps, so one ``&`` intersects two filters.
        """
        sets = sets.sort_by("size")
        sizes = sets["size"].to_pylist()
        groups = np.asarray(sets["group"]).copy()
        tokens, counts = (sets[name].to_numpy() for name in ("tokens", "counts"))
        sorted_tokens = [np.sort(token_set) for token_set in tokens]
        rows_by_group, edges = defaultdict(int), []
        for row, group in enumerate(groups):
            rows_by_group[group] |= 1 << row
        inverted_indexes = [defaultdict(int) for _ in range(self.orders)]

        for row, size in enumerate(sizes):
            candidates = (1 << row) - 1
            for ordering, index in enumerate(inverted_indexes):
                ordered_tokens = self.in_order(tokens[row], counts[row], ordering)
                prefix_matches = 0
                for token in prefix(ordered_tokens, self.least_overlap(size)).tolist():
                    prefix_matches |= index.get(token, 0)
                for token in prefix(
                    ordered_tokens, self.needed_overlap(size, size)
                ).tolist():
                    index[token] |= 1 << row
                candidates &= prefix_matches
            while candidates := candidates & ~rows_by_group[groups[row]]:
                other = candidates.bit_length() - 1
                candidates ^= 1 << other
                if _overlap(
                    sorted_tokens[row], sorted_tokens[other]
                ) >= self.needed_overlap(size, sizes[other]):
                    edges.append((groups[row], groups[other]))
                    rows_by_group[groups[other]] |= rows_by_group.pop(groups[row])
                    groups[groups == groups[row]] = groups[other]
        node, other = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"node": node, "other": other})


def prefix(ordered_tokens: np.ndarray, min_overlap: int) -> np.ndarray:
    """Return the prefix that any set sharing at least ``min_overlap`` of the tokens must intersect."""
    return ordered_tokens[: max(len(ordered_tokens) - min_overlap + 1, 0)]


def _overlap(sorted_tokens: np.ndarray, other: np.ndarray) -> int:
    return np.count_nonzero(
        sorted_tokens.take(sorted_tokens.searchsorted(other), mode="clip") == other
    )
