"""Executor-side generation and aggregation of co-ratings for a single block or tile.

*Entries* are the columns of a float64 matrix whose first two rows identify an item pair, smaller id
first. A *payload* is a ``PAYLOAD_SCHEMA`` row of compressed entries shuffled from one task to another.

This module is pickled by value, so executors need numpy and pyarrow but not this package.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from starcast.functions.linear_algebra import range_join_indices
from starcast.functions.weights import CENTERED_MOMENTS, MOMENTS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAYLOAD_SCHEMA = "tile int, block int, width int, length int, entries binary"

_MOMENTS_BY_COLUMN = {"stars": MOMENTS[1:], "centered": CENTERED_MOMENTS}
_LAST_RATER_COLUMNS = ("last_rater", "last_a", "last_b")
_REQUEST_WIDTH = 2
_CORATINGS_PER_BATCH = 2_000_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PairSums:
    """Aggregates the rating columns ``values`` over co-raters, for ``all_pairs`` or only requested pairs.

    Pairs whose items both have more than ``popular`` raters are pre-aggregated before the shuffle to avoid
    hot keys. With ``with_last``, the first of ``values`` is also kept for the co-rater with the highest id.
    """

    n_tiles: int
    values: tuple[str, ...]
    with_last: bool
    all_pairs: bool
    popular: int

    @property
    def sums(self) -> list[str]:
        """Names of the per-pair aggregate columns, excluding ``n_corated``."""
        return [
            *(name for value in self.values for name in _MOMENTS_BY_COLUMN[value]),
            *_LAST_RATER_COLUMNS * self.with_last,
        ]

    def co_ratings(self, ratings: pa.Table) -> pa.Table:
        """Build per-tile co-rating payloads from ratings with ``user_id, cell, side, leads, item_id, item_n``.

        Each rating flagged ``leads`` is paired with the same user's ratings on the opposite ``side`` of
        its cell. Side 0 is paired with itself.
        """
        rows, cells = _sort_and_group(ratings, "cell")
        items, item_counts, sides, is_lead = (
            rows[name] for name in ("item_id", "item_n", "side", "leads")
        )
        lead_idx, payloads = np.flatnonzero(is_lead), []
        cumulative_pairs = np.cumsum(np.bincount(cells)[cells[lead_idx]])
        for batch in np.split(
            lead_idx,
            np.flatnonzero(np.diff(cumulative_pairs // _CORATINGS_PER_BATCH)) + 1,
        ):
            left, right = range_join_indices(cells, cells[batch], 1)
            left = batch[left]
            # The self-join emits a pair twice when both ratings are leads, so keep only one.
            mask = left < right if self.all_pairs else (left <= right) | ~is_lead[right]
            mask &= sides[left] == -sides[right]
            left, right = left[mask], right[mask]
            low, high = np.minimum(left, right), np.maximum(left, right)

            columns = [
                items,
                *[item_counts] * self.all_pairs,
                *(rows[value] for value in self.values),
            ]
            pair_columns = [column[idx] for column in columns for idx in (low, high)]
            entries = np.array(
                (
                    [*pair_columns, rows["user_id"][low]]
                    if self.with_last
                    else pair_columns
                ),
                float,
            )
            is_hot = np.minimum(item_counts[low], item_counts[high]) > self.popular
            for part in (
                entries[:, ~is_hot],
                self._summed(self._terms(entries[:, is_hot])),
            ):
                payloads.append(self._for_tiles(part, rows["block"][0]))
        return pa.concat_tables(payloads).combine_chunks()

    def moments(self, payloads: pa.Table) -> pa.Table:
        """Return one row per item pair in a tile, sorted by pair, with item rating counts and aggregates."""
        aggregated = self._summed(self._terms_in(payloads))
        names = [
            "item_id",
            "neighbor_id",
            "item_n",
            "neighbor_n",
            "n_corated",
            *self.sums,
        ]
        return pa.table([*aggregated[:5].astype(np.int64), *aggregated[5:]], names)

    def questions(self, requests_and_ratings: pa.Table) -> pa.Table:
        """Build per-tile request payloads for the distinct item pairs in a block's :meth:`candidates`."""
        rows, _, _, pairs, _ = _build_candidates(requests_and_ratings)
        return self._for_tiles(pairs, rows["block"][0])

    def answers(self, payloads: pa.Table) -> pa.Table:
        """Build a response to each request payload in a tile, with the pair aggregates in request order."""
        requests = payloads.filter(np.asarray(payloads["width"]) == _REQUEST_WIDTH)
        requested_pairs = _decode_payloads(requests, _REQUEST_WIDTH)
        terms = self._terms_in(payloads)
        unique_idx, pair_idx = _deduplicate_pairs(
            *np.hstack([requested_pairs, terms[:2]])
        )
        request_pair_idx, term_pair_idx = np.split(pair_idx, [requested_pairs.shape[1]])
        totals = self._totals(terms[2:], term_pair_idx, len(unique_idx)).take(
            request_pair_idx, axis=1
        )
        metadata = (np.asarray(requests[name]) for name in ("tile", "block", "length"))
        return _encode_payloads(totals, *metadata, has_pairs=False)

    def candidates(
        self, requests_and_ratings: pa.Table, responses: pa.Table
    ) -> pa.Table:
        """Join each request to its user's ratings. Counts and aggregates list the smaller item id first.

        ``requests_and_ratings`` has the columns ``user_id, stripe, item_id, item_n, stars, is_request``.
        """
        rows, request_idx, rating_idx, pairs, pair_idx = _build_candidates(
            requests_and_ratings
        )
        request_order = np.argsort(self._tiles(pairs), kind="stable")
        totals = _decode_payloads(
            responses.sort_by("tile"), len(self.sums) + 1, has_pairs=False
        )
        totals = totals.take(np.argsort(request_order)[pair_idx], axis=1)
        columns = {
            "user_id": rows["user_id"][request_idx],
            "item_id": rows["item_id"][request_idx],
            "neighbor_id": rows["item_id"][rating_idx],
            "neighbor_stars": rows["stars"][rating_idx],
            "item_n": rows["item_n"][np.minimum(request_idx, rating_idx)],
            "neighbor_n": rows["item_n"][np.maximum(request_idx, rating_idx)],
            "n_corated": totals[0].astype(np.int64),
        }
        return pa.table(columns | dict(zip(self.sums, totals[1:])))

    @property
    def _n_keys(self) -> int:
        """Number of key rows per entry. Requested pairs omit the item counts, which the requester has."""
        return 4 if self.all_pairs else 2

    def _terms(self, entries: np.ndarray) -> np.ndarray:
        """Compute each co-rating's contribution to its pair's aggregates."""
        keys, values = np.split(entries, [self._n_keys])
        terms = [*keys, np.ones(entries.shape[1])]
        with np.errstate(all="ignore"):
            for a, b in zip(values[::2], values[1::2]):
                terms += [a, b, a * a, b * b, a * b]
        return np.array([*terms, values[-1], *values[:2]] if self.with_last else terms)

    def _terms_in(self, payloads: pa.Table) -> np.ndarray:
        terms = self._terms(
            _decode_payloads(
                payloads, self._n_keys + 2 * len(self.values) + self.with_last
            )
        )
        return np.hstack([terms, _decode_payloads(payloads, len(terms))])

    def _summed(self, terms: np.ndarray) -> np.ndarray:
        (keys, terms), (unique_idx, pair_idx) = np.split(
            terms, [self._n_keys]
        ), _deduplicate_pairs(*terms[:2])
        return np.vstack(
            [
                keys.take(unique_idx, axis=1),
                self._totals(terms, pair_idx, len(unique_idx)),
            ]
        )

    def _totals(
        self, terms: np.ndarray, pair_idx: np.ndarray, n_pairs: int
    ) -> np.ndarray:
        totals = np.array(
            [np.bincount(pair_idx, term, n_pairs) for term in terms], float
        )
        if self.with_last:
            last_terms = terms[-len(_LAST_RATER_COLUMNS) :]
            max_rater_ids = np.zeros(n_pairs)
            np.maximum.at(max_rater_ids, pair_idx, last_terms[0])
            is_last = last_terms[0] == max_rater_ids[pair_idx]
            totals[-len(_LAST_RATER_COLUMNS) :, pair_idx[is_last]] = last_terms[
                :, is_last
            ]
        return totals

    def _tiles(self, entries: np.ndarray) -> np.ndarray:
        """Hash-partition item pairs into tiles.

        With ``all_pairs``, a non-popular item's pairs are co-located so that files store its id only once.
        """
        salt = (
            entries[1] % np.ceil(entries[2] / self.popular)
            if self.all_pairs
            else entries[1]
        )
        hashes = (
            entries[0].astype(np.uint64) * _HASH_MULTIPLIER + salt.astype(np.uint64)
        ) * _HASH_MULTIPLIER
        return ((hashes >> 32) % self.n_tiles).astype(np.min_scalar_type(self.n_tiles))

    def _for_tiles(self, entries: np.ndarray, block: int) -> pa.Table:
        tiles = self._tiles(entries)
        tile_ids, lengths = np.unique(tiles, return_counts=True)
        sorted_entries = entries.take(np.lexsort((entries[0], tiles)), axis=1)
        return _encode_payloads(
            sorted_entries, tile_ids, np.full(len(tile_ids), block), lengths
        )


def _sort_and_group(
    table: pa.Table, group_col: str
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Sort by user, ``group_col`` and item; return the columns and each row's (user, ``group_col``) group id."""
    table = table.sort_by(
        [(name, "ascending") for name in ("user_id", group_col, "item_id")]
    )
    rows = {name: np.asarray(table[name]) for name in table.column_names}
    return rows, np.append(
        0, np.cumsum((np.diff(rows["user_id"]) != 0) | (np.diff(rows[group_col]) != 0))
    )


def _build_candidates(requests_and_ratings: pa.Table) -> tuple:
    """Join requests to ratings on user and stripe.

    Returns the sorted rows, each candidate's request and rating indices, the distinct item pairs,
    and each candidate's index into those pairs.
    """
    rows, group_ids = _sort_and_group(requests_and_ratings, "stripe")
    requests = np.flatnonzero(rows["is_request"])
    ratings = np.flatnonzero(~rows["is_request"])
    request_idx, rating_idx = range_join_indices(
        group_ids[ratings], group_ids[requests], 1
    )
    request_idx = requests[request_idx]
    rating_idx = ratings[rating_idx]
    # No rated item is encoded as 0, so it serves as the sentinel for unknown items.
    items = np.maximum(rows["item_id"], 0)
    pairs = np.array(
        [
            items[np.minimum(request_idx, rating_idx)],
            items[np.maximum(request_idx, rating_idx)],
        ]
    )
    unique_idx, pair_idx = _deduplicate_pairs(*pairs)
    return (
        rows,
        request_idx,
        rating_idx,
        pairs.take(unique_idx, axis=1).astype(float),
        pair_idx,
    )


def _deduplicate_pairs(
    low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one input index per distinct pair, sorted by pair, and the inverse indices as in ``np.unique``."""
    ranks = np.unique(low, return_inverse=True)[1]
    high = high.astype(np.int64)
    keys, inverse = np.unique(
        ranks * (high.max(initial=0) + 1) + high, return_inverse=True
    )
    unique_idx = np.empty(len(keys), np.int64)
    unique_idx[inverse] = np.arange(len(inverse))
    return unique_idx, inverse


def _encode_payloads(
    entries: np.ndarray,
    tiles: np.ndarray,
    blocks: np.ndarray,
    lengths: np.ndarray,
    has_pairs: bool = True,
) -> pa.Table:
    """Encode consecutive runs of entries as payloads, split into byte planes for better compression.

    Item ids are stored as integers. The first id of each pair is delta-encoded, which gives small
    values in a sorted run.
    """
    if has_pairs:
        pairs = entries[:2].astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        pairs[0] = np.diff(pairs[0], prepend=0)
        pairs[0, starts] = entries[0, starts]
        entries = np.vstack([pairs, entries[2:].view(np.int64)])
    planes = np.ascontiguousarray(entries).view(np.uint8).reshape(*entries.shape, 8).mT
    codec, ends = pa.Codec("zstd"), np.cumsum(lengths)
    compressed = [
        codec.compress(planes[..., a:b].tobytes(), asbytes=True)
        for a, b in zip(ends - lengths, ends)
    ]
    metadata = {
        "tile": tiles,
        "block": blocks,
        "width": np.full(len(tiles), len(entries)),
        "length": lengths,
    }
    metadata = {name: values.astype(np.int32) for name, values in metadata.items()}
    return pa.table(metadata | {"entries": pa.array(compressed, pa.binary())})


def _decode_payloads(
    payloads: pa.Table, width: int, has_pairs: bool = True
) -> np.ndarray:
    """Decode the entries of the payloads with the given ``width``, which identifies the payload type."""
    payloads = payloads.filter(np.asarray(payloads["width"]) == width)
    codec = pa.Codec("zstd")
    planes = [np.empty((width, 8, 0), np.uint8)]
    for length, compressed in zip(
        payloads["length"].to_pylist(), payloads["entries"].to_pylist()
    ):
        decompressed = codec.decompress(compressed, width * 8 * length)
        planes.append(np.frombuffer(decompressed, np.uint8).reshape(width, 8, length))
    entries = np.ascontiguousarray(np.concatenate(planes, axis=2).mT).view(float)[
        ..., 0
    ]
    if has_pairs:
        (deltas, high), lengths = entries[:2].view(np.int64).copy(), np.asarray(
            payloads["length"]
        )
        prefix_sums = np.append(0, np.cumsum(deltas))
        entries[:2] = (
            prefix_sums[1:]
            - np.repeat(prefix_sums[np.cumsum(lengths) - lengths], lengths),
            high,
        )
    return entries
