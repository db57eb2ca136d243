"""Byte-level BPE encoding and decoding, with token ids that match tiktoken.

Each task pre-tokenizes its texts into pieces with a regex and encodes each distinct piece once.
Pieces of similar length are batched into a padded matrix. Each iteration merges the leftmost
lowest-rank pair in every row, drops one column and removes finished rows. No shuffle is needed.
"""

import base64
import heapq
from collections.abc import Mapping
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.linear_algebra import to_lists
from starcast.llm.arrays import (
    HashTable,
    batch_udf,
    bytes_to_strings,
    lengths_to_offsets,
    strings_to_bytes,
)
from starcast.llm.columns import null_to_empty

# Pre-tokenization regex for 50k byte-level vocabularies: contractions, letters, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix merging is quadratic in the width, so longer pieces use an equivalent heap-based algorithm.
MAX_MATRIX_WIDTH = 1_024

_NO_MERGE = np.iinfo(np.int32).max


class BytePairVocabulary:
    """A BPE vocabulary in which a token's rank is its id. Must include all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.padding = max(ranks.values()) + 1
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(self.padding)], pa.large_binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._merges = HashTable(pair_ranks, _NO_MERGE)

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairVocabulary":
        """Load a local rank file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair of ids, or ``_NO_MERGE`` if there is none."""
        return self._merges.get(left.astype(np.int64) << 32 | right)


def encode(
    docs: DataFrame, vocabulary: BytePairVocabulary, text: str = "text"
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, without truncation.

    Null or empty text yields an empty array. Special tokens are encoded as ordinary text, and invalid
    UTF-8 is replaced with U+FFFD. Duplicate rows are preserved, and empty input yields empty output.
    """
    encode_udf = batch_udf(partial(_encode, vocabulary), "array<int>")
    return docs.withColumn(
        "token_ids", encode_udf(F.make_valid_utf8(null_to_empty(text)))
    )


def decode(
    docs: DataFrame, vocabulary: BytePairVocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column. A truncated sequence may end mid-character.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    return docs.withColumn(
        "decoded", batch_udf(partial(_decode, vocabulary), "binary")(F.col(token_ids))
    )


def _encode(vocabulary: BytePairVocabulary, texts: pa.Array) -> pa.Array:
    pieces_by_text = list(
        map(regex.compile(vocabulary.pattern).findall, texts.to_pylist())
    )
    pieces = pa.array(
        list(chain.from_iterable(pieces_by_text)), pa.string()
    ).dictionary_encode()
    ids = _encode_pieces(vocabulary, pieces.dictionary.cast(pa.large_binary())).take(
        pieces.indices
    )
    text_offsets = np.asarray(ids.offsets)[
        lengths_to_offsets([len(text_pieces) for text_pieces in pieces_by_text])
    ]
    return pa.ListArray.from_arrays(text_offsets, ids.values)


def _encode_pieces(vocabulary: BytePairVocabulary, pieces: pa.Array) -> pa.ListArray:
    """Return the token ids of each piece. A piece already in the vocabulary maps directly to its id."""
    direct_ids = np.asarray(pc.index_in(pieces, vocabulary.tokens).fill_null(-1))
    widths = 2 ** np.ceil(np.log2(np.asarray(pc.binary_length(pieces)))).astype(
        np.int64
    )
    indices = [np.flatnonzero(direct_ids >= 0)]
    encoded = [to_lists(direct_ids[indices[0]], np.ones(len(indices[0])))]
    for width in np.unique(widths[direct_ids < 0]):
        indices.append(np.flatnonzero((widths == width) & (direct_ids < 0)))
        merge = _merge_in_matrix if width <= MAX_MATRIX_WIDTH else _merge_from_heap
        encoded.append(merge(vocabulary, pieces.take(indices[-1])))
    return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(indices)))


def _merge_in_matrix(vocabulary: BytePairVocabulary, pieces: pa.Array) -> pa.ListArray:
    data, offsets = strings_to_bytes(pieces)
    lengths = np.diff(offsets)
    # The last column is always padding, so it acts as a sentinel for both ends of a row.
    width = lengths.max() + 1
    result = np.full((len(pieces), width), vocabulary.padding, np.int32)
    ids = result.copy()
    ids[np.arange(width) < lengths[:, None]] = vocabulary.byte_ids[data]
    ranks = vocabulary.merged(ids, np.roll(ids, -1, axis=1))
    active_rows = np.arange(len(pieces))
    while len(active_rows):
        pos = ranks.argmin(axis=1)
        merged_ids = ranks[np.arange(len(active_rows)), pos]
        can_merge = merged_ids != _NO_MERGE
        result[active_rows[~can_merge], :width] = ids[~can_merge]

        keep_mask = can_merge[:, None] & (np.arange(width) != pos[:, None] + 1)
        active_rows = active_rows[can_merge]
        pos = pos[can_merge]
        merged_ids = merged_ids[can_merge]
        width = width - 1
        ids = ids[keep_mask].reshape(-1, width)
        ranks = ranks[keep_mask].reshape(-1, width)
        row_idx = np.arange(len(active_rows))
        ids[row_idx, pos] = merged_ids
        ranks[row_idx, pos - 1] = vocabulary.merged(ids[row_idx, pos - 1], merged_ids)
        ranks[row_idx, pos] = vocabulary.merged(merged_ids, ids[row_idx, pos + 1])
    is_token = result != vocabulary.padding
    return to_lists(result[is_token], is_token.sum(axis=1))


def _merge_from_heap(vocabulary: BytePairVocabulary, pieces: pa.Array) -> pa.ListArray:
    ranks = {
        token: rank
        for rank, token in enumerate(vocabulary.tokens.to_numpy(zero_copy_only=False))
    }

    def encode_piece(piece: bytes) -> list[int]:
        # Tokens form a linked list indexed by start offset; a token removed by a merge has its end set to None.
        size = len(piece)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = []

        def push_candidate(start: int, end: int) -> None:
            if (
                start >= 0
                and end <= size
                and (rank := ranks.get(piece[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, end))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := ends[start]) and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, None, start
                push_candidate(prev_starts[start], end)
                push_candidate(start, ends[end])
        return [
            ranks[piece[start : ends[start]]] for start in range(size) if ends[start]
        ]

    return pa.array(
        [encode_piece(piece) for piece in pieces.to_pylist()], pa.list_(pa.int32())
    )


def _decode(vocabulary: BytePairVocabulary, id_lists: pa.Array) -> pa.Array:
    ids = np.asarray(id_lists.flatten().fill_null(-1))
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    )
    row_offsets = lengths_to_offsets(np.asarray(id_lists.value_lengths().fill_null(0)))
    data, token_offsets = strings_to_bytes(tokens)
    n_unknown = np.diff(np.searchsorted(np.flatnonzero(tokens.is_null()), row_offsets))
    is_valid = np.asarray(id_lists.is_valid()) & (n_unknown == 0)
    return pc.if_else(
        is_valid, bytes_to_strings(data, token_offsets[row_offsets]), None
    ).cast(pa.binary())
