"""Count the tokens a unigram tokenizer would produce for each text, without materializing them.

Texts are split into pre-tokens at boundaries that no vocabulary piece can span, so their best
segmentations combine into that of the whole text. Each task inserts its distinct pre-tokens into a
trie, level by level. A node's forward score depends only on its prefix, so it is computed once for
all pre-tokens with that prefix. Token counts are read from the terminal nodes. No shuffle is needed.
"""

import math
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import HashTable, batch_udf, bytes_to_strings, strings_to_bytes
from starcast.llm.columns import null_to_empty, pack, unpack

# Longer pre-tokens are scored separately: each would be an unshared branch costing one trie level per byte.
MAX_TRIE_DEPTH = 1_024

# As in SentencePiece: the space symbol, and how far an unknown character scores below the lowest piece.
SPACE_SIGN = "▁"
UNKNOWN_PENALTY = 10.0

_NO_MATCH, _NEW_MATCH = 0, 1


class UnigramVocabulary:
    """Pieces and their log probabilities. Out-of-vocabulary characters fall back to one token per byte."""

    def __init__(self, log_probabilities: Mapping[str, float]):
        pieces = {
            text.replace(SPACE_SIGN, " ").encode(): score
            for text, score in log_probabilities.items()
        }
        unknown_score = min(pieces.values()) - UNKNOWN_PENALTY
        # The leading byte carries the score of the whole character; UTF-8 continuation bytes score 0.
        byte_fallback = {
            bytes([byte]): 0.0 if byte >> 6 == 0b10 else unknown_score
            for byte in range(256)
        }
        partial_pieces = {
            piece[:end]: -math.inf for piece in pieces for end in range(2, len(piece))
        }
        self.prefix_scores = partial_pieces | byte_fallback | pieces
        self.longest = max(map(len, self.prefix_scores))

        # The state of a partial match is the ID of the prefix consumed so far.
        state_ids = {
            prefix: n for n, prefix in enumerate([b"", *self.prefix_scores], _NEW_MATCH)
        }
        transitions = {
            state_ids[prefix[:-1]] << 8 | prefix[-1]: state_ids[prefix]
            for prefix in self.prefix_scores
        }
        self.next_match = HashTable(transitions, _NO_MATCH)
        self.match_scores = np.array(
            [-math.inf, -math.inf, *self.prefix_scores.values()]
        )
        self.spanned = np.zeros(2**16, bool)
        self.spanned[
            [
                int.from_bytes(prefix[-2:])
                for prefix in self.prefix_scores
                if len(prefix) > 1
            ]
        ] = True

    @classmethod
    def load(cls, path: str) -> "UnigramVocabulary":
        """Load a local SentencePiece model.

        A BPE model stores ranks instead of probabilities. Its pieces are assigned Zipfian probabilities,
        so token counts only approximate those of the original tokenizer.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            n
            for n in range(model.get_piece_size())
            if not any(check(n) for check in reserved_checks)
        ]
        scores = model.get_score(ids)
        if all(score.is_integer() for score in scores):
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum()).tolist()
        return cls(dict(zip(model.id_to_piece(ids), scores)))


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``log_probability`` for the most likely segmentation of each full text.

    A space is prepended to each text, as in SentencePiece. Null or empty texts have no tokens and
    a log probability of 0. Ties go to the segmentation that ends in the longer piece.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    normalized = F.concat(
        F.lit(" "), F.replace(text_col, F.lit(SPACE_SIGN), F.lit(" "))
    )
    count_udf = batch_udf(
        partial(_count_tokens_batch, vocabulary),
        "n_tokens long, log_probability double",
    )
    with_counts = pack(
        docs, counts=count_udf(null_to_empty(F.when(F.col(text_col) != "", normalized)))
    )
    return unpack(with_counts.select("row", "counts.*"), "n_tokens", "log_probability")


def _count_tokens_batch(vocabulary: UnigramVocabulary, texts: pa.Array) -> pa.Array:
    data, text_offsets = strings_to_bytes(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.spanned[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = bytes_to_strings(data, boundaries).dictionary_encode()

    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, text_offsets))
    )
    counts, scores = (
        np.bincount(text_ids, values[np.asarray(pre_tokens.indices)], len(texts))
        for values in _terminal_values(vocabulary, pre_tokens.dictionary)
    )
    columns = [counts.astype(np.int64), scores.astype(np.float64)]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "log_probability"])


def _terminal_values(
    vocabulary: UnigramVocabulary, pre_tokens: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and score at each pre-token's terminal trie node."""
    data, offsets = strings_to_bytes(pre_tokens)
    lengths = np.diff(offsets)
    final_counts = np.zeros(len(lengths), np.int64)
    final_scores = np.zeros(len(lengths))
    for i in np.flatnonzero(lengths > MAX_TRIE_DEPTH):
        final_counts[i], final_scores[i] = _score_single_pre_token(
            vocabulary, pre_tokens[i].as_py()
        )

    # One row per node at the current level, and one column per ancestor where a piece may start,
    # shallowest first. Cells hold the piece's match state and the ancestor's forward score and count.
    matches, scores, counts = (
        np.full((1, 1), _NEW_MATCH),
        np.zeros((1, 1)),
        np.zeros((1, 1), np.int32),
    )
    active = np.flatnonzero(lengths <= MAX_TRIE_DEPTH)
    node, depth = np.zeros(len(active), np.int64), 0
    while len(active):
        edges, node = np.unique(
            node << 8 | data[offsets[active] + depth], return_inverse=True
        )
        parent, byte, row_ids = edges >> 8, edges & 255, np.arange(len(edges))
        matches, scores, counts = (
            arr[parent, -vocabulary.longest :] for arr in (matches, scores, counts)
        )
        matches = vocabulary.next_match.get(matches << 8 | byte[:, None])
        candidate_scores = scores + vocabulary.match_scores[matches]
        best = candidate_scores.argmax(axis=1)
        matches = np.column_stack([matches, np.full(len(edges), _NEW_MATCH)])
        scores = np.column_stack([scores, candidate_scores[row_ids, best]])
        counts = np.column_stack([counts, counts[row_ids, best] + 1])

        depth += 1
        is_terminal = lengths[active] == depth
        final_counts[active[is_terminal]] = counts[node[is_terminal], -1]
        final_scores[active[is_terminal]] = scores[node[is_terminal], -1]
        active = active[~is_terminal]
        node = node[~is_terminal]
    return final_counts, final_scores


def _score_single_pre_token(
    vocabulary: UnigramVocabulary, pre_token: bytes
) -> tuple[int, float]:
    size = len(pre_token)
    counts = [0] * (size + 1)
    scores = [0.0] + [-math.inf] * size
    for start in range(size):
        for end in range(start + 1, size + 1):
            if (score := vocabulary.prefix_scores.get(pre_token[start:end])) is None:
                break
            if scores[start] + score > scores[end]:
                counts[end], scores[end] = counts[start] + 1, scores[start] + score
    return counts[-1], scores[-1]
