"""Detect and collapse periodic runs of words (tandem repeats) in text.

The search uses a dictionary of basic factors: for each power of two, equal word sequences of that
length get the same integer id, or "name" (Karp, Miller and Rosenberg, 1972). Occurrences of a factor
within twice its length form a few arithmetic progressions, which yield candidate periods. Each
candidate is extended by comparing names, and the resulting runs are deduplicated.

Each task searches a batch of texts as one array. Unique factors are pruned before the length doubles,
so typical prose takes only a few passes and the worst case takes a logarithmic number.
No shuffle is required.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.linear_algebra import to_lists
from starcast.llm.arrays import batch_udf, lengths_to_offsets, split_words
from starcast.llm.columns import pack, unpack

MIN_RUN_WORDS = 12

_RESULT_SCHEMA = (
    "runs array<struct<start long, length long, period long>>, collapsed string"
)
_WORD = re.compile(rb"\S+")


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Add the ``runs`` found in the full ``text``, and a ``collapsed`` text with each reduced to one period.

    A run is a maximal span of at least ``min_words`` words and at least two periods in which words
    one period apart are identical. Each is a struct of zero-based ``start``, ``length`` and smallest
    ``period``, all measured in words. Runs may overlap or nest, and are sorted by start and then
    by period.

    Words after the first period of any run are deleted with their preceding whitespace; all other
    bytes are preserved. Null or blank text has no runs and is unchanged. Other columns may be null.
    Duplicate rows are kept and get the same result. Empty input returns an empty DataFrame.
    """
    collapse_udf = batch_udf(partial(_collapse_runs_batch, min_words), _RESULT_SCHEMA)
    with_runs = pack(docs, text=F.col("text")).withColumn("found", collapse_udf("text"))
    outputs = {
        "runs": F.col("found.runs"),
        "collapsed": F.coalesce("found.collapsed", "text"),
    }
    return unpack(with_runs.withColumns(outputs), *outputs)


def find_runs(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``start, length, period`` arrays for all runs in a sequence of non-negative integers."""
    dictionary = list(_basic_factors(symbols))
    candidates = [batch for factors in dictionary for batch in factors.proposals()]
    start, period = np.concatenate([np.zeros((2, 0), np.int64), *candidates], axis=1)
    is_left_maximal = (start == 0) | (symbols[start - 1] != symbols[start + period - 1])
    start = start[is_left_maximal]
    period = period[is_left_maximal]

    length = period.copy()
    for factors in reversed(dictionary):
        left_names = factors.names[start + length - period]
        right_names = factors.names[start + length]
        length += factors.length * ((left_names == right_names) & (right_names > 0))

    # Deduplicate: a run is also found at multiples of its period, and may be found from both directions.
    runs = np.stack([start, length, period])[
        :, length >= np.maximum(min_length, 2 * period)
    ]
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return tuple(runs[:, np.lexsort((runs[2], runs[0]))])


@dataclass(frozen=True)
class _Factors:
    """The factors of a given ``length`` that occur more than once.

    ``places`` holds their start positions, sorted by name and then position. ``names`` holds the factor
    id at each position, plus a trailing sentinel; it is 0 where no repeated factor starts.
    """

    length: int
    places: np.ndarray
    names: np.ndarray

    def proposals(self) -> Iterator[np.ndarray]:
        """Yield candidate ``start, period`` arrays covering all runs with a period in ``[length, 2 * length)``.

        The first factor of such a run recurs one period later. Occurrences at most ``length / 2`` apart
        form a progression in which all but the head are preceded by the same symbol. The run's two
        occurrences have different preceding symbols, or it would start earlier, so one must be a head.
        Each occurrence is therefore paired only with the heads in range: at most four on either side.
        """
        is_head = np.diff(self.names[self.places], prepend=0) != 0
        is_head |= 2 * np.diff(self.places, prepend=0) > self.length
        # The trailing sentinel (name 0) terminates the scan in either direction.
        heads = np.append(self.places[is_head], len(self.names) - 1)
        for step in (1, -1):
            positions = self.places
            progression = np.cumsum(is_head) - 1
            while len(positions):
                progression = progression + step
                neighbors = heads[progression]
                distances = np.abs(neighbors - positions)
                in_range = (distances < 2 * self.length) & (
                    self.names[neighbors] == self.names[positions]
                )
                is_valid = in_range & (distances >= self.length)
                yield np.stack(
                    [
                        np.minimum(positions[is_valid], neighbors[is_valid]),
                        distances[is_valid],
                    ]
                )
                positions = positions[in_range]
                progression = progression[in_range]


def _basic_factors(symbols: np.ndarray) -> Iterator[_Factors]:
    """Yield repeated factors of length 1, 2, 4, etc., deriving each name from the names of its two halves."""
    length = 1
    positions = np.arange(len(symbols))
    keys = symbols
    while len(positions):
        order = np.argsort(keys, kind="stable")
        is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
        is_repeated = ~(is_boundary[:-1] & is_boundary[1:])
        positions = positions[order[is_repeated]]
        names = np.zeros(len(symbols) + 1, np.int32)
        names[positions] = np.cumsum(is_boundary[:-1][is_repeated])
        yield _Factors(length, positions, names)
        positions = positions[names[positions + length] > 0]
        keys = names[positions].astype(np.int64) << 32 | names[positions + length]
        length *= 2


def _collapse_runs_batch(min_words: int, texts: pa.Array) -> pa.Array:
    words, word_to_text = split_words(texts)
    # Include the text index in each symbol so that runs cannot cross text boundaries.
    symbols = word_to_text << 32 | np.asarray(words.dictionary_encode().indices)
    start, length, period = find_runs(symbols, min_words)
    text_indices = word_to_text[start]
    start = start - np.searchsorted(word_to_text, text_indices)

    n_runs = np.bincount(text_indices, minlength=len(texts))
    offsets = lengths_to_offsets(n_runs)
    repeat_spans = np.column_stack([start + period, start + length])
    collapsed = [None] * len(texts)
    for i in np.flatnonzero(n_runs):
        spans = repeat_spans[offsets[i] : offsets[i + 1]].tolist()
        collapsed[i] = _remove_word_spans(texts[i].as_buffer().to_pybytes(), spans)
    runs = pa.StructArray.from_arrays(
        [start, length, period], ["start", "length", "period"]
    )
    columns = [
        to_lists(runs, n_runs),
        pa.array(collapsed, pa.binary()).view(pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])


def _remove_word_spans(text: bytes, spans: list[list[int]]) -> bytes:
    """Remove the words in the half-open ``spans``, which may overlap but must not include word 0."""
    word_ends = [word.end() for word in _WORD.finditer(text)]
    segments, cursor = [], 0
    for start, end in sorted(spans):
        segments.append(text[cursor : word_ends[start - 1]])
        cursor = max(cursor, word_ends[end - 1])
    return b"".join([*segments, text[cursor:]])
