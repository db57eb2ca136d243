"""Arrow and NumPy helpers that run on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BATCH_BYTES = 2**21

# Fibonacci hashing: multiplying by 2**64 / golden ratio mixes every input bit into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap ``func`` in an Arrow UDF whose batches hold at most ``MAX_BATCH_BYTES``, or one oversized value."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _split_batch(batch))

    return F.arrow_udf(apply, return_type)


def _split_batch(values: pa.Array) -> Iterator[pa.Array]:
    if len(values) > 1 and values.nbytes > MAX_BATCH_BYTES:
        yield from _split_batch(values[: len(values) // 2])
        yield from _split_batch(values[len(values) // 2 :])
    elif len(values):
        yield values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive lengths to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and the offsets that delimit them."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`strings_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return all words in order, with the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = np.asarray(pc.binary_length(words)) > 0
    return (
        words.filter(non_empty),
        np.repeat(np.arange(len(texts)), word_lists.value_lengths())[non_empty],
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return an unsigned 64-bit hash per string, hashing each distinct value only once."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(value, seed) for value in distinct], np.uint64
    )
    return hashes[np.asarray(encoded.indices)]


class HashTable:
    """An immutable linear-probing hash table of non-negative integer keys and values, with vectorized lookups."""

    def __init__(self, entries: dict[int, int], missing: int):
        self._bits = (2 * len(entries) + 1).bit_length()
        self._keys = np.full(2**self._bits, -1, np.int64)
        self._values = np.full(2**self._bits, missing, np.int32)
        keys = np.fromiter(entries, np.int64)
        values = np.fromiter(entries.values(), np.int32)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up an array of 64-bit ``keys``, returning ``missing`` for those not found."""
        return self._values[self._slots(keys.ravel())].reshape(keys.shape)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot holding each key, or the first empty slot in its probe sequence."""
        slots = (
            keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(pending):
            slots[pending] = (slots[pending] + 1) & (len(self._keys) - 1)
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
        return slots
