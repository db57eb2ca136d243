"""Compact random hyperplane sketches (SimHash) for pruning dissimilar vector pairs.

Each bit records which side of a random hyperplane a vector lies on. Regardless of the data
distribution, two vectors differ in a given bit with probability angle / pi. See Charikar,
"Similarity Estimation Techniques from Rounding Algorithms", STOC 2002.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from starcast.llm.cross_polytope import normalize_rows

SKETCH_WORDS = 4
_BITS = 64 * SKETCH_WORDS


@dataclass(frozen=True)
class SignSketch:
    """SimHash filter that accepts pairs of sketches with a Hamming distance of at most ``max_distance``."""

    max_distance: int
    seed: int

    @classmethod
    def for_recall(cls, cosine: float, recall: float, seed: int) -> "SignSketch":
        """Create a filter with the smallest ``max_distance`` that achieves ``recall`` at similarity ``cosine``."""
        flip_prob = math.acos(cosine) / math.pi
        distance_pmf = (
            math.comb(_BITS, n) * flip_prob**n * (1 - flip_prob) ** (_BITS - n)
            for n in range(_BITS)
        )
        return cls(sum(cdf < recall for cdf in accumulate(distance_pmf)), seed)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sketch as a row of ``SKETCH_WORDS`` 64-bit integers."""
        hyperplanes = np.random.default_rng([self.seed, _BITS]).normal(
            size=(vectors.shape[1], _BITS)
        )
        return np.packbits(normalize_rows(vectors) @ hyperplanes > 0, axis=1).view(
            np.int64
        )

    def close(self, sketches: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking, for each sketch, the ``other_sketches`` within ``max_distance``."""
        distances = np.zeros((len(sketches), len(other_sketches)), np.uint16)
        for word, other_word in zip(
            sketches.view(np.uint64).T, other_sketches.view(np.uint64).T
        ):
            distances += np.bitwise_count(word[:, None] ^ other_word)
        return distances <= self.max_distance
