"""Multiprobe cross-polytope locality-sensitive hashing (LSH).

Each vector is pseudo-randomly rotated by three passes of sign flips and fast Hadamard transforms,
then hashed to the nearest signed axis. The next-nearest keys are used as additional probes.
See Andoni et al., "Practical and Optimal LSH for Angular Distance", NIPS 2015.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_ROTATION_PASSES = 3
_TRIAL_PAIRS = 4_000
_MIN_DIMENSIONS = 2


def padded_width(dimensions: int) -> int:
    """Return the power-of-two width to pad vectors to. The minimum ensures enough distinct rotations."""
    return max(1 << (dimensions - 1).bit_length(), 32)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """An LSH family with ``tables`` independent hash tables and ``probes`` probes per table.

    A key concatenates one signed axis per entry of ``axes``, which gives the number of axes to choose from.
    With multiple entries, the last may be below ``width``, so the bucket count scales gradually with the data.
    """

    width: int
    axes: tuple[int, ...]
    probes: int
    tables: int
    seed: int

    @classmethod
    def for_recall(
        cls, width: int, n_buckets: float, cosine: float, recall: float, seed: int
    ) -> "CrossPolytopeHash":
        """Build a family with at least ``n_buckets`` buckets and enough tables for ``recall`` at ``cosine``.

        The per-table collision probability is estimated on random pairs. Random rotation makes the
        estimate data-independent, and more similar pairs have higher recall.
        """
        axes = [width]
        while (n_buckets := n_buckets / (2 * axes[-1])) > 1:
            axes.append(min(max(math.ceil(n_buckets / 2), _MIN_DIMENSIONS), width))
        single_table = cls(
            width, tuple(axes), probes=2 * len(axes) + 1, tables=1, seed=seed
        )
        left, orthogonal = np.random.default_rng(seed).normal(
            size=(2, _TRIAL_PAIRS, width)
        )
        left = normalize_rows(left)
        orthogonal = normalize_rows(
            orthogonal - (orthogonal * left).sum(axis=1, keepdims=True) * left
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        keys_a = single_table.keys(left)[:, 0]
        keys_b = single_table.keys(right)[:, 0]
        n_missed = np.count_nonzero(
            ~(probes_home_bucket(keys_a, keys_b) | probes_home_bucket(keys_b, keys_a))
        )
        miss_rate = (n_missed + 1) / (_TRIAL_PAIRS + 2)
        return replace(single_table, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return hash keys indexed by (vector, table, probe). The first probe is the vector's home bucket."""
        shape = (self.tables, len(self.axes), _ROTATION_PASSES, self.width, 1)
        signs = np.random.default_rng(self.seed).choice([-1.0, 1.0], shape)
        columns = np.pad(
            normalize_rows(vectors).T, ((0, self.width - vectors.shape[1]), (0, 0))
        )
        return np.stack(
            [self._probes(columns, table_signs) for table_signs in signs], axis=1
        )

    def _probes(self, columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
        n = columns.shape[1]
        keys, costs = np.zeros((n, 1), np.int64), np.zeros((n, 1))
        for hash_signs, n_axes in zip(signs, self.axes):
            rotated = columns
            for flips in hash_signs:
                rotated = hadamard(rotated * flips)
            axes = np.argsort(-np.abs(rotated[:n_axes].T), axis=1, kind="stable")[
                :, : self.probes
            ]
            coords = np.take_along_axis(rotated.T, axes, axis=1)
            vertices = 2 * axes + (coords < 0)
            penalties = (np.abs(coords[:, :1]) - np.abs(coords)) ** 2

            keys = (keys[:, :, None] * 2 * self.width + vertices[:, None]).reshape(
                n, -1
            )
            costs = (costs[:, :, None] + penalties[:, None]).reshape(n, -1)
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys, costs = (
                np.take_along_axis(values, best_probes, axis=1)
                for values in (keys, costs)
            )
        return keys


def probes_home_bucket(probes: np.ndarray, other_probes: np.ndarray) -> np.ndarray:
    """Check, for each row, whether ``probes`` includes the other vector's home bucket."""
    return (probes == other_probes[:, :1]).any(axis=1)


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The length must be a power of two."""
    width, n = columns.shape
    for level in range(width.bit_length() - 1):
        upper, lower = columns.reshape(-1, 2, n << level).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(width, n) / math.sqrt(width)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, prescaling to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
