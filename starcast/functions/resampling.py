"""Bootstrap sampling with replacement across blocks of rows, with no communication between blocks.

This module is pickled by value, so executors need numpy but not this package.
"""

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class BootstrapResamples:
    """``count`` resamples of ``n_rows`` draws each, over zero-indexed rows partitioned into blocks."""

    count: int
    n_rows: int
    block_size: int
    seed: int

    def draws_in(self, block: int) -> np.ndarray:
        """Return the number of draws that each resample takes from ``block``.

        The draws are split recursively between the two halves of the block range. Each split has its own
        seed, so every block in that range computes the same split and the counts add up to ``n_rows``.
        """
        low, high, draws = (
            0,
            -(-self.n_rows // self.block_size),
            np.full(self.count, self.n_rows),
        )
        while high - low > 1:
            middle = (low + high) // 2
            start, split, end = (
                min(n * self.block_size, self.n_rows) for n in (low, middle, high)
            )
            left_draws = self._generator(low, high).binomial(
                draws, (split - start) / (end - start)
            )
            low, high, draws = (
                (low, middle, left_draws)
                if block < middle
                else (middle, high, draws - left_draws)
            )
        return draws

    def sums_in(self, block: int, rows: np.ndarray) -> np.ndarray:
        """Return, for each resample, the sum of the ``rows`` it samples from ``block``."""
        rng = self._generator(block, block + 1)
        size = len(rows)
        samples = (rng.integers(size, size=n) for n in self.draws_in(block))
        return np.array(
            [np.bincount(indices, minlength=size) @ rows for indices in samples]
        )

    def _generator(self, low: int, high: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, low, high])
