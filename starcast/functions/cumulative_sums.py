"""Executor-side, two-sided CUSUM for detecting drift in an item's ratings.

This module is pickled by value, so executors do not need this package.
"""

import sys
from dataclasses import dataclass

from pyspark import cloudpickle

from starcast.functions.numbers import BILLION

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class DriftThresholds:
    """The deviation allowed per rating, in stars, and the cumulative excess that triggers an alarm."""

    slack: float = 0.5
    threshold: float = 4.0


@dataclass
class CusumState:
    """An item's cumulative rating deviations above and below its baseline since the last alarm."""

    limits: DriftThresholds
    rise: float = 0.0
    fall: float = 0.0

    def add(self, n: int, mean_shift: float) -> tuple[float, float, str]:
        """Add ``n`` ratings averaging ``mean_shift`` above the baseline and return ``rise, fall, alarm``."""
        rise = max(0.0, self.rise + n * (mean_shift - self.limits.slack))
        fall = max(0.0, self.fall - n * (mean_shift + self.limits.slack))
        threshold = round(self.limits.threshold * BILLION)
        is_up, is_down = (total * BILLION + 0.5 >= threshold for total in (rise, fall))
        self.rise, self.fall = (0.0, 0.0) if is_up or is_down else (rise, fall)
        return rise, fall, "up" if is_up else "down" if is_down else "none"
