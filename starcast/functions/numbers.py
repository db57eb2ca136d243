"""Floating-point helpers that keep comparisons and ties reproducible."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BILLION = 1e9

_MAX_EXACT_INTEGER = 2.0**53


def is_finite(value: Column) -> Column:
    """Return true for a finite number, and false (never null) for null, NaN or infinity."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def to_billionths(value: Column) -> Column:
    """Scale ``value`` to a whole number of billionths, rounding half away from zero.

    The result stays a double to avoid integer overflow, and sums of these values are exact
    regardless of the order in which Spark adds them.
    """
    scaled = F.abs(value) * BILLION + 0.5
    return (
        F.signum(value)
        * F.when(scaled < _MAX_EXACT_INTEGER, F.floor(scaled)).otherwise(scaled)
        + 0.0
    )


def round_to_nine_decimals(value: Column) -> Column:
    """Round ``value`` to nine decimal places, avoiding the per-row BigDecimal that ``F.round`` allocates."""
    return to_billionths(value) / BILLION


def dot(left: Column | list[Column], right: Column | list[Column], size: int) -> Column:
    """Compute the dot product of two fixed-size arrays, unrolled to stay within whole-stage codegen."""
    return sum((left[i] * right[i] for i in range(1, size)), left[0] * right[0])
