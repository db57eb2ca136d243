"""The similarity weight between two items, computed from additive sums over their common raters.

Each item's stars are mean-centered before the two are compared. The modes differ in the choice of
mean and norm:

``diluted``
    The mean is the common raters' star sum divided by the count of *all* the item's raters, and the
    weight is the cosine similarity of the centered vectors. On sparse data the means are near zero
    and the weights positive, which keeps a weighted average of stars within the rating scale.
``pearson``
    Standard Pearson correlation: the mean is taken over the common raters only. It is invariant to
    a shift of either item's stars, so it uses sums of stars centered near zero, which stay exact on
    any rating scale.
``as_coded``
    The ``diluted`` numerator divided by norms taken from a single common rater, the one with the
    highest id. Its magnitude is unbounded. It exists to reproduce results computed with that formula.

Because the sums are additive, they combine map-side, and a rating's contribution can be added or
subtracted incrementally.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.numbers import is_finite, round_to_nine_decimals

MODES = ("diluted", "pearson", "as_coded")
MOMENTS = ("n_corated", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
CENTERED_MOMENTS = tuple(f"centered_{name}" for name in MOMENTS[1:])

CANCELLATION_TOLERANCE = 1e-13


def moment_terms(a: str, b: str) -> dict[str, Column]:
    """Return one common rater's contribution to each moment, given rating columns ``a`` and ``b``."""
    terms = ("1", a, b, f"{a} * {a}", f"{b} * {b}", f"{a} * {b}")
    return dict(zip(MOMENTS, map(F.expr, terms)))


def raw_weight(mode: str = "diluted") -> Column:
    """Return the unrounded weight, or null where it is undefined.

    Reads the ``MOMENTS`` or ``CENTERED_MOMENTS``, the rater counts ``item_n`` and ``neighbor_n``
    and, for ``as_coded``, the stars ``last_a`` and ``last_b`` of the common rater with the highest id.
    """
    if mode not in MODES:
        raise ValueError(
            f"unknown weight mode {mode!r}; choose from {', '.join(MODES)}"
        )
    divisors = (
        ("n_corated", "n_corated") if mode == "pearson" else ("item_n", "neighbor_n")
    )
    a, b = (f"double({name})" for name in divisors)
    sum_a, sum_b, sum_aa, sum_bb, sum_ab = (
        CENTERED_MOMENTS if mode == "pearson" else MOMENTS[1:]
    )

    # The numerator and denominator are scaled by the two means' divisors, which defers division to
    # the last step, so whole or half stars give exact zeros and exact ties.
    numerator = _stable_difference_sql(
        f"{a} * {b} * {sum_ab}", f"({a} + {b} - n_corated) * {sum_a} * {sum_b}"
    )
    if mode == "as_coded":
        last_a = _stable_difference_sql(f"{a} * last_a", sum_a)
        last_b = _stable_difference_sql(f"{b} * last_b", sum_b)
        return F.expr(f"try_divide({numerator}, abs({last_a} * {last_b}))")
    sq_norm_a = _stable_difference_sql(
        f"{a} * {a} * {sum_aa}", f"(2 * {a} - n_corated) * {sum_a} * {sum_a}"
    )
    sq_norm_b = _stable_difference_sql(
        f"{b} * {b} * {sum_bb}", f"(2 * {b} - n_corated) * {sum_b} * {sum_b}"
    )
    return F.expr(f"try_divide({numerator}, sqrt({sq_norm_a} * {sq_norm_b}))")


def finalize_weight(weight: Column) -> Column:
    """Round a raw weight to nine decimals for storage and comparison. Undefined weights become 0."""
    return F.when(is_finite(weight), round_to_nine_decimals(weight)).otherwise(0.0)


def _stable_difference_sql(left: str, right: str) -> str:
    """Build SQL for ``left - right`` that gives exactly 0 if the two differ only by floating-point error."""
    return f"if(abs({left} - {right}) > {CANCELLATION_TOLERANCE} * abs({left}), {left} - {right}, 0D)"
