"""Column expressions for ratios, exact sums of fractions and confidence bounds."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit, sqrt, try_divide, when

from fanpulse.functions.columns import integer_divide

# Two-sided standard normal quantiles, by confidence level in percent.
Z_SCORES = {95: 1.959963985, 99: 2.575829304}

_LIMB_BASE = 2**23


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 for a zero denominator or null input (the convention for evaluation metrics)."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def ratio_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null for a zero denominator or null input (the convention for dashboard metrics)."""
    return try_divide(numerator, denominator)


def exact_fraction_sum(fractions: Iterable[tuple[Column, Column]]) -> Column:
    """Sum fractions given as (numerator, denominator) pairs of non-negative integers, rounding to a double only once.

    Adding rounded quotients would make equal sums differ in the last bit, which breaks ties and pushes scores
    across tier boundaries. Long division to 46 binary places keeps the arithmetic in integers, for sums under 128
    and denominators up to a trillion.
    """
    fixed_point, residual = lit(0), lit(0.0)
    for numerator, denominator in fractions:
        quotient = integer_divide(numerator, denominator)
        remainder = numerator % denominator
        for _ in range(2):
            shifted = remainder.cast("long") * _LIMB_BASE
            quotient = quotient * _LIMB_BASE + integer_divide(shifted, denominator)
            remainder = shifted % denominator
        fixed_point = fixed_point + quotient
        residual = residual + remainder / denominator
    return (fixed_point.cast("double") + residual) / float(_LIMB_BASE**2)


def wilson_bounds(
    successes: Column, trials: Column, confidence_pct: int = 95
) -> tuple[Column, Column]:
    """Return the lower and upper Wilson score bounds of a proportion; both are 0 when there are no trials."""
    if confidence_pct not in Z_SCORES:
        raise ValueError(f"confidence_pct must be one of {sorted(Z_SCORES)}")
    z = Z_SCORES[confidence_pct]
    x = successes.cast("double")
    n = trials.cast("double")
    centre = x + z * z / 2
    margin = z * sqrt(try_divide(x * (n - x), n) + z * z / 4)
    lower = when(x > 0, greatest((centre - margin) / (n + z * z), lit(0.0))).otherwise(
        0.0
    )
    upper = when(n > 0, least((centre + margin) / (n + z * z), lit(1.0))).otherwise(0.0)
    return lower, upper
