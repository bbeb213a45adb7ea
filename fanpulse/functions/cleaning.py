"""Column expressions for cleaning and normalizing stored values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, nanvl, rint, when

from fanpulse.functions.columns import as_column

MILLION = 1e6


def to_boolean(value: Column | str) -> Column:
    """Cast to boolean, treating non-zero numbers as true and null as false."""
    return coalesce(as_column(value).cast("boolean"), lit(False))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null. NaN would otherwise sort above every score."""
    return when(F.abs(value) < math.inf, as_column(value))


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None).cast("double"))


def to_millionths(value: Column | str) -> Column:
    """Round to six decimals and scale to integer millionths; return NaN for null or non-finite values.

    Integer sums are exact in any order, so mathematically equal means tie deterministically. Values are stored as
    doubles, which are exact up to 9e15 and never raise an overflow error. NaN propagates through sums.
    """
    scaled = as_column(value) * MILLION
    nearest = rint(scaled)
    # Decimal rounding is slow, and differs from binary rounding only near a .5 boundary.
    rounded = when(F.abs(scaled - nearest) < 0.49, nearest).otherwise(
        rint(F.round(finite_or_null(value), 6) * MILLION)
    )
    return coalesce(rounded, lit(math.nan))


def clamp(value: Column | str, lower: float = 0.0, upper: float = 1.0) -> Column:
    """Clamp the value to ``[lower, upper]``, preserving nulls."""
    value = as_column(value)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def truncate(value: Column) -> Column:
    """Truncate toward zero without an integer cast, which could overflow."""
    return value - value % 1


def stable_mean(value: Column) -> Column:
    """Aggregate to the mean, avoiding floating-point error when all values are equal."""
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))
