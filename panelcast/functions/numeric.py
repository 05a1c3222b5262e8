"""Numeric column expressions that safely handle null, zero and negative values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absolute tolerance below which a computed value is treated as floating-point error around zero.
ZERO_TOLERANCE = 1e-6

# Relative tolerance for differences caused only by floating-point summation order.
_RELATIVE_TOLERANCE = 1e-13


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null so that aggregates skip them."""
    number = value.cast("double")
    return F.when(F.abs(number) < math.inf, number)


def zero_if_negligible(value: Column) -> Column:
    """Replace values whose magnitude is below ``ZERO_TOLERANCE`` with zero."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def relative_change(value: Column, base: Column) -> Column:
    """Return the relative change from ``base``, using ``max(abs(base), 1)`` as the denominator."""
    return (value - base) / F.greatest(F.abs(base), F.lit(1.0))


def uplift_percent(value: Column, base: Column) -> Column:
    """Return the percentage uplift of ``value`` over ``base``, or null if ``base`` is zero."""
    return (F.try_divide(value, base) - 1) * 100


def correlation(left: Column, right: Column, min_pairs: int = 3) -> Column:
    """Return a Pearson correlation aggregate over the rows where both values are non-null.

    The result is null if there are fewer than ``min_pairs`` pairs or either column is constant.
    Spark's ``corr`` would fail on a constant column in ANSI mode.
    """
    x = F.when(right.isNotNull(), left)
    y = F.when(left.isNotNull(), right)
    is_defined = (F.count(x) >= min_pairs) & _has_variation(x) & _has_variation(y)
    return F.when(
        is_defined, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def _has_variation(value: Column) -> Column:
    return F.max(value) - F.min(value) > F.abs(F.max(value)) * _RELATIVE_TOLERANCE


def quantile_of_sorted(values: Column, probability: float) -> Column:
    """Return the exact, linearly interpolated quantile of an ascending array, or null if empty."""
    position = (F.size(values) - 1) * probability
    lower = F.get(values, F.floor(position).cast("int"))
    upper = F.get(values, F.ceil(position).cast("int"))
    return lower + (upper - lower) * (position - F.floor(position))
