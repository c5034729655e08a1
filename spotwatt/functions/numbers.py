"""Numeric helpers for measures that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotwatt.functions.columns import ColumnOrName, column

# Floating-point sums are order-dependent, so means within this relative tolerance count as equal.
ROUNDING_TOLERANCE = 1e-13

# Computed values that match to this many decimal places are ranked as ties.
RANKING_DECIMALS = 9


def is_finite(value: ColumnOrName) -> Column:
    """Check whether the value is finite. NaN is excluded because Spark orders it above infinity."""
    value = column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), column(value))


def nan_as_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.nanvl(column(value), F.lit(None).cast("double"))


def clip(value: Column, limit: float) -> Column:
    """Clamp a non-null value to the range ``[-limit, limit]``."""
    return F.greatest(F.lit(-limit), F.least(value, F.lit(limit)))


def sum_skipping_nan(value: ColumnOrName) -> Column:
    """Sum a group's non-NaN values, returning 0 if there are none."""
    return F.coalesce(F.sum(nan_as_null(value)), F.lit(0.0))


def has_variation(value: ColumnOrName) -> Column:
    """Check whether a group's values differ. Unlike variance, this has no rounding error."""
    return F.min(value) < F.max(value)


def stable_mean(value: ColumnOrName) -> Column:
    """Compute a group's mean, returning the exact value when all values are equal."""
    return F.when(has_variation(value), F.avg(value)).otherwise(F.min(value))


def is_below(value: ColumnOrName, other: ColumnOrName) -> Column:
    """Check whether ``value < other`` beyond the rounding tolerance; null for null or NaN input."""
    value = nan_as_null(value)
    other = nan_as_null(other)
    tolerance = F.least(F.abs(value), F.abs(other)) * ROUNDING_TOLERANCE
    return (value < other) & (other - value >= tolerance)


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round half to even by scaling and rounding to the nearest integer, matching NumPy."""
    scale = 10**decimals
    return F.rint(column(value) * scale) / scale
