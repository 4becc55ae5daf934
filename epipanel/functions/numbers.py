"""Numeric expressions that return null instead of raising when a result is undefined."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_BASE = 100_000
BIGINT_LIMIT = 2.0**63


def as_column(value: Column | str) -> Column:
    """Return a Column unchanged, or resolve a top-level column name, treating dots literally."""
    if isinstance(value, str):
        return F.col("`" + value.replace("`", "``") + "`")
    return value


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark sorts above infinity."""
    return F.abs(as_column(value)) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def per_100k(count: Column | str, population: Column | str = "population") -> Column:
    """Return ``count`` per 100,000 people, or null if the population is zero."""
    return F.try_divide(count, population) * RATE_BASE


def positive_or_null(value: Column | str) -> Column:
    """Replace zero and negative values with null."""
    return F.when(as_column(value) > 0, as_column(value))


def clamp(value: Column | str, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value to the given range. Null maps to ``lower``."""
    return F.least(F.greatest(as_column(value), F.lit(lower)), F.lit(upper))


def fits_bigint(value: Column | str) -> Column:
    """Check whether a double is within the signed 64-bit range."""
    value = as_column(value)
    return (value >= -BIGINT_LIMIT) & (value < BIGINT_LIMIT)


def to_bigint(value: Column | str) -> Column:
    """Round to the nearest bigint, with ties away from zero. Return null on overflow."""
    value = as_column(value)
    # F.round converts through a decimal, so skip it for the many values that are already integers.
    rounded = F.when(value == F.rint(value), value).otherwise(F.round(value))
    return F.when(fits_bigint(value), rounded.cast("bigint"))


def sorted_median(values: Column | str) -> Column:
    """Return the median of a sorted array, averaging the middle two values if its size is even."""
    size = F.size(values)
    lower = F.get(values, F.shiftright(size - 1, 1))
    upper = F.get(values, F.shiftright(size, 1))
    return (lower + upper) / 2


def has_multiple_values(column: str) -> Column:
    """Check whether a group has more than one distinct value. Exact, unlike a variance check."""
    return F.min(column) < F.max(column)


def correlation(x: str, y: str, min_rows: int = 3) -> Column:
    """Return a group's Pearson correlation, or null for too few rows or a constant variable."""
    is_defined = (
        (F.count(x) >= min_rows) & has_multiple_values(x) & has_multiple_values(y)
    )
    return F.when(
        is_defined, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def hashed_uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a uniform value in (0, 1) that is deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2.0**52


def hashed_normal(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a deterministic standard normal value using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(hashed_uniform(*seeds, F.lit("radius"))))
    return radius * F.cos(2 * math.pi * hashed_uniform(*seeds, F.lit("angle")))


def poisson_weight(uniform: Column | str) -> Column:
    """Convert a uniform value to a Poisson(1) bootstrap weight using the inverse CDF."""
    uniform = as_column(uniform)
    cdf = math.exp(-1)
    weight = F.when(uniform < cdf, 0)
    for count in range(1, 12):
        cdf += math.exp(-1) / math.factorial(count)
        weight = weight.when(uniform < cdf, count)
    return weight.otherwise(12)
