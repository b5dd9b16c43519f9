"""Aggregates that stay well defined on constant input.

Floating-point error from merging partial moments can give a variance of 1e-28 instead of 0, so
constant input is always detected by comparing the minimum and maximum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearwatch.schema import ARRIVAL_ORDER


def has_multiple_values(value: Column | str) -> Column:
    """Return whether the group has at least two distinct values, or null if it has no non-null values."""
    return F.min(value) < F.max(value)


def sample_std(value: Column | str) -> Column:
    """Return the sample standard deviation: exactly 0 for constant input, null for fewer than two values."""
    return F.when(has_multiple_values(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def pearson_corr(left: Column | str, right: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Both must be null in the same rows."""
    corr = F.try_divide(
        F.covar_samp(left, right), F.stddev_samp(left) * F.stddev_samp(right)
    )
    return F.when(
        has_multiple_values(left) & has_multiple_values(right),
        F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr),
    )


def last_by_arrival(value: Column | str) -> Column:
    """Return the value from the group's last message in arrival order."""
    return F.max_by(value, F.struct(*ARRIVAL_ORDER))


def first_by_arrival(value: Column | str) -> Column:
    """Return the value from the group's first message in arrival order."""
    return F.min_by(value, F.struct(*ARRIVAL_ORDER))
