"""Numeric parsing for untrusted string input."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "1d", hexadecimal floats, "inf" and tabs; this pattern is used to reject them.
_NON_DECIMAL_PATTERN = r"[^-+.0-9eE ]"
# Matches semicolon-terminated values that have no letters or control characters and are short
# enough to fit in a double without losing digits.
_PLAIN_NUMBERS_PATTERN = r"^(?:[ -9]{0,15}+;)*+\z"


def is_finite(value: Column) -> Column:
    """Return whether the value is finite. False for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.when(~F.isnan(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string to a double, or null if invalid. Sign, exponent and surrounding spaces are allowed.

    Values outside the range of a double overflow to infinity; see `parse_number`.
    """
    return F.when(~text.rlike(_NON_DECIMAL_PATTERN), text.try_cast("double"))


def parse_number(text: Column) -> Column:
    """Parse a decimal string to a double, or null if invalid or non-finite."""
    return finite_or_null(parse_decimal(text))


def parse_numbers(strings: Column, decimals: int | None = None) -> Column:
    """Apply `parse_number` to each array element, optionally rounding half away from zero (HALF_UP).

    Nearly all rows contain only plain decimals and take a fast path: one compiled cast of the whole array
    gives the same result several times faster than validating, casting and rounding each element.
    """
    numbers = F.transform(strings, parse_decimal)
    if decimals is None:
        fast_path = strings.try_cast("array<double>")
        slow_path = F.transform(numbers, finite_or_null)
    else:
        fast_path = strings.try_cast(
            f"array<decimal({15 + decimals}, {decimals})>"
        ).cast("array<double>")
        slow_path = F.transform(
            numbers, lambda number: F.round(finite_or_null(number), decimals)
        )
    return F.when(
        F.concat_ws(";", strings, F.lit("")).rlike(_PLAIN_NUMBERS_PATTERN), fast_path
    ).otherwise(slow_path)


def nullify_non_finite_elements(values: Column) -> Column:
    """Apply `finite_or_null` to each array element. A min/max check short-circuits the common all-finite case."""
    all_finite = is_finite(F.array_max(values)) & is_finite(F.array_min(values))
    return F.when(all_finite, values).otherwise(F.transform(values, finite_or_null))
