"""Numeric parsing and monetary aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNSIGNED_NUMBER_PATTERN = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DECIMAL_PATTERN = rf"^ *+[+-]?{UNSIGNED_NUMBER_PATTERN} *+\z"

# At or above this bound, a double loses cent precision and the amount is too large for the decimal sum.
_DECIMAL_UPPER_BOUND = 1e15
_DECIMAL_TYPE = "decimal(28,12)"


def parse_number(name: str) -> Column:
    """Parse a finite decimal string as a double. Values such as ``$1,200.00``, ``<0.10`` and ``NaN`` become null."""
    text = F.col(name)
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(value), value)


def is_finite(value: Column) -> Column:
    """Check whether a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_money(amount: Column) -> Column:
    """Sum amounts and round half up to cents, returning 0 if there are none.

    Summing as decimals makes the result independent of row order and partitioning. Amounts too
    large for that are summed as doubles instead of failing the job or being dropped.
    """
    fits_decimal = F.abs(amount) < _DECIMAL_UPPER_BOUND
    decimal_sum = F.round(
        F.sum(F.when(fits_decimal, amount.try_cast(_DECIMAL_TYPE))), 2
    ).cast("double")
    overflow_sum = F.sum(F.when(~fits_decimal, amount))
    return F.coalesce(decimal_sum, F.lit(0.0)) + F.coalesce(overflow_sum, F.lit(0.0))
