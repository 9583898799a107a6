"""Aggregate expressions with exact, order-independent money arithmetic.

Values with up to ten decimals are summed as decimals, which gives the exact sum
whatever the partitioning. Values that such a decimal cannot hold, because they
are too large or too fine, are summed as doubles beside it, so no value is cut
and none can end a job. Sums are returned as the nearest double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _split(value: Column) -> tuple[Column, Column]:
    """The value as an exact decimal or else, in the second column, as a double."""
    double = value.cast("double")
    exact = double.try_cast("decimal(26,10)")
    fits = F.coalesce(exact.cast("double") == double, F.lit(False))
    return F.when(fits, exact), F.when(~fits, double)


def _total(exact: Column, rest: Column) -> Column:
    whole = exact.cast("double")
    return F.coalesce(whole + rest, whole, rest)


def partial_sums(value: Column, name: str) -> list[Column]:
    """Aggregates ``<name>_exact`` and ``<name>_rest``, which can be stored and summed again at a coarser grain."""
    exact, rest = _split(value)
    return [F.sum(exact).alias(f"{name}_exact"), F.sum(rest).alias(f"{name}_rest")]


def sum_of_partials(name: str) -> Column:
    """The sum of all values behind stored :func:`partial_sums`; null when every value was null."""
    return _total(F.sum(f"{name}_exact"), F.sum(f"{name}_rest"))


def stored_sum(name: str) -> Column:
    """The sum that one row of :func:`partial_sums` holds."""
    return _total(F.col(f"{name}_exact"), F.col(f"{name}_rest"))


def exact_sum(value: Column) -> Column:
    """Sum of the non-null values as a double; null when every value is null."""
    exact, rest = _split(value)
    return _total(F.sum(exact), F.sum(rest))


def exact_mean(value: Column) -> Column:
    """Mean of the non-null values from their sum; null when there is none."""
    return F.try_divide(exact_sum(value), F.count(value))


def float32_sum(value: Column) -> Column:
    """Sum of the values each narrowed to the nearest 32-bit float first."""
    return F.sum(value.cast("float").cast("double"))


def log10_positive(value: Column) -> Column:
    """Base-10 logarithm of values above zero; null for zero, negative or null values."""
    return F.when(value > 0, F.log10(value))
