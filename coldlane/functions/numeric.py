"""Null-propagating arithmetic helpers."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Value = Column | str | float


def column(value: Value) -> Column:
    """Coerce a column, column name or numeric literal to a Column."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def all_not_null(*values: Value) -> Column:
    """Return true if none of the values is null."""
    checks = [F.isnotnull(value) for value in values if isinstance(value, Column | str)]
    return reduce(operator.and_, checks) if checks else F.lit(True)


def strict_least(*values: Value) -> Column:
    """Return the least value, or null if any is null.

    Spark's built-in `least` skips nulls, so capping a null spoilage at 100 would return 100.
    """
    return F.when(all_not_null(*values), F.least(*map(column, values)))


def strict_greatest(*values: Value) -> Column:
    """Return the greatest value, or null if any is null."""
    return F.when(all_not_null(*values), F.greatest(*map(column, values)))


def clamp(value: Value, low: Value, high: Value) -> Column:
    """Clamp `value` to [low, high]. Null stays null, and NaN is clamped to `high`."""
    value, low, high = map(column, (value, low, high))
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def safe_divide(dividend: Value, divisor: Value) -> Column:
    """Return the quotient, or null if the divisor is zero."""
    return F.try_divide(column(dividend), column(divisor))


def or_zero(value: Value) -> Column:
    """Coalesce a null value to 0."""
    return F.coalesce(column(value), F.lit(0))


def or_false(condition: Column | str) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def is_finite(value: Value) -> Column:
    """Return false for NaN and infinities, null for null. Supports Parquet predicate pushdown."""
    value = column(value)
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Value) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), column(value))
