"""Numeric predicates and arithmetic with explicit rules for null, NaN and infinity."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nanvl,
    stddev_pop,
    try_divide,
    when,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and null for null. Spark orders NaN above infinity, so one check excludes both."""
    return F.abs(value) < math.inf


def is_binary(value: Column | str) -> Column:
    """Return true for exactly 0 or 1. Check this before casting to an integer, which would truncate 0.7 to 0."""
    return _to_column(value).isin(0, 1)


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), _to_column(value))


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None))


def null_to_false(condition: Column) -> Column:
    """Treat a null condition as false, so it is safe to negate."""
    return condition.eqNullSafe(True)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def deviation(value: Column | str) -> Column:
    """Return the population standard deviation, forced to 0 for constant values to avoid floating-point error."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))
