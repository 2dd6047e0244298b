"""Array expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    expr,
    from_json,
    lit,
    transform,
    when,
)


def string_array(values: Iterable[str]) -> Column:
    """Return a constant ``array<string>`` that keeps its element type even when empty."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def quantile_probabilities(n_bins: int) -> Column:
    """Return the constant array 1/n, 2/n, ..., (n-1)/n of quantile probabilities for n equal-frequency bins."""
    return expr(f"array({', '.join(f'{i / n_bins}D' for i in range(1, n_bins))})")


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    names = array(*(when(condition, name) for name, condition in conditions.items()))
    return array_compact(names.cast("array<string>"))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
