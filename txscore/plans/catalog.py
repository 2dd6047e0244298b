"""Catalog for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from txscore.plans import (
    evaluation,
    exploration,
    ingestion,
    preparation,
    registry,
    serving,
    streams,
    tracking,
    training,
)

MODULES = (
    ingestion,
    exploration,
    preparation,
    training,
    evaluation,
    tracking,
    registry,
    serving,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
