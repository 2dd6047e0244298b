"""Helpers for running DuckDB SQL on a directory of Parquet tables and comparing the results with Spark's."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from txscore.sources.tables import SCHEMAS


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine significant digits."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert is_same(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def is_same(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            is_same(found[key], wanted[key]) for key in found
        )
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(is_same, found, wanted))
    return type(found) is type(wanted) and found == wanted


def _sorted_rows(table: pa.Table) -> list[dict]:
    """Sort rows by non-float columns first so that floating-point error does not affect the order."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in table.column_names if name not in float_columns]

    def sort_key(row: dict) -> tuple:
        exact_keys = [
            repr(
                row[name].timestamp() if isinstance(row[name], datetime) else row[name]
            )
            for name in exact_columns
        ]
        return exact_keys, [_float_sort_key(row[name]) for name in float_columns]

    return sorted(table.to_pylist(), key=sort_key)


def _float_sort_key(value: float | None) -> tuple[int, float]:
    if value is None:
        return 1, 0
    return (2, 0) if math.isnan(value) else (0, value)
