"""Column expressions for splitting CSV lines and parsing numeric cells.

Spark's casts accept formats that are invalid in a delivery (``1.5f``, ``0x1p3``, ``Infinity``), so cells are
validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

from txscore.functions.arrays import let
from txscore.functions.numeric import finite_or_null

QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
CELL_AFTER_COMMA_PATTERN = rf",({QUOTED_CELL_PATTERN}(?=,|\z)|[^,]*+)"
DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
DECIMAL_CHARS_PATTERN = r"\A[-+.\deE ]*+\z"
INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"


def is_blank(line: Column) -> Column:
    return trim(line) == ""


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells. Cells may be double-quoted, with ``""`` as an escaped quote."""
    raw_cells = regexp_extract_all(
        concat(lit(","), line), lit(CELL_AFTER_COMMA_PATTERN), 1
    )
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.rlike(rf"\A{QUOTED_CELL_PATTERN}\z"), unquoted).otherwise(cell)


def cell_number(cell: Column) -> Column:
    """Parse a finite number in decimal or scientific notation, optionally space-padded. Return null if invalid."""
    return let(
        when(cell.rlike(DECIMAL_PATTERN), cell.try_cast("double")), finite_or_null
    )


def cell_numbers(cells: Column) -> Column:
    """Apply ``cell_number`` to every element, with a fast path for typical rows.

    If a string matches ``DECIMAL_CHARS_PATTERN``, Spark's cast succeeds exactly when it is a valid decimal, so
    a row of such strings needs one regex match instead of one per cell.
    """
    has_only_decimal_chars = array_join(cells, "").rlike(DECIMAL_CHARS_PATTERN)
    cast_values = transform(cells.try_cast("array<double>"), finite_or_null)
    return when(has_only_decimal_chars, cast_values).otherwise(
        transform(cells, cell_number)
    )


def cell_integer(cell: Column) -> Column:
    """Parse digits, optionally signed or space-padded, as a 64-bit integer. Return null if invalid."""
    return when(cell.rlike(INTEGER_PATTERN), cell.try_cast("bigint"))


def cell_label(cell: Column) -> Column:
    """Parse a label as a number, mapping ``True`` and ``False`` to 1 and 0."""
    trimmed = trim(cell)
    return (
        when(trimmed == "True", 1.0)
        .when(trimmed == "False", 0.0)
        .otherwise(cell_number(cell))
    )
