"""Strict JSON parsing using Spark's variant type.

``from_json`` is too permissive for validation: it returns partial results for truncated input, accepts single
quotes and coerces numbers to strings. Variant parsing preserves JSON types and never returns partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    rint,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from txscore.frames import with_column_once
from txscore.functions.arrays import let
from txscore.functions.numeric import finite_or_null

JSON_OBJECT_TYPE = "map<string,variant>"
JSON_NUMBER_PATTERN = r"\A-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+\z"


def with_parsed_json(
    df: DataFrame,
    input_col: str,
    output_col: str,
    path: str = "",
    as_type: str = JSON_OBJECT_TYPE,
) -> DataFrame:
    """Add a column with the value at ``path`` (such as ``.items``) in a JSON column; by default, the whole object.

    The new column is null unless the input is exactly one valid JSON value with a value of ``as_type`` at
    that path. For duplicate keys, the last value is kept. Spark supports this only through a session config,
    which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content after the first value. To detect it, parse [<input>, <checksum>]:
    # the checksum is the array's second element only if the input was exactly one JSON value.
    checksum = xxhash64(input_col)
    wrapped_json = try_parse_json(
        concat(lit("["), col(input_col), lit(","), checksum.cast("string"), lit("]"))
    )

    def extract_value(pair: Column) -> Column:
        checksum_matches = try_variant_get(pair, "$[1]", "bigint") == checksum
        return when(checksum_matches, try_variant_get(pair, f"$[0]{path}", as_type))

    return with_column_once(df, output_col, let(wrapped_json, extract_value))


def json_object(value: Column) -> Column:
    """Convert a variant to a map, or return null if it is not a JSON object."""
    return try_variant_get(value, "$", JSON_OBJECT_TYPE)


def json_objects(value: Column) -> Column:
    """Convert a variant array to an array of maps, with null for each non-object element."""
    return try_variant_get(value, "$", f"array<{JSON_OBJECT_TYPE}>")


def json_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def json_integer(value: Column) -> Column:
    """Convert a variant to a 32-bit integer, or return null if it is not a whole number in range."""
    return let(
        json_number(value),
        lambda number: when(number == rint(number), number.try_cast("int")),
    )


def parse_json_number(text: Column) -> Column:
    """Parse a string that is exactly one finite JSON number. Return null for anything else."""
    return let(
        when(text.rlike(JSON_NUMBER_PATTERN), text.try_cast("double")), finite_or_null
    )
