"""Scoring requests: ``{"transactions": [{"Amount": 12.5, "V1": 0.1, ...}, ...]}``.

A request is parsed and judged within its own row, so these operators need no shuffle or state and run on
streams as they do on tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    isnotnull,
    lit,
    map_contains_key,
    map_entries,
    map_keys,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from txscore.frames import with_column_once
from txscore.functions.arrays import string_array
from txscore.functions.json_text import parse_json_number, with_parsed_json
from txscore.schema import AMOUNT_FIELD, FEATURE_FIELDS, FEATURES

MAX_RECORDS = 1000
MISSING_FIELD_DEFAULT = 0.0


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Keep one row per request_id, since the log has at-least-once delivery."""
    return requests.dropDuplicates(["request_id"])


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse the JSON payload into ``records`` and ``n_records``.

    ``n_records`` is null for a malformed payload, and ``records`` is null unless there are 1 to 1000 records.
    Each record maps field names to numbers. A record is null if the element is not a JSON object, and a value is
    null if it is neither a finite number nor a string containing one.
    """
    raw_df = with_parsed_json(
        requests, "payload", "texts", ".transactions", "array<map<string,string>>"
    )
    records = transform(
        "texts",
        lambda record: transform_values(
            record, lambda _, text: parse_json_number(text)
        ),
    )
    n_records = array_size("texts")
    parsed_df = with_column_once(
        raw_df, "records", when(n_records.between(1, MAX_RECORDS), records)
    )
    return parsed_df.withColumn("n_records", n_records).drop("texts")


def validate_requests(parsed_df: DataFrame) -> DataFrame:
    """Add sorted rejection ``reasons`` and an ``accepted`` flag. One invalid record rejects the whole request."""
    record_reasons = flatten(
        transform("records", lambda record: _record_errors(record)["reason"])
    )
    reasons = (
        when(col("n_records").isNull(), string_array(["unreadable"]))
        .when(col("records").isNull(), string_array(["bad_size"]))
        .otherwise(sort_array(array_distinct(record_reasons)))
    )
    return with_column_once(parsed_df, "reasons", reasons).withColumn(
        "accepted", size("reasons") == 0
    )


def explode_requests(parsed_df: DataFrame) -> DataFrame:
    """Return one row per record, valid or not, with its position, sorted field names and amount."""
    return _explode_records(parsed_df, "model_name", "n_records").select(
        "request_id",
        "model_name",
        "record_no",
        "n_records",
        sort_array(map_keys("record")).alias("field_names"),
        col("record")[AMOUNT_FIELD].alias("amount"),
    )


def field_errors(parsed_df: DataFrame) -> DataFrame:
    """Return one row per validation error, identifying the record and field that the caller must fix."""
    return _explode_records(parsed_df).select(
        "request_id", "record_no", inline(_record_errors(col("record")))
    )


def build_feature_rows(validated_df: DataFrame) -> DataFrame:
    """Expand accepted requests into one full feature row per record, with the number of defaulted fields."""
    record = col("record")
    records = with_column_once(
        _explode_records(validated_df.filter("accepted")),
        "features",
        record_features(record),
    )
    return records.withColumn(
        "n_defaulted", len(FEATURE_FIELDS) - size(record)
    ).selectExpr(
        "request_id",
        "record_no",
        *(f"features[{position}] AS {name}" for position, name in enumerate(FEATURES)),
        "n_defaulted",
    )


def record_features(record: Column) -> Column:
    """Return a valid record's feature values in training order, defaulting missing V fields to 0."""
    return transform(
        string_array(FEATURE_FIELDS),
        lambda field: coalesce(record[field], lit(MISSING_FIELD_DEFAULT)),
    )


def _explode_records(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    return parsed_df.select(
        "request_id", *extra_cols, posexplode("records").alias("record_no", "record")
    )


def _record_errors(record: Column) -> Column:
    """Return a record's validation errors as an array of (field_name, reason) structs."""

    def make_error(field_name: Column | str, reason: Column | str) -> Column:
        return struct(lit(field_name).alias("field_name"), lit(reason).alias("reason"))

    def validate_field(field: Column) -> Column:
        key, value = field["key"], field["value"]
        return (
            when(~key.isin(*FEATURE_FIELDS), make_error(key, "unknown_field"))
            .when(value.isNull(), make_error(key, "not_number"))
            .when(
                (value < 0) & (key == AMOUNT_FIELD), make_error(key, "negative_amount")
            )
        )

    missing = when(
        ~map_contains_key(record, AMOUNT_FIELD),
        make_error(AMOUNT_FIELD, "missing_amount"),
    )
    errors = F.filter(
        concat(transform(map_entries(record), validate_field), array(missing)),
        isnotnull,
    )
    return when(record.isNull(), array(make_error("", "not_object"))).otherwise(errors)
