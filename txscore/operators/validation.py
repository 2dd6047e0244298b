"""Validation of transaction tables and CSV deliveries against the training schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    forall,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    row_number,
    size,
    struct,
    when,
    zeroifnull,
)

from txscore.functions.arrays import names_where, string_array
from txscore.functions.numeric import (
    finite_or_null,
    null_to_false,
    is_binary,
    is_finite,
    nan_to_null,
)
from txscore.schema import (
    FEATURE_FIELDS,
    FEATURES,
    ID,
    LABEL,
    LABEL_FIELD,
    REQUIRED_COLUMNS,
    REQUIRED_FIELDS,
)
from txscore.sources.deliveries import Deliveries

MAX_LISTED_LABELS = 20


def has_finite_features() -> Column:
    """Check that all features are finite, using the fact that ``x * 0 == 0`` only for finite ``x``.

    A single sum generates far less code than 29 separate checks, which would be too large for the JIT to compile.
    """
    return expr(" + ".join(f"{name} * 0D" for name in FEATURES)) == 0


def is_usable() -> Column:
    return null_to_false(has_finite_features() & is_binary(LABEL))


def filter_usable_rows(transactions: DataFrame) -> DataFrame:
    """Keep valid training rows (finite features and a label of exactly 0 or 1), and cast the label to an integer."""
    valid_df = transactions.filter(has_finite_features() & is_binary(LABEL))
    return valid_df.withColumn(LABEL, col(LABEL).try_cast("int"))


def with_row_validation(transactions: DataFrame) -> DataFrame:
    """Add each row's ``verdict`` and ``bad_columns``, the columns that failed validation."""
    is_invalid = {name: ~null_to_false(is_finite(name)) for name in FEATURES} | {
        LABEL: ~null_to_false(is_binary(LABEL))
    }
    status = when(is_usable(), "accepted").otherwise("quarantined")
    bad_columns = when(col("verdict") == "accepted", string_array([])).otherwise(
        names_where(is_invalid)
    )
    return transactions.withColumn("verdict", status).withColumn(
        "bad_columns", bad_columns
    )


def count_missing_values(
    transactions: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Count null and NaN values per column in a single scan. Infinite values do not count as missing."""
    counts = (
        struct(
            lit(name).alias("column_name"),
            count_if(isnull(name)).alias("n_null"),
            count_if(isnan(name)).alias("n_nan"),
        )
        for name in columns
    )
    missing_counts = transactions.agg(array(*counts).alias("counts")).select(
        inline("counts")
    )
    return missing_counts.withColumn("has_gaps", col("n_null") + col("n_nan") > 0)


def count_invalid_labels(transactions: DataFrame) -> DataFrame:
    """Return the row count and lowest id for each label other than 0 and 1. Null and NaN are grouped together."""
    return (
        transactions.filter(~null_to_false(is_binary(LABEL)))
        .groupBy(nan_to_null(LABEL).alias("bad_label"))
        .agg(count("*").alias("n_rows"), F.min(ID).alias("first_id"))
    )


def build_table_validation_report(
    transactions: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return a one-row report of a table's validity and errors. Column order and extra columns are ignored.

    In a required column, any value that is not a finite number counts as null. The label column is validated
    whenever it exists, and ``invalid_labels`` lists its most frequent invalid values.
    """
    present_cols = [name for name in required if name in transactions.columns]
    null_checks = {
        name: finite_or_null(col(name).try_cast("double")).isNull()
        for name in present_cols
    }
    label = col(LABEL) if LABEL in transactions.columns else lit(0)
    is_bad_label = ~null_to_false(is_binary(label.try_cast("double")))
    missing_cols = string_array(
        name for name in required if name not in present_cols
    ).alias("missing_columns")
    stats = transactions.agg(*_validation_aggregates(null_checks, is_bad_label))
    report = _with_errors(
        stats.select("n_rows", missing_cols, "null_columns", "bad_label_rows")
    )
    return report.withColumn(
        "invalid_labels",
        _most_frequent_labels(transactions.filter(is_bad_label), label).scalar(),
    )


def build_delivery_validation_report(
    deliveries: Deliveries, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return ``deliveries.files`` with validation results for each file. ``required`` uses CSV header names."""
    values = {
        name: expr(f"features[{position}]")
        for position, name in enumerate(FEATURE_FIELDS)
    }
    values |= {ID: col(ID), LABEL_FIELD: col(LABEL)}
    null_checks = {
        name: isnull(values[name] if name in values else col("extras")[name])
        for name in required
    }
    stats = deliveries.rows.groupBy("file_id").agg(
        *_validation_aggregates(null_checks, ~null_to_false(is_binary(LABEL)))
    )
    has_label = array_contains("header", LABEL_FIELD)
    report = deliveries.files.join(stats, "file_id", "left").select(
        *deliveries.files.columns,
        zeroifnull("n_rows").alias("n_rows"),
        array_except(string_array(required), "header").alias("missing_columns"),
        array_intersect(coalesce("null_columns", string_array([])), "header").alias(
            "null_columns"
        ),
        zeroifnull(when(has_label, col("bad_label_rows"))).alias("bad_label_rows"),
    )
    return _with_errors(report)


def with_invalid_labels(report: DataFrame, deliveries: Deliveries) -> DataFrame:
    """Add each delivery's ``invalid_labels``, as raw values from the source file."""
    invalid_df = deliveries.rows.filter(col("refused_label").isNotNull())
    joined_df = report.join(
        _most_frequent_labels(invalid_df, col("refused_label"), "file_id"),
        "file_id",
        "left",
    )
    return joined_df.withColumn(
        "invalid_labels", coalesce("invalid_labels", string_array([]))
    )


def is_valid_line() -> Column:
    """Check that a delivery row has a numeric value for every feature and a label of 0 or 1."""
    return null_to_false(forall("features", isnotnull) & is_binary(LABEL))


def _most_frequent_labels(df: DataFrame, label: Column, *group_cols: str) -> DataFrame:
    """Return the ``MAX_LISTED_LABELS`` most frequent labels per group as sorted strings. Nulls become empty strings."""
    counts = df.groupBy(
        *group_cols, coalesce(label.cast("string"), lit("")).alias("text")
    ).count()
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("count"), "text")
    )
    top_labels = counts.withColumn("place", rank).filter(
        col("place") <= MAX_LISTED_LABELS
    )
    return top_labels.groupBy(*group_cols).agg(
        array_sort(collect_list("text")).alias("invalid_labels")
    )


def _validation_aggregates(
    null_checks: Mapping[str, Column], is_bad_label: Column
) -> list[Column]:
    return [
        count("*").alias("n_rows"),
        names_where(
            {name: bool_or(is_null) for name, is_null in null_checks.items()}
        ).alias("null_columns"),
        count_if(is_bad_label).alias("bad_label_rows"),
    ]


def _with_errors(report: DataFrame) -> DataFrame:
    # Errors are reported in this order.
    errors = {
        "missing columns": size("missing_columns") > 0,
        "unexpected nulls": size("null_columns") > 0,
        "invalid target values": col("bad_label_rows") > 0,
    }
    return report.withColumn("errors", names_where(errors)).withColumn(
        "is_valid", size("errors") == 0
    )
