"""Row counts, null counts, duplicate counts and class balance of a transaction table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from txscore.frames import broadcast_or_none
from txscore.functions.numeric import nan_to_null, safe_divide
from txscore.schema import LABEL, REQUIRED_COLUMNS
from txscore.sources.scratch import checkpoint

SMALL_SAMPLE_ROWS = 1000
MAX_BROADCAST_HASHES = 2_000_000


def count_rows_and_nulls(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows and null or NaN cells in ``columns`` per group, and flag groups too small for stable metrics."""
    nulls_per_row = sum(isnull(name).cast("int") for name in columns)
    return (
        _nans_as_nulls(df)
        .select(*group_cols, nulls_per_row.alias("gaps"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_rows"),
            zeroifnull(F.sum("gaps")).alias("null_cells"),
            count_if(col("gaps") > 0).alias("rows_with_gaps"),
        )
        .withColumn("is_small", col("n_rows") < SMALL_SAMPLE_ROWS)
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return the exact number of duplicate rows across all columns, treating null and NaN as equal."""
    duplicate_count = zeroifnull(F.sum(col("copies") - 1))
    return _find_duplicate_candidates(df, df.columns).agg(
        duplicate_count.alias("duplicate_rows")
    )


def count_duplicates_by_scope(
    df: DataFrame, content_cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return exact duplicate counts for two scopes: ``all_columns`` and ``content`` (``content_cols`` only)."""
    content_counts = (
        _find_duplicate_candidates(df, content_cols)
        .groupBy(*content_cols)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            count_if(col("copies") > 1).alias("repeated_variants"),
        )
    )
    scopes = {
        "all_columns": (F.sum("variants"), F.sum("repeated_variants")),
        "content": (count("*"), count_if(col("copies") > 1)),
    }
    counts = (
        struct(
            lit(scope).alias("scope"),
            zeroifnull(F.sum("copies") - n_distinct).alias("duplicate_rows"),
            zeroifnull(n_duplicate_groups).alias("duplicated_groups"),
        )
        for scope, (n_distinct, n_duplicate_groups) in scopes.items()
    )
    per_scope = content_counts.agg(array(*counts).alias("counts")).select(
        inline("counts")
    )
    return per_scope.select(
        "scope", _row_count(df).alias("n_rows"), "duplicate_rows", "duplicated_groups"
    )


def label_counts(transactions: DataFrame) -> DataFrame:
    """Return each label's row count and percentage of all rows. Labels 0 and 1 are included even when absent."""
    counts = transactions.groupBy(nan_to_null(LABEL).alias(LABEL)).agg(
        count("*").alias("n_rows")
    )
    return _class_distribution(counts, _row_count(transactions))


def profile_size_and_class_balance(
    transactions: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Compute ``count_rows_and_nulls`` over all columns and ``label_counts`` in a single scan."""
    by_label = checkpoint(
        count_rows_and_nulls(transactions, transactions.columns, [LABEL])
    )
    size = by_label.agg(
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("n_rows", "null_cells", "rows_with_gaps")
        )
    )
    balance = _class_distribution(
        by_label.select(LABEL, "n_rows"), size.select("n_rows").scalar()
    )
    return size.withColumn("is_small", col("n_rows") < SMALL_SAMPLE_ROWS), balance


def _class_distribution(counts: DataFrame, n_rows: Column) -> DataFrame:
    expected = counts.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double"), lit(0)
    )
    totals = (
        counts.filter(col(LABEL).isNotNull())
        .union(expected)
        .groupBy(LABEL)
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return totals.withColumn("percent", safe_divide(100.0 * col("n_rows"), n_rows))


def _nans_as_nulls(df: DataFrame) -> DataFrame:
    return df.select(
        [
            nan_to_null(name).alias(name) if dtype in ("double", "float") else name
            for name, dtype in df.dtypes
        ]
    )


def _find_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct rows with their ``copies`` count, including at least all rows duplicated on ``columns``.

    If the duplicate hashes are few enough to broadcast, all other rows are filtered out and only their hashes are
    shuffled. In either case, partial aggregation means that each distinct row is shuffled at most once per task.
    """
    candidates = _nans_as_nulls(df).withColumn("row_hash", xxhash64(*columns))
    duplicate_hashes = (
        candidates.groupBy("row_hash")
        .count()
        .filter(col("count") > 1)
        .select("row_hash")
    )
    if (
        broadcast_hashes := broadcast_or_none(duplicate_hashes, MAX_BROADCAST_HASHES)
    ) is not None:
        candidates = candidates.join(broadcast_hashes, "row_hash", "left_semi")
    return candidates.groupBy(df.columns).agg(count("*").alias("copies"))


def _row_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()
