"""Quartiles, box-plot statistics and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, first, floor, when

from txscore.frames import broadcast_if_small, join_group_summary
from txscore.functions.numeric import is_binary, is_finite
from txscore.operators.features import feature_name, feature_values
from txscore.operators.ordering import assign_range_slices, running_sums
from txscore.operators.sketches import sketch_quantiles
from txscore.schema import AMOUNT, FEATURES, LABEL

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_DECIMALS = 6


def labelled_amounts(transactions: DataFrame) -> DataFrame:
    """Keep rows with a finite amount and a label of 0 or 1, and cast the label to an integer."""
    labelled = transactions.filter(is_finite(AMOUNT) & is_binary(LABEL))
    return labelled.withColumn(LABEL, col(LABEL).try_cast("int"))


def box_statistics(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute exact quartiles, whiskers (most extreme values within the IQR fences) and outlier counts per group."""
    counts = _value_counts(df, value_col, group_cols)
    is_low = col(value_col) < col("fence_low")
    is_high = col(value_col) > col("fence_high")
    inlier_value = when(~is_low & ~is_high, col(value_col))
    return (
        join_group_summary(
            counts,
            broadcast_if_small(_compute_fences(counts, value_col, group_cols)),
            group_cols,
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(first(name).alias(name) for name in QUARTILES),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(when(is_low, col("n_rows")).otherwise(0)).alias("n_below"),
            F.sum(when(is_high, col("n_rows")).otherwise(0)).alias("n_above"),
        )
    )


def find_outliers(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return rows strictly outside their group's IQR fences, with the ``direction`` and the ``fence`` crossed."""
    fences = _compute_fences(
        _value_counts(df, value_col, group_cols), value_col, group_cols
    ).filter(col("n_distinct") > 1)
    is_low = col(value_col) < col("fence_low")
    is_high = col(value_col) > col("fence_high")
    return (
        join_group_summary(
            df,
            broadcast_if_small(fences.select(*group_cols, "fence_low", "fence_high")),
            group_cols,
        )
        .filter(is_low | is_high)
        .select(
            *df.columns,
            when(is_low, "low").otherwise("high").alias("direction"),
            when(is_low, col("fence_low")).otherwise(col("fence_high")).alias("fence"),
        )
    )


def approximate_quartiles(
    transactions: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Estimate quartiles per feature and class in one scan using mergeable sketches. Counts and ranges are exact."""
    return sketch_quantiles(
        feature_values(transactions, columns), "value", ["feature_no", LABEL], n_parts=4
    ).select(
        feature_name(columns),
        LABEL,
        "n_values",
        "min_value",
        *(
            col("quantiles")[position].alias(name)
            for position, name in enumerate(QUARTILES)
        ),
        "max_value",
    )


def _value_counts(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    return assign_range_slices(
        df.groupBy(*group_cols, value_col).agg(count("*").alias("n_rows")),
        group_cols,
        [value_col],
    )


def _compute_fences(
    counts: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute exact quartiles and IQR fences from cumulative counts.

    This avoids Spark's ``percentile``, which would hold all of a group's values in one task.
    """

    def value_at(position: Column) -> Column:
        return F.min(when(col("running_n_rows") > position, col(value_col)))

    def quantile(prob: float) -> Column:
        position = prob * (col("total_n_rows") - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    fence_offset = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    return (
        running_sums(counts, group_cols, [value_col], ["n_rows"])
        .groupBy(*group_cols, "total_n_rows")
        .agg(
            count("*").alias("n_distinct"),
            *(quantile(prob).alias(name) for name, prob in QUARTILES.items()),
        )
        .withColumn("fence_low", F.round(col("q1") - fence_offset, FENCE_DECIMALS))
        .withColumn("fence_high", F.round(col("q3") + fence_offset, FENCE_DECIMALS))
    )
