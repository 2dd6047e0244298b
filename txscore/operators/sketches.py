"""Approximate quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    spark_partition_id,
)

from txscore.functions.arrays import quantile_probabilities

# For a KLL sketch of this size, a rank error of 0.001 corresponds to about seven standard deviations.
SKETCH_SIZE = 8192
TASKS_PER_BRANCH = 1024


def sketch_quantiles(
    df: DataFrame, value_col: str, group_cols: Sequence[str], n_parts: int
) -> DataFrame:
    """Compute each group's exact count, min and max, and approximate ``quantiles`` for ``n_parts`` equal-count bins.

    Sketches are merged in a two-level tree aggregation. ``percentile_approx`` would send every task's sketch of a
    large group to one reducer, and takes more than twice as long for the same error.
    """
    partial_sketches = (
        df.withColumn("branch", floor(spark_partition_id() / TASKS_PER_BRANCH))
        .groupBy(*group_cols, "branch")
        .agg(
            count("*").alias("n_values"),
            F.min(value_col).alias("min_value"),
            F.max(value_col).alias("max_value"),
            kll_sketch_agg_double(value_col, SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = kll_merge_agg_double("sketch", SKETCH_SIZE)
    return partial_sketches.groupBy(*group_cols).agg(
        F.sum("n_values").alias("n_values"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        kll_sketch_get_quantile_double(
            merged_sketch, quantile_probabilities(n_parts)
        ).alias("quantiles"),
    )
