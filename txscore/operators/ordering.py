"""Running sums over groups of any size.

An ordered window processes each group in a single task. To avoid that, groups are first range-partitioned into
contiguous slices of about one shuffle partition. The window runs within each slice, and each slice's starting
offset comes from a much smaller table of slice totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id, zeroifnull

from txscore.frames import join_group_summary
from txscore.sources.scratch import checkpoint

SLICE = "slice_no"


def assign_range_slices(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add ``slice_no``, which is non-decreasing in ``order`` within each group.

    The range boundaries are sampled, so the result is checkpointed to keep them consistent across downstream
    consumers and task retries.
    """
    return checkpoint(
        df.repartitionByRange(*by, *order).withColumn(SLICE, spark_partition_id())
    )


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Use ``slice_no`` as the partition ID for windows or aggregations keyed on it. Hashing would cause skew."""
    # Spark plans a single partition differently, so use at least two to give small and large tables the same plan.
    return sliced_df.repartitionById(max(sliced_df.rdd.getNumPartitions(), 2), SLICE)


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive cumulative sum ``running_<col>`` and a group total ``total_<col>`` for each value column.

    ``order`` must be unique within each group. If ``df`` already has ``slice_no``, its slices are reused.
    """
    sliced_df = df if SLICE in df.columns else assign_range_slices(df, by, order)
    running_window, full_window = _window_frames(
        Window.partitionBy(SLICE, *by).orderBy(*order)
    )
    running_totals = (
        zeroifnull(f"before_{name}") + F.sum(name).over(running_window)
        for name in value_cols
    )
    group_totals = (
        zeroifnull(f"elsewhere_{name}") + F.sum(name).over(full_window)
        for name in value_cols
    )
    offsets = broadcast(_compute_slice_offsets(sliced_df, by, value_cols))
    return join_group_summary(
        repartition_by_slice(sliced_df), offsets, [SLICE, *by], "left"
    ).select(
        *sliced_df.drop(SLICE).columns,
        *(
            value.alias(f"running_{name}")
            for name, value in zip(value_cols, running_totals)
        ),
        *(
            value.alias(f"total_{name}")
            for name, value in zip(value_cols, group_totals)
        ),
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute sums over preceding slices and over all other slices, for groups that span multiple slices.

    Only a slice's first and last groups can cross its boundaries, so the result has at most two rows per slice.
    """
    running_window, full_window = _window_frames(Window.partitionBy(*by).orderBy(SLICE))
    return (
        sliced_df.groupBy(*by, SLICE)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *by,
            SLICE,
            count("*").over(full_window).alias("n_slices"),
            *(
                (F.sum(name).over(running_window) - col(name)).alias(f"before_{name}")
                for name in value_cols
            ),
            *(
                (F.sum(name).over(full_window) - col(name)).alias(f"elsewhere_{name}")
                for name in value_cols
            ),
        )
        .filter(col("n_slices") > 1)
    )


def _window_frames(window: WindowSpec) -> tuple[WindowSpec, WindowSpec]:
    start = Window.unboundedPreceding
    return window.rowsBetween(start, Window.currentRow), window.rowsBetween(
        start, Window.unboundedFollowing
    )
