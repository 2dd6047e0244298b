"""Gaussian kernel density estimation (KDE) per feature and class."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from txscore.frames import broadcast_if_small
from txscore.functions.arrays import string_array
from txscore.operators.correlation import RANKED_COLUMNS, rank_all_features
from txscore.operators.features import class_moments, feature_values
from txscore.schema import FEATURES, LABEL

GRID_POINTS = 200
GRID_MARGIN = 3
NEGLIGIBLE_DENSITY = 1e-12
CURVE_KEY = ["feature_no", LABEL]

# Radii are measured in bandwidths. At 13 the kernel is below 1e-36 of its peak, too small to affect any
# reported density in double precision.
EXACT_KERNEL_RADIUS = 13
# Within this radius, replacing a bin's values with their mean changes their kernel sum by less than 0.7%.
BINNED_KERNEL_RADIUS = 9
BINS_PER_BANDWIDTH = 40


def top_feature_densities(
    transactions: DataFrame, k: int = 6, moments: DataFrame | None = None
) -> DataFrame:
    """Compute exact KDEs for the ``k`` columns most correlated with fraud. Pass ``class_moments`` to save a scan."""
    if moments is None:
        moments = broadcast_if_small(class_moments(transactions, RANKED_COLUMNS))
    top_features = rank_all_features(moments).filter(
        (col("rank_no") <= k) & col("abs_r").isNotNull()
    )
    columns = [row.feature for row in top_features.select("feature").collect()]
    centres = feature_values(transactions, columns).withColumn("weight", lit(1))
    return _sum_kernels(centres, _build_grids(moments, columns), EXACT_KERNEL_RADIUS)


def binned_densities(
    transactions: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Approximate density curves to within 1%. Tasks pre-aggregate values into narrow bins before the shuffle."""
    grids = _build_grids(
        broadcast_if_small(class_moments(transactions, columns)), columns
    )
    bin_no = floor(
        (col("value") - col("start")) / col("bandwidth") * BINS_PER_BANDWIDTH
    )
    centres = (
        feature_values(transactions, columns)
        .join(grids, CURVE_KEY)
        .groupBy(*CURVE_KEY, bin_no)
        .agg(avg("value").alias("value"), count("*").alias("weight"))
    )
    return _sum_kernels(centres, grids, BINNED_KERNEL_RADIUS)


def _build_grids(moments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each curve's bandwidth (Scott's rule) and grid. Always broadcast: at most two rows per column."""
    n = col("n_values")
    margin = GRID_MARGIN * col("bandwidth")
    grids = (
        moments.withColumn(
            "feature_no",
            (array_position(string_array(columns), col("feature")) - 1).cast("int"),
        )
        .filter(
            (col("feature_no") >= 0)
            & (col("min_value") < col("max_value"))
            & (col("variance") > 0)
        )
        .withColumn("bandwidth", sqrt(col("variance") * n / (n - 1)) * F.pow(n, -0.2))
        .withColumn("start", col("min_value") - margin)
        .withColumn(
            "step", (col("max_value") + margin - col("start")) / (GRID_POINTS - 1)
        )
    )
    return broadcast(
        grids.select(*CURVE_KEY, "feature", "n_values", "bandwidth", "start", "step")
    )


def _sum_kernels(centres: DataFrame, grids: DataFrame, radius: int) -> DataFrame:
    """Sum weighted kernels at grid points within ``radius`` bandwidths. Each spans fewer points as the table grows."""

    def get_grid_position(n_bandwidths: int) -> Column:
        return (col("value") + n_bandwidths * col("bandwidth") - col("start")) / col(
            "step"
        )

    first_point = greatest(floor(get_grid_position(-radius)), lit(0)).cast("int")
    last_point = least(ceil(get_grid_position(radius)), lit(GRID_POINTS - 1)).cast(
        "int"
    )
    x = col("start") + col("point_no") * col("step")
    distance = (x - col("value")) / col("bandwidth")
    kernel_sums = (
        centres.join(grids, CURVE_KEY)
        .withColumn("point_no", explode(sequence(first_point, last_point)))
        .groupBy(*CURVE_KEY, "point_no")
        .agg(F.sum(col("weight") * exp(-0.5 * distance * distance)).alias("kernel_sum"))
    )
    density = col("kernel_sum") / (
        col("n_values") * col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return (
        grids.withColumn("point_no", explode(sequence(lit(0), lit(GRID_POINTS - 1))))
        .join(kernel_sums, [*CURVE_KEY, "point_no"], "left")
        .select(
            "feature",
            LABEL,
            "point_no",
            x.alias("x"),
            "bandwidth",
            when(density >= NEGLIGIBLE_DENSITY, density)
            .otherwise(0.0)
            .alias("density"),
        )
    )
