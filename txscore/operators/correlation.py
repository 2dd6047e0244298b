"""Pearson correlations between each column and the fraud label, and between all pairs of columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    col,
    explode,
    get,
    lit,
    posexplode,
    row_number,
    signum,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from txscore.functions.arrays import string_array
from txscore.functions.numeric import null_to_false, is_binary
from txscore.operators.features import class_moments
from txscore.schema import CANONICAL_COLUMNS, FEATURES, ID, LABEL

RANKED_COLUMNS = (ID, *FEATURES)
STRONG_CORRELATION = 0.2
RANKING_DECIMALS = 9
MOMENTS_SCHEMA = (
    "a bigint, b bigint, n double, product double, mean_a double, mean_b double, square_a double, "
    "square_b double, low_a double, low_b double, high_a double, high_b double"
)


def label_correlations(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each feature's absolute correlation with the label from ``class_moments``; null where undefined.

    For a binary label, the squared correlation is the ratio of the feature's between-class variance to its
    total variance.
    """

    def get_class_stat(label: int, name: str) -> Column:
        return F.max(when(col(LABEL) == label, col(name)))

    n_pairs = F.sum("n_values")
    mean_diff = get_class_stat(1, "mean") - get_class_stat(0, "mean")
    ss_between = (
        mean_diff
        * mean_diff
        * get_class_stat(0, "n_values")
        * get_class_stat(1, "n_values")
        / n_pairs
    )
    ss_within = F.sum(col("variance") * col("n_values"))
    abs_r = when(
        F.min("min_value") < F.max("max_value"),
        sqrt(try_divide(ss_between, ss_between + ss_within)),
    )
    return moments.groupBy(*by, "feature_no", "feature").agg(
        n_pairs.alias("n_pairs"), abs_r.alias("abs_r")
    )


def rank_all_features(
    moments: DataFrame, columns: Sequence[str] = RANKED_COLUMNS
) -> DataFrame:
    """Rank all ``columns`` by label correlation, including those with no values, and flag strong correlations."""
    all_features = moments.sparkSession.range(1, numPartitions=1).select(
        posexplode(string_array(columns)).alias("feature_no", "feature")
    )
    return all_features.join(
        label_correlations(moments), ["feature_no", "feature"], "left"
    ).select(
        "feature",
        zeroifnull("n_pairs").alias("n_pairs"),
        "abs_r",
        null_to_false(col("abs_r") > STRONG_CORRELATION).alias("is_strong"),
        _rank_no(()),
    )


def select_top_features(
    transactions: DataFrame,
    k: int,
    by: Sequence[str] = (),
    columns: Sequence[str] = RANKED_COLUMNS,
) -> DataFrame:
    """Return the top ``k`` columns per group by absolute label correlation, excluding undefined correlations."""
    correlations = label_correlations(
        class_moments(transactions, columns, by), by
    ).filter(col("abs_r").isNotNull())
    return correlations.select(*by, _rank_no(by), "feature", "abs_r").filter(
        col("rank_no") <= k
    )


def _rank_no(by: Sequence[str]) -> Column:
    order = [F.round("abs_r", RANKING_DECIMALS).desc_nulls_last(), "feature_no"]
    return row_number().over(Window.partitionBy(*by).orderBy(*order)).alias("rank_no")


def pairwise_correlations(
    transactions: DataFrame, columns: Sequence[str] = CANONICAL_COLUMNS
) -> DataFrame:
    """Compute the correlation of every ordered pair of columns, using pairwise-complete rows.

    MLlib's correlation matrix requires complete rows, and hundreds of ``corr`` aggregates are too wide for code
    generation. Instead, each task computes partial moments per pair with a few matrix products, and Spark
    merges them.
    """
    value_cols = (
        when(is_binary(LABEL), col(LABEL)) if name == LABEL else name
        for name in columns
    )
    values_df = transactions.select(
        array(*value_cols).cast("array<double>").alias("values")
    )
    # An all-null row leaves the statistics unchanged and ensures every pair appears even for empty input.
    null_row = transactions.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(None), len(columns))
    )
    partial_moments = values_df.union(null_row).mapInArrow(
        _pair_moments, MOMENTS_SCHEMA
    )
    window = Window.partitionBy("a", "b")
    n = col("n")

    def compute_mean_offset(side: str) -> Column:
        return col(f"mean_{side}") - try_divide(
            F.sum(n * col(f"mean_{side}")).over(window), F.sum(n).over(window)
        )

    def pool_moment(moment: str, left: str, right: str) -> Column:
        return F.sum(col(moment) + n * col(f"off_{left}") * col(f"off_{right}"))

    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    denominator = sqrt(pool_moment("square_a", "a", "a")) * sqrt(
        pool_moment("square_b", "b", "b")
    )
    r = when(col("a") == col("b"), 1.0).otherwise(
        try_divide(pool_moment("product", "a", "b"), denominator)
    )
    upper_triangle = (
        partial_moments.withColumns(
            {"off_a": compute_mean_offset("a"), "off_b": compute_mean_offset("b")}
        )
        .groupBy("a", "b")
        .agg(F.sum(n).cast("bigint").alias("n_pairs"), when(both_vary, r).alias("r"))
    )
    symmetric_pairs = explode(array_distinct(array(array("a", "b"), array("b", "a"))))
    return upper_triangle.withColumn("pair", symmetric_pairs).select(
        get(string_array(columns), col("pair")[0].cast("int")).alias("column_a"),
        get(string_array(columns), col("pair")[1].cast("int")).alias("column_b"),
        "n_pairs",
        when(F.abs("r") > 1, signum("r")).otherwise(col("r")).alias("r"),
    )


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = None
    for batch in batches:
        values = (
            batch["values"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(batch.num_rows, -1)
        )
        moments = moments or _PairMoments(values.shape[1])
        moments.add(values)
    if moments:
        yield moments.upper_half()


class _PairMoments:
    """Pairwise moments for one partition. Entry [a, b] describes column a over rows where b is also present."""

    def __init__(self, width: int) -> None:
        # Centre each column on a typical value before summing, to preserve precision for large IDs.
        self.origin = np.full(width, np.nan)
        self.count, self.total, self.square, self.product = np.zeros((4, width, width))
        self.low = np.full((width, width), np.inf)
        self.high = np.full((width, width), -np.inf)

    def add(self, values: np.ndarray) -> None:
        is_valid = np.isfinite(values)
        for column in np.flatnonzero(np.isnan(self.origin) & is_valid.any(axis=0)):
            self.origin[column] = np.median(values[is_valid[:, column], column])
        centred = np.where(is_valid, values - self.origin, 0.0)
        weights = is_valid.astype(float)
        self.count += weights.T @ weights
        self.total += centred.T @ weights
        self.square += np.square(centred).T @ weights
        self.product += centred.T @ centred
        # Min and max only detect constant columns, so a pair needs no more updates once it is known to vary.
        for column in np.flatnonzero(
            ((self.low >= self.high) & (self.count > 0)).any(axis=1)
        ):
            both_valid = is_valid & is_valid[:, [column]]
            column_values = values[:, [column]]
            self.low[column] = np.minimum(
                self.low[column],
                np.where(both_valid, column_values, np.inf).min(axis=0),
            )
            self.high[column] = np.maximum(
                self.high[column],
                np.where(both_valid, column_values, -np.inf).max(axis=0),
            )

    def upper_half(self) -> pa.RecordBatch:
        a, b = np.triu_indices(len(self.origin))
        offset = self.total / np.maximum(self.count, 1)
        product = self.product - offset * self.total.T
        column_stats = {
            "mean": offset + np.nan_to_num(self.origin)[:, None],
            "square": self.square - offset * self.total,
            "low": self.low,
            "high": self.high,
        }
        record = {"a": a, "b": b, "n": self.count[a, b], "product": product[a, b]}
        for name, matrix in column_stats.items():
            record |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
        return pa.record_batch(record)
