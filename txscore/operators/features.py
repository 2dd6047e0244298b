"""Assemble feature vectors for model input and unpivot transactions for per-feature statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, get, posexplode, var_pop

from txscore.functions.arrays import string_array
from txscore.functions.numeric import is_binary, is_finite
from txscore.schema import AMOUNT, COMPONENTS, LABEL


def feature_vector(amount_col: str = AMOUNT) -> Column:
    """Build the ``features`` array from v1..v28 followed by the given amount column."""
    return expr(f"array({', '.join(COMPONENTS)}, {amount_col})").alias("features")


def feature_values(
    transactions: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``feature_no``, class_label and ``value``, keeping finite values from rows labelled 0 or 1."""
    values = array(*columns).cast("array<double>")
    return (
        transactions.filter(is_binary(LABEL))
        .select(
            *by,
            col(LABEL).try_cast("int").alias(LABEL),
            posexplode(values).alias("feature_no", "value"),
        )
        .filter(is_finite("value"))
    )


def feature_name(columns: Sequence[str]) -> Column:
    """Look up the column name for ``feature_no``. Grouping by index is cheaper, so names are added last."""
    return get(string_array(columns), "feature_no").alias("feature")


def class_moments(
    transactions: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, population variance, min and max of each feature per class."""
    return (
        feature_values(transactions, columns, by)
        .groupBy(*by, "feature_no", LABEL)
        .agg(
            count("*").alias("n_values"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .select("*", feature_name(columns))
    )
