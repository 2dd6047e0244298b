"""Standardisation of the amount, the only feature that is not already standardised in the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, when

from txscore.frames import broadcast_if_small
from txscore.functions.numeric import deviation, finite_or_null, is_finite
from txscore.schema import AMOUNT

SCALED_AMOUNT = "amount_scaled"


def scaler_statistics() -> list[Column]:
    """Return aggregates for amount_mean and amount_scale (population standard deviation, or 1 if constant).

    MLlib's ``StandardScaler`` divides by the sample standard deviation instead, so its results differ.
    """
    scale = when(deviation(AMOUNT) > 0, deviation(AMOUNT)).otherwise(1.0)
    return [avg(AMOUNT).alias("amount_mean"), scale.alias("amount_scale")]


def fit_scalers(transactions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Fit one scaler per group, using only finite amounts."""
    return (
        transactions.filter(is_finite(AMOUNT))
        .groupBy(*group_cols)
        .agg(count("*").alias("n_rows"), *scaler_statistics())
    )


def scaled_amount(mean: Column | float, scale: Column | float) -> Column:
    return (col(AMOUNT) - mean) / scale


def apply_saved_scalers(transactions: DataFrame, versions: DataFrame) -> DataFrame:
    """Scale each amount with its portfolio's scaler from ``versions``, leaving it unscaled if there is none."""
    scalers = broadcast_if_small(
        versions.select("model_name", "version_no", "amount_mean", "amount_scale")
    )
    mean = col("amount_mean")
    scale = col("amount_scale")
    has_scaler = mean.isNotNull() & scale.isNotNull()
    scaled = when(has_scaler & is_finite(AMOUNT), scaled_amount(mean, scale)).otherwise(
        finite_or_null(AMOUNT)
    )
    return (
        transactions.join(scalers, "model_name", "left")
        .withColumns({"has_scaler": has_scaler, SCALED_AMOUNT: scaled})
        .drop("amount_mean", "amount_scale")
    )
