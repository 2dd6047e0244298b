"""Evaluation metrics for fraud classifiers, computed for any number of models in one query plan.

Every operator takes rows with class_label and a ``prediction`` or ``score``, plus the grouping columns ``by``
that identify each model. Class 1 is the positive class. MLlib's evaluators are unsuitable: they evaluate one
model at a time, bin the scores, weight F1 by class and interpolate the precision-recall curve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    count_if,
    desc,
    get,
    lit,
    try_divide,
    when,
)

from txscore.frames import MAX_BROADCAST_BYTES, broadcast_if_small, join_group_summary
from txscore.functions.arrays import names_where
from txscore.functions.numeric import (
    finite_or_null,
    null_to_false,
    is_binary,
    is_finite,
    safe_divide,
)
from txscore.operators.ordering import running_sums
from txscore.operators.sketches import sketch_quantiles
from txscore.schema import MODEL_FAMILIES, LABEL, METRICS

# Confusion matrix cells as (true label, predicted label).
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
TIE_TOLERANCE = 1e-9
REPORT_DECIMALS = 5


def _filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(is_binary(LABEL) & is_binary("prediction"))


def _filter_valid_scores(predictions: DataFrame) -> DataFrame:
    return predictions.filter(is_binary(LABEL) & is_finite("score"))


def outcome_counts(prediction_col: str = "prediction") -> dict[str, Column]:
    """Return aggregate expressions for tp, fp, fn and tn."""
    return {
        name: count_if((col(LABEL) == actual) & (col(prediction_col) == predicted))
        for name, (actual, predicted) in OUTCOMES.items()
    }


def threshold_rates(
    tp: Column, fp: Column, fn: Column, tn: Column
) -> dict[str, Column]:
    """Return expressions for accuracy, precision, recall and F1. A zero denominator gives 0."""
    return {
        "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def compute_confusion_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion matrix counts and the derived rates. Also supports streaming DataFrames."""
    counts = (
        _filter_valid_predictions(predictions)
        .groupBy(*by)
        .agg(*_alias_columns(outcome_counts()))
    )
    return counts.withColumns(threshold_rates(*map(col, OUTCOMES)))


def compute_ranking_curves(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall curves, using each distinct score as an inclusive threshold."""
    tp = col("running_fraud")
    fp = col("running_legit")
    return _cumulative_counts_by_score(_filter_valid_scores(predictions), by).select(
        *by,
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        safe_divide(tp, tp + fp).alias("precision"),
        safe_divide(tp, "total_fraud").alias("recall"),
        safe_divide(fp, "total_legit").alias("false_positive_rate"),
    )


def ranking_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class sizes, exact ROC AUC (null with one class) and exact average precision (0 without fraud)."""
    return (
        _cumulative_counts_by_score(_filter_valid_scores(predictions), by)
        .groupBy(*by)
        .agg(*_alias_columns(_class_sizes() | _auc_aggregates()))
    )


def compute_all_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and all six metrics in one scan. Rows without a finite score rank by prediction."""
    score = coalesce(finite_or_null("score"), col("prediction").cast("double"))
    score_counts = _cumulative_counts_by_score(
        _filter_valid_predictions(predictions).withColumn("score", score),
        by,
        *_alias_columns(outcome_counts()),
    )
    outcomes = {name: F.sum(name) for name in OUTCOMES}
    aggregates = (
        {"n_rows": sum(outcomes.values())}
        | outcomes
        | threshold_rates(**outcomes)
        | _auc_aggregates()
    )
    return score_counts.groupBy(*by).agg(*_alias_columns(aggregates))


def approximate_ranking_metrics(
    predictions: DataFrame, by: Sequence[str], band_bits: int = 10
) -> DataFrame:
    """Approximate ROC AUC and average precision without sorting the rows. Class sizes are exact.

    Each group's scores are bucketed into 2 ** band_bits bands at quantiles of its fraud scores, with scores on a
    boundary counted separately. Only the order within a band is unknown, and each band holds a tiny fraction of
    the fraud rows regardless of score skew. With 1024 bands, both metrics are accurate to within 0.005.
    """
    valid_df = _filter_valid_scores(predictions).select(*by, LABEL, "score")
    n_bands = 1 << band_bits
    fraud_quantiles = sketch_quantiles(
        valid_df.filter(col(LABEL) == 1), "score", by, n_bands
    )
    boundaries = fraud_quantiles.select(*by, array_distinct("quantiles").alias("cuts"))
    banded_df = join_group_summary(
        valid_df,
        broadcast_if_small(boundaries, MAX_BROADCAST_BYTES // (8 * n_bands)),
        by,
        "left",
    )

    # Binary search, unrolled to stay in generated code. The final ``band`` counts boundaries at or below the score.
    band = col("band")
    banded_df = banded_df.withColumn("band", lit(0))
    for stride in (1 << bit for bit in reversed(range(band_bits))):
        at_or_above_boundary = get("cuts", band + (stride - 1)) <= col("score")
        banded_df = banded_df.withColumn(
            "band", when(at_or_above_boundary, band + stride).otherwise(band)
        )

    running_window = (
        Window.partitionBy(*by)
        .orderBy(band.desc(), "tied")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    band_counts = (
        banded_df.groupBy(
            *by,
            "band",
            null_to_false(get("cuts", band - 1) == col("score")).alias("tied"),
        )
        .agg(*_class_counts())
        .withColumns(
            {
                f"running_{name}": F.sum(name).over(running_window)
                for name in ("fraud", "legit")
            }
        )
    )
    # Assume that a fraud row inside a band ranks above half of the band's other rows.
    fraction_below = when(col("tied"), 0.0).otherwise(0.5)
    tp = col("running_fraud") - fraction_below * (col("fraud") - 1)
    fp = col("running_legit") - fraction_below * col("legit")
    return band_counts.groupBy(*by).agg(
        *_alias_columns(_class_sizes() | _auc_aggregates(safe_divide(tp, tp + fp)))
    )


def compare_families(
    metrics: DataFrame, by: Sequence[str] = (), families: Sequence[str] = MODEL_FAMILIES
) -> DataFrame:
    """Pivot to one row per metric and one column per model_family, listing the best families in ``leaders``."""
    pivoted_df = (
        metrics.unpivot([*by, "model_family"], list(METRICS), "metric", "value")
        .groupBy(*by, "metric")
        .agg(
            *(
                F.max(when(col("model_family") == name, col("value"))).alias(name)
                for name in families
            )
        )
    )
    best = array_max(array(*families))
    return pivoted_df.withColumn(
        "leaders",
        names_where({name: best - col(name) <= TIE_TOLERANCE for name in families}),
    )


def round_comparison(comparison: DataFrame) -> DataFrame:
    """Round the metric columns to five decimal places for display."""
    metric_cols = [name for name, dtype in comparison.dtypes if dtype == "double"]
    return comparison.withColumns(
        {name: F.round(name, REPORT_DECIMALS) for name in metric_cols}
    )


def _cumulative_counts_by_score(
    df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute cumulative class counts per distinct score, highest first. Ties are aggregated before the shuffle."""
    score_counts = df.groupBy(*by, "score").agg(*_class_counts(), *extra_aggs)
    return running_sums(score_counts, by, [desc("score")], ["fraud", "legit"])


def _class_counts() -> list[Column]:
    return [
        count_if(col(LABEL) == 1).alias("fraud"),
        count_if(col(LABEL) == 0).alias("legit"),
    ]


def _class_sizes() -> dict[str, Column]:
    return {"n_fraud": F.sum("fraud"), "n_legit": F.sum("legit")}


def _auc_aggregates(precision: Column | None = None) -> dict[str, Column]:
    """Return ROC AUC and average precision as sums over thresholds. The default precision includes all tied rows."""
    fraud, legit, tp, fp = map(
        col, ("fraud", "legit", "running_fraud", "running_legit")
    )
    precision = safe_divide(tp, tp + fp) if precision is None else precision
    return {
        "roc_auc": try_divide(
            F.sum(legit * (tp - fraud / 2)), F.sum(fraud).cast("double") * F.sum(legit)
        ),
        "avg_precision": safe_divide(F.sum(fraud * precision), F.sum(fraud)),
    }


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
