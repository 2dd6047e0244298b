"""Evaluation metrics for the predictions logged by candidate models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txscore.operators import metrics
from txscore.schema import MODEL_FAMILIES, METRICS
from txscore.sources.scratch import checkpoint, new_scratch_path
from txscore.sources.tables import read_table, store_json

FAMILY = ("model_family",)
CANDIDATE = ("model_name", "model_family")


def threshold_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 for each candidate model."""
    return metrics.compute_confusion_metrics(
        read_table(spark, tables, "holdout_scores"), CANDIDATE
    )


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact ROC AUC for each model family."""
    return metrics.ranking_metrics(
        read_table(spark, tables, "holdout_scores"), FAMILY
    ).drop("avg_precision")


def average_precision(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact average precision for each model family."""
    metrics_df = metrics.ranking_metrics(
        read_table(spark, tables, "holdout_scores"), FAMILY
    )
    return metrics_df.select(
        *FAMILY,
        (col("n_fraud") + col("n_legit")).alias("n_rows"),
        "n_fraud",
        "avg_precision",
    )


def ranking_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each model family, with one point per distinct score."""
    return metrics.compute_ranking_curves(
        read_table(spark, tables, "holdout_scores"), FAMILY
    )


def ranking_metrics_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate each candidate model's ROC AUC and average precision to within 0.005, without ranking every row."""
    return metrics.approximate_ranking_metrics(
        read_table(spark, tables, "holdout_scores"), CANDIDATE
    )


def metric_bundle(spark: SparkSession, tables: str) -> DataFrame:
    """Compute all six metrics for each candidate model, ranking by the predicted label where the score is missing."""
    metrics_df = metrics.compute_all_metrics(
        read_table(spark, tables, "holdout_scores"), CANDIDATE
    )
    return metrics_df.select(*CANDIDATE, "n_rows", *METRICS)


def model_comparison(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compare the three model families per portfolio, identify the best on each metric, and write the result."""
    predictions = read_table(spark, tables, "holdout_scores").filter(
        col("model_family").isin(*MODEL_FAMILIES)
    )
    comparison = checkpoint(
        metrics.compare_families(
            metrics.compute_all_metrics(predictions, CANDIDATE), ["model_name"]
        )
    )
    store_json(
        metrics.round_comparison(comparison),
        f"{output or new_scratch_path(spark, 'evaluation')}/comparison",
    )
    return comparison
