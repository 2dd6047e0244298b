"""Registered models judged on today's labelled rows instead of the metrics logged when they were trained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from txscore.frames import broadcast_if_small
from txscore.operators.features import feature_vector
from txscore.operators.metrics import (
    compute_all_metrics,
    outcome_counts,
    threshold_rates,
)
from txscore.operators.promotion import PROMOTING_OUTCOMES, gate_outcome
from txscore.operators.scoring import VERSION_KEY, Scorer
from txscore.operators.versions import latest_in_stage
from txscore.schema import LABEL, METRICS, PRODUCTION, STAGING

# Probabilities that differ only because of floating-point summation order should rank as ties.
SCORE_DECIMALS = 9


def evaluate_production_models(valid_df: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute all six metrics for each portfolio's Production model on that portfolio's rows."""
    scorer = Scorer.for_stage(versions)
    df = valid_df.join(scorer.available, "model_name").select(
        *VERSION_KEY, LABEL, feature_vector()
    )
    predictions = scorer.score(df).select(
        *VERSION_KEY,
        LABEL,
        col("label").alias("prediction"),
        F.round("probability", SCORE_DECIMALS).alias("score"),
    )
    return compute_all_metrics(predictions, VERSION_KEY).select(
        *VERSION_KEY, "n_rows", *METRICS
    )


def evaluate_challengers(
    valid_df: DataFrame, versions: DataFrame, min_delta: float = 0.0
) -> DataFrame:
    """Score the latest Staging and Production versions on the same rows and apply the F1 promotion gate."""
    challengers = latest_in_stage(versions, STAGING)
    incumbents = latest_in_stage(versions, PRODUCTION)
    scorer = Scorer(challengers.unionByName(incumbents))
    version_pairs = challengers.select(
        "model_name", col("version_no").alias("challenger_version")
    ).join(
        incumbents.select("model_name", col("version_no").alias("incumbent_version")),
        "model_name",
        "left",
    )
    df = valid_df.join(broadcast_if_small(version_pairs), "model_name")
    for role in ("challenger", "incumbent"):
        scored_df = scorer.score(
            df.select("*", col(f"{role}_version").alias("version_no"), feature_vector())
        )
        df = scored_df.withColumnRenamed("label", role).drop(
            "version_no", "probability"
        )

    def compute_f1(role: str) -> Column:
        return threshold_rates(**outcome_counts(role))["f1"]

    has_incumbent = col("incumbent_version").isNotNull()
    comparisons = df.groupBy(version_pairs.columns).agg(
        count("*").alias("n_rows"),
        compute_f1("challenger").alias("challenger_f1"),
        when(has_incumbent, compute_f1("incumbent")).alias("incumbent_f1"),
        when(has_incumbent, count_if(col("challenger") != col("incumbent"))).alias(
            "n_disagree"
        ),
    )
    outcome = gate_outcome(col("challenger_f1"), col("incumbent_f1"), lit(min_delta))
    return comparisons.select(
        "model_name",
        "n_rows",
        "challenger_version",
        "incumbent_version",
        "challenger_f1",
        "incumbent_f1",
        "n_disagree",
        outcome.isin(*PROMOTING_OUTCOMES).alias("promoted"),
    )
