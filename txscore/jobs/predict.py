"""Predict: score logged requests, transaction tables and CSV deliveries with the models in a registry stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, coalesce, col, concat, lit, size

from txscore.frames import broadcast_if_small, run_in_parallel, repartition_small_scan
from txscore.functions.arrays import names_where
from txscore.operators.requests import (
    deduplicate_requests,
    validate_requests,
    parse_requests,
)
from txscore.operators.scoring import (
    VERSION_KEY,
    Scorer,
    score_requests,
    score_transactions,
    select_failed_requests,
)
from txscore.operators.validation import build_delivery_validation_report
from txscore.schema import FEATURE_FIELDS, ID, PRODUCTION
from txscore.sources.deliveries import read_deliveries
from txscore.sources.scratch import materialize
from txscore.sources.tables import store_json, store_parquet


def predict_requests(
    requests: DataFrame, versions: DataFrame, output_dir: str, stage: str = PRODUCTION
) -> DataFrame:
    """Write a JSON response for each successfully scored request, quarantine the rest, and return all results."""
    scorer = Scorer.for_stage(versions, stage)
    validated_df = validate_requests(
        parse_requests(repartition_small_scan(requests))
    ).join(scorer.available, "model_name", "left")
    # Deduplicate after scoring to shuffle the small results instead of the request payloads.
    scored_df = materialize(deduplicate_requests(score_requests(validated_df, scorer)))
    predictions = arrays_zip(
        col("labels").alias("label"), col("probabilities").alias("probability")
    )
    responses = scored_df.filter(col("status") == "ok").select(
        "request_id",
        "model_name",
        col("version_no").alias("model_version"),
        predictions.alias("predictions"),
    )
    run_in_parallel(
        requests.sparkSession,
        lambda: store_json(responses, f"{output_dir}/responses"),
        lambda: store_parquet(
            select_failed_requests(scored_df), f"{output_dir}/quarantine"
        ),
    )
    return scored_df.select(
        "request_id", "model_name", "status", "version_no", "labels", "probabilities"
    )


def predict_table(
    transactions: DataFrame,
    versions: DataFrame,
    output_dir: str,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Write and return a status for every transaction, plus a score for those with features and a model."""
    scored_df = score_transactions(transactions, Scorer.for_stage(versions, stage))
    return store_parquet(
        scored_df.select(ID, *VERSION_KEY, "status", "probability", "label"),
        f"{output_dir}/scores",
    )


def predict_deliveries(
    spark: SparkSession,
    locations: Sequence[str],
    versions: DataFrame,
    output_dir: str,
    default_model: str | None = None,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Score every valid delivery, labelled or not, that has a model, and report why the others are skipped.

    ``default_model`` is used for deliveries that no catalog assigns to a portfolio.
    """
    deliveries, scorer = run_in_parallel(
        spark,
        lambda: read_deliveries(spark, locations).parsed_once(),
        lambda: Scorer.for_stage(versions, stage),
    )
    skip_reasons = concat(
        "errors", names_where({f"no {stage} model": col("version_no").isNull()})
    )
    validation_df = materialize(
        build_delivery_validation_report(deliveries, FEATURE_FIELDS)
        .withColumn("model_name", coalesce("model_name", lit(default_model)))
        .join(scorer.available, "model_name", "left")
        .select(
            "file_id",
            "file_name",
            *VERSION_KEY,
            skip_reasons.alias("reasons"),
            "missing_columns",
            "null_columns",
        )
    )
    is_skipped = size("reasons") > 0
    scorable_df = broadcast_if_small(validation_df.filter(~is_skipped))
    features_df = deliveries.rows.join(scorable_df, "file_id").select(
        "file_id", ID, *VERSION_KEY, "features"
    )
    scores, _ = run_in_parallel(
        spark,
        lambda: store_parquet(scorer.score(features_df), f"{output_dir}/scores"),
        lambda: store_json(validation_df.filter(is_skipped), f"{output_dir}/skipped"),
    )
    return scores
