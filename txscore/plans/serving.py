"""Validate and score requests, tables and deliveries with registered models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txscore.frames import repartition_small_scan
from txscore.jobs.predict import predict_deliveries, predict_requests, predict_table
from txscore.operators import backtesting, requests
from txscore.plans.inputs import read_usable, restore_landing
from txscore.sources.scratch import new_scratch_path
from txscore.sources.tables import read_table, store_parquet


def request_explode(spark: SparkSession, tables: str) -> DataFrame:
    """Explode request payloads into one row per record, with its position in the request."""
    return requests.explode_requests(_read_parsed_requests(spark, tables))


def request_validate(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate requests and write them with their payloads and rejection reasons, partitioned by ``accepted``."""
    validated_df = requests.validate_requests(
        _read_parsed_requests(spark, tables)
    ).drop("records")
    stored_df = store_parquet(
        validated_df,
        f"{output or new_scratch_path(spark, 'serving')}/requests",
        ["accepted"],
    )
    return stored_df.select("request_id", "n_records", "accepted", "reasons")


def request_field_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Report validation errors by record and field so that callers can fix their requests."""
    # Deduplicate redelivered requests last, since error rows are much smaller than payloads.
    requests_df = repartition_small_scan(read_table(spark, tables, "score_requests"))
    return requests.field_errors(requests.parse_requests(requests_df)).distinct()


def request_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Convert valid requests to feature rows in training column order, defaulting missing V fields to zero."""
    return requests.build_feature_rows(
        requests.validate_requests(_read_parsed_requests(spark, tables))
    )


def predict_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score logged requests with the Production models and quarantine those that cannot be scored."""
    requests_df = read_table(spark, tables, "score_requests")
    versions_df = read_table(spark, tables, "model_versions")
    return predict_requests(
        requests_df, versions_df, output or new_scratch_path(spark, "serving")
    )


def score_batch(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score every row of the transaction table with its portfolio's Production model."""
    transactions_df = read_table(spark, tables, "card_txns")
    versions_df = read_table(spark, tables, "model_versions")
    return predict_table(
        transactions_df, versions_df, output or new_scratch_path(spark, "serving")
    )


def score_deliveries(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score labelled or unlabelled CSV deliveries and write the predictions to a table."""
    landing_dir = restore_landing(spark, tables)
    versions_df = read_table(spark, tables, "model_versions")
    return predict_deliveries(
        spark, [landing_dir], versions_df, output or new_scratch_path(spark, "serving")
    ).drop("model_name")


def production_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Score all labelled transactions with their Production models and compute the six metrics per model."""
    return backtesting.evaluate_production_models(
        read_usable(spark, tables), read_table(spark, tables, "model_versions")
    )


def challenger_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate each model's Staging and Production versions on the same rows and apply the F1 promotion gate."""
    return backtesting.evaluate_challengers(
        read_usable(spark, tables), read_table(spark, tables, "model_versions")
    )


def _read_parsed_requests(spark: SparkSession, tables: str) -> DataFrame:
    return requests.parse_requests(
        requests.deduplicate_requests(read_table(spark, tables, "score_requests"))
    )
