"""Queries for the model registry and the promotion gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.frames import broadcast_if_small, run_in_parallel
from txscore.jobs.predict import predict_requests
from txscore.operators import versions
from txscore.operators.scoring import VERSION_KEY
from txscore.operators.succession import replay_promotions
from txscore.plans.inputs import read_manifests
from txscore.sources import files
from txscore.sources.registry import ModelRegistry
from txscore.sources.scratch import new_scratch_path
from txscore.sources.tables import read_table, store_json


def serving_health(spark: SparkSession, tables: str) -> DataFrame:
    """Report the serving readiness and request count of each registered or requested model."""
    return versions.serving_status(
        _read_model_versions(spark, tables), read_table(spark, tables, "score_requests")
    )


def incumbent_metric(spark: SparkSession, tables: str) -> DataFrame:
    """Return each registered model's Production version and the metrics logged for its run."""
    return versions.incumbent_metrics(
        _read_model_versions(spark, tables), read_table(spark, tables, "run_metrics")
    )


def production_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each version's live interval and count the scoring requests received during it."""
    intervals = versions.live_intervals(_read_model_versions(spark, tables))
    return versions.count_requests_served(
        read_table(spark, tables, "score_requests"), intervals
    )


def _read_model_versions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "model_versions")


def _read_model_store(spark: SparkSession, tables: str) -> DataFrame | None:
    """Read the warehouse's ``saved_models`` table, or return None if it does not exist."""
    return (
        read_table(spark, tables, "saved_models")
        if files.exists(spark, f"{tables}/saved_models.parquet")
        else None
    )


def _initialise_registry(
    spark: SparkSession, tables: str, output: str
) -> ModelRegistry:
    return ModelRegistry(spark, f"{output}/registry").initialise(
        _read_model_versions(spark, tables)
    )
