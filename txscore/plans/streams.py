"""Backfills for the streaming jobs. Each replays a full table through its stream and returns the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txscore.operators.scoring import Scorer
from txscore.plans.inputs import build_house_retraining, read_archive
from txscore.settings import TuneSettings
from txscore.sources.deliveries import read_catalog
from txscore.sources.registry import ModelRegistry
from txscore.sources.scratch import new_scratch_path
from txscore.sources.tables import read_table
from txscore.streaming import ingest, monitors, retraining, scoring, upsert
from txscore.streaming.backfill import backfill, chunk_index_at, compute_time_boundaries


def score_stream(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score streaming requests, loading the Production models once."""
    output = output or new_scratch_path(spark, "scoring")
    scorer = Scorer.for_stage(read_table(spark, tables, "model_versions"))
    requests_df = read_table(spark, tables, "score_requests")
    backfill(
        requests_df,
        lambda stream: scoring.score_with_production(stream, scorer, output),
        output,
    )
    return scoring.read_predictions(spark, output)


def score_stream_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score streaming requests, publishing each model version to the registry at its promotion time."""
    output = output or new_scratch_path(spark, "scoring")
    requests_df = read_table(spark, tables, "score_requests")
    versions_df = read_table(spark, tables, "model_versions")
    registry = ModelRegistry(spark, f"{output}/registry").initialise()
    boundaries = compute_time_boundaries(requests_df, "received_at")

    def publish_versions(chunk_index: int) -> None:
        is_visible = col("promoted_at").isNull() | (
            chunk_index_at("promoted_at", boundaries) <= chunk_index
        )
        registry.replace(versions_df.filter(is_visible), based_on=registry.revision())

    backfill(
        requests_df,
        lambda stream: scoring.score_with_live_versions(stream, registry, output),
        output,
        chunk_index_at("received_at", boundaries),
        before=publish_versions,
    )
    return scoring.read_predictions(spark, output)


def ingest_stream(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest streaming CSV lines: store valid rows, quarantine invalid ones and update per-file validation results."""
    output = output or new_scratch_path(spark, "ingestion")
    files_df, lines_df = read_archive(spark, tables)
    backfill(
        lines_df,
        lambda stream: ingest.ingest_lines(stream, lambda: files_df, output),
        output,
    )
    return ingest.read_validation_results(files_df, output)


def class_balance_stream(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Update daily class balance and amount statistics from streaming transactions, including late data."""
    output = output or new_scratch_path(spark, "monitor")
    transactions_df = read_table(spark, tables, "card_txns")
    backfill(
        transactions_df,
        lambda stream: monitors.track_class_balance(stream, output),
        output,
    )
    return monitors.class_balance_table(spark, output).read()


def threshold_metrics_stream(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Update each model family's daily confusion matrix and F1 from a stream of labelled predictions."""
    output = output or new_scratch_path(spark, "monitor")
    predictions_df = read_table(spark, tables, "holdout_scores")
    backfill(
        predictions_df, lambda stream: monitors.track_outcomes(stream, output), output
    )
    return monitors.outcomes_table(spark, output).read()


def run_metrics_upsert_stream(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the stream of logged metrics into a table of each run's latest values."""
    output = output or new_scratch_path(spark, "tracking")
    metrics_df = read_table(spark, tables, "run_metrics")
    backfill(
        metrics_df, lambda stream: upsert.track_current_metrics(stream, output), output
    )
    return upsert.read_current_metrics(spark, output)


def retrain_on_arrival(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    search: TuneSettings = TuneSettings(),
) -> DataFrame:
    """Retrain on all deliveries to date and apply the promotion gate whenever new deliveries arrive."""
    pipeline = build_house_retraining(spark, tables, output, search)
    arrivals_dir = pipeline.workspace.path("arrivals")
    catalog_df = read_catalog(spark, pipeline.settings.ingest.locations[0])
    chunk_index = chunk_index_at(
        "delivered_at", compute_time_boundaries(catalog_df, "delivered_at")
    )
    backfill(
        catalog_df,
        lambda stream: retraining.retrain_on_deliveries(stream, pipeline, arrivals_dir),
        arrivals_dir,
        chunk_index,
    )
    return retraining.read_retrainings(spark, arrivals_dir)
