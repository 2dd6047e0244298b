"""Input helpers shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txscore.frames import run_in_parallel
from txscore.jobs.retrain import RetrainingPipeline
from txscore.jobs.workspace import Workspace
from txscore.operators.manifests import parse_manifests
from txscore.operators.validation import filter_usable_rows
from txscore.settings import IngestSettings, Settings, TrainSettings, TuneSettings
from txscore.sources.archive import restore_deliveries
from txscore.sources.scratch import new_scratch_path
from txscore.sources.tables import read_table

# The portfolio used by the scheduled training jobs.
HOUSE_MODEL = "house-cards"


def read_usable(spark: SparkSession, tables: str) -> DataFrame:
    return filter_usable_rows(read_table(spark, tables, "card_txns"))


def read_manifests(spark: SparkSession, tables: str) -> DataFrame:
    return parse_manifests(read_table(spark, tables, "train_manifests"))


def read_archive(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "csv_files"), read_table(
        spark, tables, "csv_lines"
    )


def restore_landing(spark: SparkSession, tables: str) -> str:
    """Restore the archived deliveries as CSV files in a new landing directory."""
    return restore_deliveries(
        *read_archive(spark, tables), new_scratch_path(spark, "landing")
    )


def build_house_retraining(
    spark: SparkSession, tables: str, output: str | None, tune_settings: TuneSettings
) -> RetrainingPipeline:
    """Build a retraining pipeline for ``HOUSE_MODEL`` using the archived deliveries and a copy of the registry."""
    workspace = Workspace(spark, output or new_scratch_path(spark, "retraining"))
    landing_path, _ = run_in_parallel(
        spark,
        lambda: restore_landing(spark, tables),
        lambda: workspace.registry.initialise(
            read_table(spark, tables, "model_versions")
        ),
    )
    settings = Settings(
        HOUSE_MODEL,
        ingest=IngestSettings([landing_path], workspace.root),
        tune=tune_settings,
        train=TrainSettings(tune_settings.families),
    )
    return RetrainingPipeline(
        workspace, settings, read_table(spark, tables, "run_metrics")
    )
