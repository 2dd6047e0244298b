"""Queries over tracked runs, tuning reports and training manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from txscore.operators import history, manifests, reports
from txscore.plans.inputs import read_manifests
from txscore.sources.scratch import materialize, new_scratch_path
from txscore.sources.tables import append_new_rows, read_table, store_json


def run_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Append new runs to the history table with their parameters, metrics and, for studies, the best score."""
    runs_df = history.assemble_runs(*_read_tracking_tables(spark, tables))
    return append_new_rows(
        runs_df, f"{output or new_scratch_path(spark, 'tracking')}/history", "run_id"
    )


def best_trial(spark: SparkSession, tables: str) -> DataFrame:
    """Return the trial with the highest validation F1 in each study, along with its parameters."""
    return history.best_trials(*_read_tracking_tables(spark, tables))


def tuning_report_scan(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse the tuning reports into one typed table and quarantine malformed reports."""
    parsed_df = reports.parse_reports(read_table(spark, tables, "tuning_reports"))
    malformed_df = parsed_df.filter(~col("readable")).select(
        "report_id", "model_name", "body"
    )
    store_json(
        malformed_df, f"{output or new_scratch_path(spark, 'reports')}/unreadable"
    )
    return reports.tuned_parameters(parsed_df)


def untuned_models(spark: SparkSession, tables: str) -> DataFrame:
    """Find requested model families with no tuned parameters, which would abort training."""
    return reports.untuned_families(
        reports.parse_reports(read_table(spark, tables, "tuning_reports"))
    )


def manifest_scan(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the manifests' candidates as JSON and read them back, quarantining malformed manifests."""
    output = output or new_scratch_path(spark, "manifests")
    parsed_df = materialize(read_manifests(spark, tables))
    store_json(
        parsed_df.filter(~col("readable")).select("manifest_id", "model_name"),
        f"{output}/unreadable",
    )
    return store_json(manifests.candidate_entries(parsed_df), f"{output}/candidates")


def best_candidate(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Select each manifest's best candidate for each of the six metrics, and report manifests without candidates."""
    parsed_df = materialize(read_manifests(spark, tables))
    error = (
        when(col("readable"), "no candidates").otherwise("unreadable").alias("error")
    )
    errors_df = parsed_df.filter(~manifests.has_candidates()).select(
        "manifest_id", "model_name", error
    )
    store_json(errors_df, f"{output or new_scratch_path(spark, 'manifests')}/errors")
    return manifests.winners(parsed_df).select(
        "manifest_id", "metric", "entry_no", "candidate_name", "metric_value"
    )


def candidate_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Return the model URI and promotion metric of each manifest's selected candidate, or a failure status."""
    return manifests.nominees(read_manifests(spark, tables)).select(
        "manifest_id",
        "metric",
        "status",
        "candidate_name",
        "run_id",
        "model_uri",
        "candidate_metric",
    )


def _read_tracking_tables(spark: SparkSession, tables: str) -> list[DataFrame]:
    return [
        read_table(spark, tables, name)
        for name in ("tracking_runs", "run_params", "run_metrics")
    ]
