"""Model registry views: live versions, their metrics, and their serving intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from txscore.frames import broadcast_if_small, filter_by_keys
from txscore.functions.arrays import string_array
from txscore.operators.history import current_metrics
from txscore.schema import METRICS, PRODUCTION


def latest_in_stage(versions: DataFrame, stage: str = PRODUCTION) -> DataFrame:
    """Return each model's highest version in the given stage."""
    row_number = F.row_number().over(
        Window.partitionBy("model_name").orderBy(desc("version_no"))
    )
    ranked = versions.filter(col("stage") == stage).withColumn("place", row_number)
    return ranked.filter(col("place") == 1).drop("place")


def serving_versions(versions: DataFrame, stage: str = PRODUCTION) -> DataFrame:
    """Return each model's latest version in a stage, or its fallback version if the latest has no saved model."""
    latest = latest_in_stage(versions, stage)
    if "fallback_version" not in versions.columns:
        return latest
    serving_version = when(isnull("intercept"), col("fallback_version")).otherwise(
        col("version_no")
    )
    serving_keys = latest.select("model_name", serving_version.alias("version_no"))
    return versions.join(serving_keys, ["model_name", "version_no"], "left_semi")


def get_reload_status(versions: DataFrame, stage: str = PRODUCTION) -> DataFrame:
    """Report ``loaded`` or ``failed`` for each model whose latest version in a stage came from the promotion gate."""
    gated_versions = latest_in_stage(versions, stage).filter(
        col("decision").isNotNull()
    )
    reload_status = when(isnull("intercept"), "failed").otherwise("loaded")
    return gated_versions.select(
        "model_name", "version_no", "model_uri", reload_status.alias("reload")
    )


def summarise_versions(versions: DataFrame) -> DataFrame:
    """Return each model's ``last_version`` in any stage, plus its Production ``incumbent_version`` and run ID."""
    incumbent = F.max(when(col("stage") == PRODUCTION, struct("version_no", "run_id")))
    return versions.groupBy("model_name").agg(
        F.max("version_no").alias("last_version"),
        incumbent["version_no"].alias("incumbent_version"),
        incumbent["run_id"].alias("incumbent_run"),
    )


def serving_status(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the serving version, readiness and request count for each registered or requested model."""
    model_requests = requests.select("model_name", "request_id").union(
        versions.select("model_name", lit(None))
    )
    request_counts = model_requests.groupBy("model_name").agg(
        count_distinct("request_id").alias("n_requests")
    )
    return request_counts.join(serving_versions(versions), "model_name", "left").select(
        "model_name",
        "version_no",
        "model_family",
        "promoted_at",
        col("intercept").isNotNull().alias("can_score"),
        (col("amount_mean").isNotNull() & col("amount_scale").isNotNull()).alias(
            "has_scaler"
        ),
        "n_requests",
    )


def with_incumbent(
    df: DataFrame, versions: DataFrame, run_metrics: DataFrame
) -> DataFrame:
    """Join ``summarise_versions`` on model_name and add the incumbent run's ``metric`` value as ``incumbent_metric``.

    The metric log is filtered to the runs of Production versions before it is shuffled.
    """
    version_summary = broadcast_if_small(summarise_versions(versions))
    incumbent_runs = version_summary.select(col("incumbent_run").alias("run_id"))
    metric_values = current_metrics(
        filter_by_keys(run_metrics, incumbent_runs, "run_id")
    ).select(
        col("run_id").alias("incumbent_run"),
        "metric",
        col("metric_value").alias("incumbent_metric"),
    )
    with_runs = df.join(version_summary, "model_name", "left")
    return with_runs.join(
        broadcast_if_small(metric_values), ["incumbent_run", "metric"], "left"
    )


def incumbent_metrics(
    versions: DataFrame, run_metrics: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return one row per registered model and metric, with the Production version's logged value, if any."""
    model_metric_pairs = (
        versions.select("model_name")
        .distinct()
        .withColumn("metric", explode(string_array(metrics)))
    )
    return with_incumbent(model_metric_pairs, versions, run_metrics).select(
        "model_name",
        "metric",
        col("incumbent_version").alias("version_no"),
        col("incumbent_run").alias("run_id"),
        col("incumbent_metric").alias("metric_value"),
    )


def live_intervals(versions: DataFrame) -> DataFrame:
    """Return each promoted version's live interval, which ends at the model's next promotion or is open-ended."""
    promotion_window = Window.partitionBy("model_name").orderBy(
        "promoted_at", "version_no"
    )
    return versions.filter(col("promoted_at").isNotNull()).select(
        "model_name",
        "version_no",
        col("promoted_at").alias("live_from"),
        lead("promoted_at").over(promotion_window).alias("live_until"),
    )


def with_live_version(requests: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add the live version_no of each request's model as of ``received_at``, or null if no version was live."""
    received_at = col("received_at")
    live_until = col("live_until")
    join_conditions = [
        col("model_name") == col("live_model"),
        received_at >= col("live_from"),
        live_until.isNull() | (received_at < live_until),
    ]
    interval_lookup = broadcast_if_small(
        intervals.withColumnRenamed("model_name", "live_model")
    )
    return requests.join(interval_lookup, join_conditions, "left").drop(
        "live_model", "live_from", "live_until"
    )


def count_requests_served(requests: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return ``intervals`` with the number of distinct requests received during each interval."""
    request_counts = (
        with_live_version(
            requests.select("request_id", "model_name", "received_at"), intervals
        )
        .filter(col("version_no").isNotNull())
        .groupBy("model_name", "version_no")
        .agg(count_distinct("request_id").alias("n_requests"))
    )
    return intervals.join(request_counts, ["model_name", "version_no"], "left").fillna(
        {"n_requests": 0}
    )
