"""Model retraining triggered by new deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, least
from pyspark.sql.streaming import StreamingQuery

from txscore.frames import create_local_df
from txscore.jobs.ingest import ingest, load_snapshot, report_totals
from txscore.jobs.register import load_decision
from txscore.jobs.retrain import STAGES, RetrainingPipeline
from txscore.schema import LABEL
from txscore.sources import files
from txscore.streaming.batches import Trigger, append_batch, read_batches, start

RETRAININGS_SCHEMA = (
    "arrival_no bigint, new_deliveries bigint, valid_deliveries bigint, new_rows bigint, pooled_rows bigint, "
    "outcome string, candidate_name string, candidate_metric double, incumbent_version bigint, "
    "incumbent_metric double, new_version bigint, reason string"
)


def retrain_on_deliveries(
    deliveries: DataFrame,
    pipeline: RetrainingPipeline,
    folder: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Ingest each micro-batch of deliveries, retrain on all ingested data, and run the promotion gate.

    Each input row is a catalog entry for a delivery whose files are complete. After a restart, the interrupted
    batch resumes at its first unfinished stage, so no candidate is trained or registered twice.
    """
    workspace = pipeline.workspace
    min_class_rows = pipeline.settings.min_class_rows
    spark = workspace.spark

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_stats_path = f"{folder}/ingested/{batch_id}.json"
        if not files.exists(spark, ingest_stats_path):
            files.write_json_atomic(
                spark, ingest_stats_path, _ingest_arrivals(pipeline, batch)
            )
        record = {"arrival_no": batch_id, **files.read_json(spark, ingest_stats_path)}
        if not record["new_rows"]:
            record |= {"outcome": "skipped", "reason": "no valid rows arrived"}
        elif record["rarer_class_rows"] < min_class_rows:
            record |= {
                "outcome": "skipped",
                "reason": f"a class has fewer than {min_class_rows} rows so far",
            }
        else:
            pipeline.run([stage for stage in STAGES if stage != "ingest"])
            record |= load_decision(workspace).first().asDict()
        append_batch(
            create_local_df(spark, [record], RETRAININGS_SCHEMA),
            f"{folder}/retrainings",
            batch_id,
        )

    return start(deliveries, process_batch, folder, trigger)


def read_retrainings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the retraining outcomes, one row per micro-batch of deliveries."""
    return read_batches(spark, f"{folder}/retrainings", RETRAININGS_SCHEMA)


def _ingest_arrivals(
    pipeline: RetrainingPipeline, deliveries: DataFrame
) -> dict[str, int]:
    """Ingest deliveries into the snapshot and return counts for both the new data and the full snapshot."""
    batch_totals = report_totals(
        ingest(pipeline.workspace, pipeline.settings.ingest, deliveries.distinct())
    )
    total_rows = minority_class_rows = 0
    if pipeline.workspace.is_finished("ingest"):
        class_counts = (count_if(col(LABEL) == label) for label in (0, 1))
        snapshot = load_snapshot(pipeline.workspace)
        total_rows, minority_class_rows = snapshot.agg(
            count("*"), least(*class_counts)
        ).first()
    return {
        "new_deliveries": batch_totals["deliveries"],
        "valid_deliveries": batch_totals["valid_deliveries"],
        "new_rows": batch_totals["snapshot_rows"],
        "pooled_rows": total_rows,
        "rarer_class_rows": minority_class_rows,
    }
