"""Streaming upserts of logged metrics into a table of each run's current metric values.

Rewriting the table for every micro-batch would make even a small batch cost a full table write. Instead, the table is
stored in LSM-style layers, each several times the size of the next. A batch is compacted only with the newest layers
of similar size, so each row is rewritten O(log n) times, and the few remaining layers are merged on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txscore.operators.history import current_metrics
from txscore.sources.tables import SCHEMAS
from txscore.sources.versioned import VersionedTable
from txscore.streaming.batches import Trigger, is_batch_committed, start

LAYER_GROWTH = 2


def track_current_metrics(
    run_metrics: DataFrame, folder: str, trigger: Trigger = None
) -> StreamingQuery:
    """Upsert each micro-batch of logged metrics into the table in ``folder``."""
    table = current_metrics_table(run_metrics.sparkSession, folder)
    return start(
        run_metrics,
        lambda batch, batch_id: upsert(table, batch, batch_id),
        folder,
        trigger,
    )


def upsert(table: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch of logged metrics into the table, skipping it if it is already committed."""
    if is_batch_committed(table, batch_id):
        return
    retained_layer_sizes = list(table.layers(batch_id).values())
    merged_size = batch.count()
    while (
        retained_layer_sizes and retained_layer_sizes[-1] <= LAYER_GROWTH * merged_size
    ):
        merged_size += retained_layer_sizes.pop()
    merged = current_metrics(
        batch.unionByName(table.read(batch_id, skip_layers=len(retained_layer_sizes)))
    )
    table.commit(merged, batch_id + 1, len(retained_layer_sizes), merged_size)


def read_current_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current metric values, one row per run and metric."""
    return current_metrics(current_metrics_table(spark, folder).read())


def current_metrics_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the current metrics table. It shares the metric log's schema, so the promotion gate can read either."""
    return VersionedTable(spark, f"{folder}/current_metrics", SCHEMAS["run_metrics"])
