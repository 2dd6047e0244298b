"""Shared source and sink helpers for the streaming jobs.

Spark replays any micro-batch that was in progress when a stream stopped. To stay idempotent, each sink keys its
output by batch ID, so a retry overwrites the earlier attempt instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txscore.frames import create_local_df
from txscore.sources import files
from txscore.sources.versioned import VersionedTable

MAX_FILES_PER_BATCH = 10_000

# Arguments for ``DataStreamWriter.trigger``, such as ``{"availableNow": True}``; None means "as soon as possible".
Trigger = Mapping[str, Any] | None


def read_inbox(
    spark: SparkSession, inbox_path: str, schema: str | StructType
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``inbox_path``, using the given schema."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": MAX_FILES_PER_BATCH}
    return spark.readStream.schema(schema).options(**options).parquet(inbox_path)


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    base_path: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch, checkpointing next to its output in ``base_path``."""
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{base_path}/checkpoint"
    )
    return (
        (writer.trigger(**trigger) if trigger else writer).foreachBatch(handler).start()
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across multiple outputs, and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def append_batch(frame: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch to its partition of the Parquet table at ``path``, overwriting any earlier attempt."""
    frame.write.parquet(f"{path}/batch_id={batch_id}", mode="overwrite")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches written to ``path`` by ``append_batch``."""
    if not files.exists(spark, path):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path).drop("batch_id")


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Check whether a batch is already committed, so that a replay can be skipped. Batch n commits revision n + 1."""
    return table.revision() > batch_id
