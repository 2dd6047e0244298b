"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from txscore.session import settings_applied
from txscore.sources.scratch import ScratchTable

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def select_texts_with_ids(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null text with an empty string."""
    return documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_key() -> Column:
    """Return a hash of the text, used to distinguish rows that share a ``doc_id``."""
    return xxhash64(text_or_empty())


def unique_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that cannot collide with the columns of ``df``."""
    max_underscores = max(
        len(column) - len(column.lstrip("_")) for column in df.columns
    )
    return ["_" * (max_underscores + 1) + name for name in names]


def hint_hash_join(build_side: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow side of a document id join, to avoid sorting the text side."""
    return build_side.hint("shuffle_hash")


def estimate_task_count(
    spark: SparkSession, total_size: int | None, size_per_task: int
) -> int:
    """Return a task count high enough to stay within ``size_per_task`` and use every core."""
    return max(
        math.ceil((total_size or 0) / size_per_task),
        spark.sparkContext.defaultParallelism,
        2,
    )


class CheckpointScope:
    """Context manager that stores intermediate tables in the shared checkpoint directory and deletes them on exit.

    A checkpointed table survives executor loss, so its shuffle files are cleaned up immediately. Checkpointing an
    aggregate also lets adaptive query execution split skewed keys when joining with it, which it cannot do when the
    join sits directly above the aggregation.

    Pass ``source`` when all intermediate tables are narrower than it. They are then coalesced to at most its
    partition count, which avoids many small files when the number of shuffle partitions is high.
    """

    def __init__(self, source: DataFrame | None = None) -> None:
        self._tables: list[ScratchTable] = []
        self._max_tasks = None if source is None else source.rdd.getNumPartitions()

    def __enter__(self) -> CheckpointScope:
        return self

    def __exit__(self, *_) -> None:
        for table in self._tables:
            table.remove()

    def in_few_tasks(self, df: DataFrame) -> DataFrame:
        return df.coalesce(self._max_tasks) if self._max_tasks else df

    def store(self, df: DataFrame) -> DataFrame:
        with settings_applied(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            self._tables.append(ScratchTable(self.in_few_tasks(df)))
        return self._tables[-1].frame
