"""Backfill by replaying a stored table through a streaming job in chunks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, rand, unix_micros
from pyspark.sql.streaming import StreamingQuery

from txscore.schema import DEFAULT_SEED
from txscore.sources import files
from txscore.streaming.batches import read_inbox

N_CHUNKS = 3


def backfill(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    base_path: str,
    chunk_col: Column | None = None,
    before: Callable[[int], None] = lambda chunk_index: None,
) -> None:
    """Replay every row of ``df``, unchanged, through the query created by ``start_query`` and wait for completion.

    ``chunk_col`` gives each row's zero-based chunk index. By default rows are assigned randomly, so they arrive
    out of order. ``before`` is called ahead of each chunk with its index. The query is restarted before the
    last chunk, so every backfill also verifies that the job resumes from its checkpoint.
    """
    spark = df.sparkSession
    pending_path = f"{base_path}/pending"
    inbox_path = f"{base_path}/inbox"
    if chunk_col is None:
        chunk_col = floor(rand(DEFAULT_SEED) * N_CHUNKS)
    df.withColumn("instalment", chunk_col).write.parquet(
        pending_path, partitionBy="instalment"
    )
    chunk_indexes = sorted(
        int(name.partition("=")[2]) for name in files.list_entries(spark, pending_path)
    )
    files.make_folder(spark, inbox_path)
    for run_chunks in filter(None, (chunk_indexes[:-1], chunk_indexes[-1:])):
        query = start_query(read_inbox(spark, inbox_path, df.schema))
        try:
            for chunk_index in run_chunks:
                before(chunk_index)
                files.rename(
                    spark,
                    f"{pending_path}/instalment={chunk_index}",
                    f"{inbox_path}/{chunk_index}",
                )
                _await_new_batch(query)
        finally:
            query.stop()


def compute_time_boundaries(df: DataFrame, time_col: str) -> list[int]:
    """Return timestamps, in epoch microseconds, that split ``df`` into chunks of roughly equal size."""
    probabilities = [index / N_CHUNKS for index in range(1, N_CHUNKS)]
    timestamps_df = df.select(unix_micros(time_col).alias("micros"))
    return [
        int(boundary)
        for boundary in timestamps_df.approxQuantile("micros", probabilities, 0.01)
    ]


def chunk_index_at(time_col: str, boundaries: Sequence[int]) -> Column:
    """Return the index of the chunk that contains the timestamp in ``time_col``."""
    return sum(
        ((unix_micros(time_col) > boundary).cast("int") for boundary in boundaries),
        lit(0),
    )


def _await_new_batch(query: StreamingQuery) -> None:
    # Wait twice: the first call may return based on a file listing that started before the chunk arrived.
    query.processAllAvailable()
    query.processAllAvailable()
