"""Streaming ingestion of CSV lines, with incrementally updated validation results for each delivery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, count_if, size
from pyspark.sql.streaming import StreamingQuery

from txscore.frames import run_in_parallel, repartition_small_scan
from txscore.functions.arrays import string_array
from txscore.operators.validation import is_valid_line
from txscore.schema import LABEL, REQUIRED_FIELDS
from txscore.sources.deliveries import as_transactions, parse_lines, with_header
from txscore.sources.versioned import VersionedTable
from txscore.streaming.batches import (
    Trigger,
    append_batch,
    cached,
    is_batch_committed,
    start,
)

COUNT_COLUMNS = ("n_good", "n_bad", "n_fraud")
VALIDATION_RESULTS_SCHEMA = (
    "file_id bigint, n_good bigint, n_bad bigint, n_fraud bigint, is_valid boolean"
)


def ingest_lines(
    lines: DataFrame,
    read_csv_files: Callable[[], DataFrame],
    path: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append valid lines to ``staging`` and invalid lines to ``quarantine``, and update the counts in ``verdicts``.

    The header table is reloaded for every batch, so a delivery only needs to be listed before its lines arrive.
    """
    results_table = _validation_results_table(lines.sparkSession, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(results_table, batch_id):
            return
        deliveries = with_header(read_csv_files())
        is_valid = col("is_good")
        parsed_df = parse_lines(repartition_small_scan(batch_df), deliveries).drop(
            "extras", "refused_label"
        )
        with cached(parsed_df.withColumn("is_good", is_valid_line())) as flagged_df:
            valid_df = as_transactions(
                flagged_df.filter(is_valid), "file_id", "line_no"
            )
            invalid_df = flagged_df.filter(~is_valid).select(
                "file_id", "line_no", "line_text"
            )
            run_in_parallel(
                batch_df.sparkSession,
                lambda: append_batch(
                    valid_df.withColumn(LABEL, col(LABEL).cast("int")),
                    f"{path}/staging",
                    batch_id,
                ),
                lambda: append_batch(invalid_df, f"{path}/quarantine", batch_id),
            )
            batch_counts = flagged_df.groupBy("file_id").agg(
                count_if(is_valid).alias("n_good"),
                count_if(~is_valid).alias("n_bad"),
                count_if(is_valid & (col(LABEL) == 1)).alias("n_fraud"),
            )
            prior_counts = results_table.read(batch_id).drop("is_valid")
            results_table.commit(
                _validate_deliveries(
                    batch_counts.unionByName(prior_counts), deliveries
                ),
                batch_id + 1,
            )

    return start(lines, process_batch, path, trigger)


def read_validation_results(csv_files: DataFrame, path: str) -> DataFrame:
    """Return the current validation result for every listed delivery, including those with no lines yet."""
    return _validate_deliveries(
        _validation_results_table(csv_files.sparkSession, path).read(),
        with_header(csv_files),
    )


def _validation_results_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, f"{path}/verdicts", VALIDATION_RESULTS_SCHEMA)


def _validate_deliveries(counts: DataFrame, deliveries: DataFrame) -> DataFrame:
    totals = counts.groupBy("file_id").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    has_required_fields = (
        size(array_except(string_array(REQUIRED_FIELDS), "header")) == 0
    )
    return (
        totals.join(deliveries, "file_id", "right")
        .fillna(0, list(COUNT_COLUMNS))
        .select(
            "file_id",
            *COUNT_COLUMNS,
            (has_required_fields & (col("n_bad") == 0)).alias("is_valid"),
        )
    )
