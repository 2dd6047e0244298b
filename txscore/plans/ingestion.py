"""Queries that read, validate and store raw transactions."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    get_json_object,
    lit,
    size,
)

from txscore.frames import run_in_parallel, repartition_small_scan, with_column_once
from txscore.jobs.ingest import ingest
from txscore.jobs.workspace import Workspace
from txscore.operators import validation
from txscore.plans.inputs import read_archive, restore_landing
from txscore.schema import AMOUNT, AMOUNT_FIELD, ID, LABEL, LABEL_FIELD, REQUIRED_FIELDS
from txscore.settings import IngestSettings
from txscore.sources import deliveries, documents, snapshot, stores
from txscore.sources.scratch import materialize, new_scratch_path
from txscore.sources.tables import read_raw_table, read_table, store_parquet

log = logging.getLogger(__name__)


def ingest_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate the CSV deliveries, write the valid ones as documents and a snapshot, and return a per-file report."""
    workspace = Workspace(spark, output or new_scratch_path(spark, "ingest"))
    report = ingest(
        workspace, IngestSettings([restore_landing(spark, tables)], workspace.root)
    )
    return report.select(
        "file_id",
        "is_valid",
        "n_rows",
        "n_documents",
        "snapshot_rows",
        "snapshot_header",
    )


def ingest_to_store(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest the CSV deliveries into a document store in bounded batches, and return the inserted documents."""
    workspace = Workspace(spark, output or new_scratch_path(spark, "ingest"))
    store = stores.FolderStore(spark, new_scratch_path(spark, "store"))
    ingest(
        workspace,
        IngestSettings([restore_landing(spark, tables)]),
        connect=store.connect,
    )
    fields = col("fields")
    return with_column_once(
        store.received(spark), "fields", from_json("document", "map<string,string>")
    ).select(
        fields[ID].cast("bigint").alias(ID),
        fields[AMOUNT_FIELD].cast("double").alias(AMOUNT),
        fields[LABEL_FIELD].cast("int").alias(LABEL),
        size(fields).alias("n_fields"),
        "document",
        "batch_id",
    )


def csv_scan(
    spark: SparkSession, tables: str, locations: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files with differing schemas from the first existing location into one typed DataFrame."""
    csv_deliveries = deliveries.read_deliveries(
        spark, locations or [restore_landing(spark, tables)]
    )
    return deliveries.as_transactions(csv_deliveries.rows, "file_id")


def preview_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first three rows of each delivery."""
    return deliveries.as_transactions(
        deliveries.preview_deliveries(*read_archive(spark, tables)),
        "file_id",
        "line_no",
    )


def validate_deliveries(
    spark: SparkSession, tables: str, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Report each delivery's missing columns, columns with gaps and invalid labels."""
    report = validation.build_delivery_validation_report(
        deliveries.from_lines(*read_archive(spark, tables)), required
    )
    return report.select(
        "file_id",
        "n_rows",
        "missing_columns",
        "null_columns",
        "bad_label_rows",
        "errors",
        "is_valid",
    )


def validate_table(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the raw transaction table for training and return a single-row report listing any errors."""
    return validation.build_table_validation_report(
        read_raw_table(spark, tables, "card_txns")
    )


def check_nulls(spark: SparkSession, tables: str) -> DataFrame:
    """Count null and NaN values in each required column."""
    return validation.count_missing_values(read_table(spark, tables, "card_txns"))


def check_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Count the occurrences of each label other than 0 and 1."""
    return validation.count_invalid_labels(read_table(spark, tables, "card_txns"))


def quarantine_rows(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write rows partitioned by validation status in one pass; return quarantined rows with their invalid columns."""
    validated = validation.with_row_validation(read_table(spark, tables, "card_txns"))
    stored = store_parquet(
        validated,
        f"{output or new_scratch_path(spark, 'quarantine')}/transactions",
        ["verdict"],
    )
    return stored.filter(col("verdict") == "quarantined").select(
        ID, "model_name", "bad_columns"
    )


def snapshot_sink(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the canonical CSV snapshot of the transaction table and read it back."""
    path = f"{output or new_scratch_path(spark, 'export')}/snapshot"
    n_rows = snapshot.write_snapshot(
        repartition_small_scan(read_table(spark, tables, "card_txns")), path
    )
    log.info("wrote %d rows to %s", n_rows, path)
    return snapshot.read_snapshot(spark, path)


def document_sink(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    connect: stores.Connect | None = None,
) -> DataFrame:
    """Export transactions as JSON documents to the caller's store, or to a directory that is then read back."""
    documents_df = documents.to_json_documents(
        repartition_small_scan(read_table(spark, tables, "card_txns"))
    )
    if connect:
        n_documents = stores.insert_documents(documents_df, connect)
    else:
        path = f"{output or new_scratch_path(spark, 'export')}/documents"
        n_documents = documents.write_documents(documents_df, path)
        documents_df = documents.read_documents(spark, path)
    log.info("exported %d documents", n_documents)
    key_fields = from_json(
        "document", "id bigint, model_name string, booked_at timestamp, amount double"
    )
    return documents_df.withColumn("keys", key_fields).select("keys.*", "document")


def document_reload(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load valid deliveries into per-portfolio collections in both replace and append modes, and return the counts."""
    output = output or new_scratch_path(spark, "collections")
    archived_deliveries = deliveries.from_lines(
        *read_archive(spark, tables)
    ).parsed_once()
    valid_files = materialize(
        validation.build_delivery_validation_report(archived_deliveries).filter(
            "is_valid"
        )
    )

    def load_and_count(mode: str) -> DataFrame:
        documents.load_collections(
            archived_deliveries.rows, valid_files, f"{output}/{mode}", mode
        )
        is_fraud = get_json_object("document", f"$.{LABEL_FIELD}") == "1"
        documents_by_model = documents.read_collections(
            spark, f"{output}/{mode}"
        ).groupBy("model_name")
        counts = documents_by_model.agg(
            count("*").alias("n_documents"), count_if(is_fraud).alias("n_fraud")
        )
        load_summary = (
            documents.summarize_loads(valid_files)
            .join(counts, "model_name", "left")
            .fillna(0)
        )
        return load_summary.select(lit(mode).alias("load_mode"), "*")

    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark, *(partial(load_and_count, mode) for mode in documents.LOAD_MODES)
        ),
    )
