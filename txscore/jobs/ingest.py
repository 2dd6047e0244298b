"""Ingest: validate raw CSV deliveries, and store the valid ones as documents and as a canonical snapshot."""

from __future__ import annotations

import logging
import pkgutil
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    col,
    count,
    count_if,
    when,
    zeroifnull,
)

from txscore.frames import broadcast_if_small, run_in_parallel, filter_by_keys
from txscore.functions.arrays import string_array
from txscore.jobs.workspace import Workspace
from txscore.operators.validation import (
    build_delivery_validation_report,
    with_invalid_labels,
)
from txscore.schema import CANONICAL_COLUMNS, CANONICAL_FIELDS, ID, REQUIRED_COLUMNS
from txscore.settings import IngestSettings
from txscore.sources.deliveries import as_transactions, read_deliveries
from txscore.sources.documents import build_delivery_documents, write_delivery_documents
from txscore.sources.scratch import checkpoint
from txscore.sources.snapshot import read_snapshot, write_delivery_snapshots
from txscore.sources.stores import Connect, insert_documents
from txscore.sources.tables import store_json

STAGE = "ingest"
SNAPSHOT = "snapshot"
# Stored outside the stage directory, so a rejected delivery does not trigger a rerun of downstream stages.
REPORT = "ingest_report"

# id is optional, so valid deliveries have one of two canonical schemas. Each has its own snapshot directory.
LAYOUTS = {"with_id": CANONICAL_COLUMNS, "without_id": REQUIRED_COLUMNS}

log = logging.getLogger(__name__)


def ingest(
    workspace: Workspace,
    settings: IngestSettings,
    new_deliveries: DataFrame | None = None,
    connect: Connect | None = None,
) -> DataFrame:
    """Ingest all deliveries, overwriting the previous run's output, and return the stored validation report.

    Invalid deliveries are skipped without blocking the others. If none is valid, only the report is written. Given a
    ``new_deliveries`` catalog, the load is incremental: only those deliveries are read and all other output is kept.
    Documents are written to the store opened by ``connect`` or configured in the settings.
    """
    spark = workspace.spark
    is_incremental = new_deliveries is not None
    connect = connect or (
        settings.store_client and pkgutil.resolve_name(settings.store_client)
    )
    deliveries = read_deliveries(
        spark, settings.locations, new_deliveries
    ).parsed_once()
    validation_df = with_invalid_labels(
        build_delivery_validation_report(deliveries), deliveries
    )
    validation_df = checkpoint(
        _with_output_columns(
            validation_df, has_store=bool(connect or settings.document_store)
        )
    )
    totals = report_totals(validation_df)
    valid_df = broadcast_if_small(validation_df.filter("is_valid"))

    def write_snapshot(layout: str) -> None:
        matching_df = valid_df.filter(
            array_contains("header", ID) == (ID in LAYOUTS[layout])
        )
        transactions = as_transactions(
            filter_by_keys(deliveries.rows, matching_df, "file_id"), "file_id"
        )
        path = workspace.path(STAGE, SNAPSHOT, layout)
        write_delivery_snapshots(
            transactions.select("file_id", *LAYOUTS[layout]),
            path,
            keep_others=is_incremental,
        )

    def write_documents() -> int:
        documents = build_delivery_documents(deliveries.rows, valid_df)
        keep_existing = is_incremental or settings.keep_documents
        if connect:
            return insert_documents(
                documents,
                connect,
                batch_size=settings.batch_size,
                drop_first=not keep_existing,
            )
        if settings.document_store:
            write_delivery_documents(
                documents,
                f"{settings.document_store}/documents",
                keep_others=keep_existing,
            )
        else:
            log.warning("no document store is configured, so no documents are written")
        return totals["n_documents"]

    if totals["valid_deliveries"] < totals["deliveries"]:
        log.warning(
            "only %(valid_deliveries)d of %(deliveries)d deliveries are valid; see the report",
            totals,
        )
    if not totals["valid_deliveries"]:
        return store_json(validation_df, workspace.path(REPORT))
    workspace.begin(STAGE)
    totals["n_documents"], *_ = run_in_parallel(
        spark, write_documents, *(partial(write_snapshot, layout) for layout in LAYOUTS)
    )
    report = store_json(validation_df, workspace.path(REPORT))
    log.info(
        "stored %(snapshot_rows)d rows; the document store acknowledged %(n_documents)d",
        totals,
    )
    workspace.finish(STAGE, **totals)
    return report


def report_totals(report: DataFrame) -> dict[str, int]:
    totals = report.agg(
        count("*").alias("deliveries"),
        count_if("is_valid").alias("valid_deliveries"),
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("snapshot_rows", "n_documents")
        ),
    )
    return totals.first().asDict()


def load_snapshot(workspace: Workspace) -> DataFrame:
    """Return the union of the rows from all ingested deliveries."""
    snapshot_dir = workspace.output(STAGE, SNAPSHOT)
    with_id, without_id = (
        read_snapshot(
            workspace.spark, f"{snapshot_dir}/{layout}", columns, per_delivery=True
        )
        for layout, columns in LAYOUTS.items()
    )
    return with_id.unionByName(without_id, allowMissingColumns=True).select(
        *CANONICAL_COLUMNS
    )


def _with_output_columns(validation_df: DataFrame, *, has_store: bool) -> DataFrame:
    """Add each delivery's output counts and snapshot header. Exactly the rows counted during validation are written."""
    n_output_rows = when(col("is_valid"), col("n_rows")).otherwise(0)
    header = when(
        col("is_valid"),
        array_join(array_intersect(string_array(CANONICAL_FIELDS), "header"), ","),
    )
    return validation_df.withColumns(
        {
            "n_documents": n_output_rows * int(has_store),
            "snapshot_rows": n_output_rows,
            "snapshot_header": header,
        }
    )
