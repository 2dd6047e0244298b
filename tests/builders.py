"""Builders for small test tables. All transactions, requests and models are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from txscore.frames import create_local_df
from txscore.schema import CANONICAL_COLUMNS, COMPONENTS, FEATURES, COLUMN_TO_FIELD
from txscore.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")


def at(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def table(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    return create_local_df(spark, records, SCHEMAS[name])


def write_warehouse(
    spark: SparkSession, base_dir: Path, **tables: Iterable[dict]
) -> str:
    for name, records in tables.items():
        table(spark, name, records).coalesce(2).write.parquet(
            f"{base_dir}/tables/{name}.parquet"
        )
    return f"{base_dir}/tables"


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that each key is unique."""
    records = collect_records(df)
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[name] for name in keys): row
        for row in records
    }
    assert len(by_key) == len(records)
    return by_key


def collect_sorted_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(record.values())
        for record in collect_records(df.select(*columns or df.columns))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_txn(txn_id: int, label: float | None = 0, **values) -> dict:
    defaults = dict.fromkeys(FEATURES, 0.5) | {"model_name": "a", "booked_at": at(0)}
    return {"id": txn_id, "class_label": label} | defaults | values


def make_random_txns(
    n_rows: int, fraud_rate: float = 0.3, seed: int = 0, first_id: int = 0, **values
) -> list[dict]:
    """Generate transactions where fraud shifts the means of v1, v2 and v3 and increases the variance of v4."""
    rng = np.random.default_rng(seed)
    labels = rng.permutation(np.arange(n_rows) < round(fraud_rate * n_rows))
    components = rng.normal(size=(n_rows, len(COMPONENTS)))
    components[labels, :3] += [1.2, -1.0, 0.8]
    components[labels, 3] *= 3
    amounts = rng.lognormal(3.5, 1, n_rows).round(2)
    return [
        make_txn(
            first_id + index,
            float(label),
            **dict(zip(FEATURES, [*row.tolist(), float(amount)])) | values,
        )
        for index, (label, row, amount) in enumerate(zip(labels, components, amounts))
    ]


def make_csv_text(
    transactions: Sequence[dict], columns: Sequence[str] = CANONICAL_COLUMNS
) -> str:
    lines = [
        [COLUMN_TO_FIELD[name] for name in columns],
        *([str(row[name]) for name in columns] for row in transactions),
    ]
    return "".join(",".join(cells) + "\n" for cells in lines)


def make_archived_delivery(
    file_id: int, text: str, model_name: str | None = "a", hours: float = 0
) -> tuple[list[dict], list[dict]]:
    """Convert CSV text into rows for the csv_files and csv_lines tables."""
    header, *lines = text.removesuffix("\n").split("\n")
    file = {
        "file_id": file_id,
        "file_name": f"{file_id}.csv",
        "model_name": model_name,
        "delivered_at": at(hours),
    }
    return [file | {"header_line": header}], [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]


def make_archive(*deliveries: tuple[list[dict], list[dict]]) -> dict[str, list[dict]]:
    return {
        "csv_files": [file for files, _ in deliveries for file in files],
        "csv_lines": [line for _, lines in deliveries for line in lines],
    }


def make_model_version(
    model_name: str, version_no: int, stage: str = "Production", **values
) -> dict:
    """Build a registry record for a linear model whose margin equals v1, unless overridden by ``values``."""
    metadata = {
        "model_name": model_name,
        "version_no": version_no,
        "stage": stage,
        "created_at": at(0),
    }
    lineage = {
        "run_id": f"{model_name}-{version_no}",
        "model_uri": f"models/{model_name}-{version_no}",
    }
    model = {
        "model_family": "logistic",
        "intercept": 0.0,
        "weights": [1.0] + [0.0] * len(COMPONENTS),
    }
    return metadata | lineage | model | values


def make_run_metric(
    run_id: str, value: float, metric: str = "f1", hours: float = 0
) -> dict:
    return {
        "run_id": run_id,
        "metric": metric,
        "metric_value": value,
        "logged_at": at(hours),
    }


def make_candidate(name: str = "logistic", **metrics) -> dict:
    return {
        "name": name,
        "run_id": f"run-{name}",
        "model_uri": f"models/{name}",
        "metrics": metrics,
    }


def make_manifest(
    manifest_id: int, *candidates, best="logistic", model_name: str = "a", **values
) -> dict:
    body = json.dumps({"best": best, "candidates": candidates})
    return {
        "manifest_id": manifest_id,
        "model_name": model_name,
        "written_at": at(manifest_id),
        "body": body,
    } | values


def make_request(
    request_id: int, *records, model_name: str | None = "a", hours: float = 0, **values
) -> dict:
    payload = json.dumps({"transactions": records})
    return {
        "request_id": request_id,
        "model_name": model_name,
        "received_at": at(hours),
        "payload": payload,
    } | values
