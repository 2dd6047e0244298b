import json
import logging
import uuid
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from tests.builders import (
    INF,
    NAN,
    make_archive,
    make_archived_delivery,
    at,
    make_csv_text,
    make_random_txns,
    table,
    make_txn,
    collect_sorted_values,
)
from tests.costs import work_done
from tests.sql_check import assert_same_rows, run_sql
from txscore.jobs.ingest import ingest
from txscore.operators.validation import build_delivery_validation_report
from txscore.plans.ingestion import document_sink, ingest_to_store
from txscore.plans.ingestion_sql import CSV_SCAN, INGEST_JOB
from txscore.schema import CANONICAL_COLUMNS, CANONICAL_FIELDS, REQUIRED_COLUMNS
from txscore.session import settings_applied
from txscore.sources import documents
from txscore.sources.deliveries import from_lines
from txscore.sources.snapshot import read_snapshot, write_snapshot
from txscore.sources.tables import store_parquet


def read_output_lines(output_dir):
    return [
        line
        for path in sorted(output_dir.rglob("part-*"))
        for line in path.read_text("utf-8").splitlines()
    ]


def test_snapshot_round_trip_is_exact_and_idempotent(spark, tmp_path):
    edge_values = {
        "v1": INF,
        "v2": -INF,
        "v3": None,
        "v4": 5e-324,
        "v5": 0.1 + 0.2,
        "v6": -1.7976931348623157e308,
    }
    rows = [*make_random_txns(20), make_txn(2**62, 0.7, v7=NAN, **edge_values)]
    txns_df = table(spark, "card_txns", rows)
    reordered_df = txns_df.select(txns_df.columns[::-1])
    assert [write_snapshot(reordered_df, str(tmp_path)) for _ in range(2)] == [21, 21]

    rows[-1]["v7"] = None
    assert collect_sorted_values(read_snapshot(spark, str(tmp_path))) == [
        tuple(map(row.get, CANONICAL_COLUMNS)) for row in rows
    ]
    assert read_output_lines(tmp_path)[0] == ",".join(CANONICAL_FIELDS)


def test_rejects_snapshot_with_mismatched_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text(
        make_csv_text([make_txn(1)], ["id", *REQUIRED_COLUMNS[::-1]])
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_snapshot(spark, str(tmp_path)).collect()


def test_documents_are_strict_json_with_every_column(spark):
    row = make_txn(
        7,
        None,
        v1=NAN,
        v2=INF,
        v3=1e-7,
        model_name=' Zoë "x"\n',
        booked_at=at(1.2345678),
    )
    (text,) = documents.to_json_documents(table(spark, "card_txns", [row])).first()
    document = json.loads(text, parse_constant=pytest.fail)
    assert document["booked_at"].endswith("Z")
    assert document | {
        "booked_at": datetime.fromisoformat(document["booked_at"])
    } == row | {"v1": None, "v2": None}


def test_write_documents_counts_rows_in_single_scan(spark, tmp_path):
    stored_df = store_parquet(
        table(spark, "card_txns", make_random_txns(50)), f"{tmp_path}/transactions"
    )
    with work_done(spark) as metrics:
        assert (
            documents.write_documents(
                documents.to_json_documents(stored_df), f"{tmp_path}/documents"
            )
            == 50
        )
    assert metrics["rows_read"] == 50


def test_export_counts_duplicate_and_empty_rows_and_overwrites_previous_output(
    spark, tmp_path, caplog
):
    edge_cases = [
        make_txn(1),
        make_txn(1),
        make_txn(2, None, amount=NAN, model_name="two\nlines\r"),
        {"id": 3},
    ]
    for rows in (edge_cases, []):
        store_parquet(table(spark, "card_txns", rows), f"{tmp_path}/card_txns.parquet")
        with caplog.at_level(logging.INFO, "txscore"):
            exported_df = document_sink(spark, str(tmp_path), str(tmp_path))
        assert f"exported {len(rows)} documents" in caplog.text
        assert collect_sorted_values(exported_df, "id", "model_name") == [
            (row["id"], row.get("model_name")) for row in rows
        ]
    assert (
        documents.write_documents(
            documents.to_json_documents(table(spark, "card_txns", [])),
            f"{tmp_path}/none",
        )
        == 0
    )


def test_export_respects_session_config_and_does_not_break_mllib(spark, tmp_path):
    txns_df = table(spark, "card_txns", make_random_txns(50))
    with settings_applied(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        documents.write_documents(
            documents.to_json_documents(txns_df.coalesce(1)), str(tmp_path)
        )
    assert len(list(tmp_path.glob("part-*"))) == 5
    features_df = VectorAssembler(inputCols=["v1"], outputCol="features").transform(
        txns_df
    )
    model = LogisticRegression(labelCol="class_label", maxIter=1).fit(features_df)
    assert (
        len(model.transform(features_df.repartition(2)).select("prediction").collect())
        == 50
    )


def test_loading_collection_does_not_modify_other_collections(spark, tmp_path):
    def load_deliveries(mode, *deliveries):
        parsed = from_lines(
            *(
                table(spark, name, rows)
                for name, rows in make_archive(*deliveries).items()
            )
        )
        valid_df = (
            build_delivery_validation_report(parsed).filter("is_valid").checkpoint()
        )
        documents.load_collections(parsed.rows, valid_df, str(tmp_path), mode)
        return collect_sorted_values(
            documents.read_collections(spark, str(tmp_path)), "model_name", "file_id"
        )

    one_row_csv = make_csv_text([make_txn(1)])
    initial_deliveries = [
        make_archived_delivery(1, one_row_csv, "a/é", hours=2),
        make_archived_delivery(2, one_row_csv, "a/é", hours=1),
        make_archived_delivery(3, one_row_csv, ""),
    ]
    assert load_deliveries(
        "replace", *initial_deliveries, make_archived_delivery(4, one_row_csv, None)
    ) == [("", 3), ("a/é", 1)]
    assert load_deliveries("append", make_archived_delivery(5, one_row_csv, "")) == [
        ("", 3),
        ("", 5),
        ("a/é", 1),
    ]
    assert load_deliveries(
        "replace",
        make_archived_delivery(6, make_csv_text([]), ""),
        make_archived_delivery(7, make_csv_text([make_txn(1, 7)]), "a/é"),
    ) == [("a/é", 1)]


def test_stored_documents_match_valid_sample_warehouse_lines(spark, tables):
    expected = run_sql(
        f"SELECT * FROM ({CSV_SCAN}) JOIN ({INGEST_JOB}) USING (file_id) WHERE is_valid",
        tables,
    )
    actual = ingest_to_store(spark, tables).toArrow()
    columns = ["id", "amount", "class_label"]
    assert_same_rows(
        actual.select(columns),
        expected.select(columns).cast(actual.select(columns).schema),
    )
    for row in actual.to_pylist():
        document = json.loads(row["document"], parse_constant=pytest.fail)
        assert (len(document), document.get("id"), document["Amount"]) == (
            row["n_fields"],
            row["id"],
            row["amount"],
        )


def test_every_sample_transaction_is_exported_with_all_columns(spark, tables):
    exported_rows = document_sink(spark, tables).toArrow().to_pylist()
    transactions = run_sql("FROM card_txns", tables)
    assert sorted(row["id"] for row in exported_rows) == sorted(
        transactions["id"].to_pylist()
    )
    for row in exported_rows:
        document = json.loads(row["document"], parse_constant=pytest.fail)
        assert list(document) == transactions.column_names
        assert all(
            document[name] == row[name] for name in ("id", "model_name", "amount")
        )
