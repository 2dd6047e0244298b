import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    INF,
    NAN,
    collect_by_key,
    table,
    make_txn,
    collect_sorted_values,
    write_warehouse,
)
from txscore.operators import validation
from txscore.plans.ingestion import quarantine_rows, validate_table
from txscore.plans.preparation import preprocess_job


def verdict(df, **options):
    return validation.build_table_validation_report(df, **options).first()


def test_clean_and_empty_tables_are_valid(spark):
    assert verdict(
        table(spark, "card_txns", [make_txn(1, 0), make_txn(2, 1, amount=-3)]).drop(
            "id"
        )
    ).is_valid
    assert tuple(verdict(table(spark, "card_txns", []))) == (0, [], [], 0, [], True, [])


@pytest.mark.parametrize("label", [7, 0.7, -1, NAN, None])
def test_labels_other_than_0_and_1_are_invalid(spark, label):
    result = verdict(
        table(spark, "card_txns", [make_txn(1, 1), make_txn(2, label)]), required=["v1"]
    )
    assert (result.bad_label_rows, result.errors) == (1, ["invalid target values"])


def test_reports_missing_columns_nulls_and_non_numeric_values_in_order(spark):
    txns_df = (
        table(spark, "card_txns", [make_txn(1, amount=NAN, v9=None, v4=INF)])
        .drop("v1")
        .withColumn("v3", lit("n/a"))
    )
    result = verdict(txns_df)
    assert (result.missing_columns, result.null_columns) == (
        ["v1"],
        ["v3", "v4", "v9", "amount"],
    )
    assert result.errors == ["missing columns", "unexpected nulls"]


def test_validation_uses_actual_schema_of_stored_table(spark, tmp_path):
    rows = [
        make_txn(1, v3=INF),
        make_txn(2, 7),
        make_txn(3, None),
        make_txn(4, 0.7),
        make_txn(5, 7),
    ]
    table(spark, "card_txns", rows).drop("v7").write.parquet(
        f"{tmp_path}/card_txns.parquet"
    )
    result = validate_table(spark, str(tmp_path)).first()
    assert (result.missing_columns, result.null_columns, result.invalid_labels) == (
        ["v7"],
        ["v3", "class_label"],
        ["", "0.7", "7.0"],
    )
    with pytest.raises(ValueError, match="v7"):
        preprocess_job(spark, str(tmp_path))


def test_counts_missing_values_per_column(spark):
    rows = [make_txn(1, v1=None), make_txn(2, v1=NAN), make_txn(3, v1=NAN, v2=INF)]
    missing_counts = collect_by_key(
        validation.count_missing_values(table(spark, "card_txns", rows)), "column_name"
    )
    assert [name for name, row in missing_counts.items() if row["has_gaps"]] == ["v1"]
    assert (
        missing_counts["v1"]["n_null"],
        missing_counts["v1"]["n_nan"],
        len(missing_counts),
    ) == (1, 2, 30)
    assert (
        collect_sorted_values(
            validation.count_missing_values(table(spark, "card_txns", [])),
            "n_null",
            "n_nan",
        )
        == [(0, 0)] * 30
    )


def test_null_and_nan_labels_are_grouped_together(spark):
    rows = [
        make_txn(5, None),
        make_txn(3, NAN),
        make_txn(4, 0.7),
        make_txn(4, 0.7),
        make_txn(1, 1),
        make_txn(2, -0.0),
    ]
    assert collect_sorted_values(
        validation.count_invalid_labels(table(spark, "card_txns", rows))
    ) == [(None, 2, 3), (0.7, 2, 4)]


def test_each_row_is_either_accepted_or_quarantined(spark, tmp_path):
    rows = [
        make_txn(1),
        make_txn(1),
        make_txn(2, 1, amount=-5, model_name=None),
        make_txn(3, 0.7, v10=-INF, v2=NAN),
        make_txn(4, None),
    ]
    quarantine_df = quarantine_rows(
        spark, write_warehouse(spark, tmp_path, card_txns=rows), str(tmp_path)
    )
    assert collect_sorted_values(quarantine_df, "id", "bad_columns") == [
        (3, ["v2", "v10", "class_label"]),
        (4, ["class_label"]),
    ]
    accepted_df = spark.read.parquet(f"{tmp_path}/transactions/verdict=accepted")
    assert collect_sorted_values(accepted_df, "id") == [(1,), (1,), (2,)]
    assert verdict(accepted_df).is_valid
