"""Tests for reading and validating CSV deliveries. All malformed cells and lines are synthetic."""

import gzip

import pytest
from pyspark.sql.functions import col, desc

from tests.builders import (
    make_archive,
    make_archived_delivery,
    collect_by_key,
    make_csv_text,
    make_random_txns,
    table,
    make_txn,
    collect_sorted_values,
)
from txscore.frames import create_local_df
from txscore.functions.csv_text import (
    cell_integer,
    cell_label,
    cell_number,
    split_cells,
)
from txscore.operators.validation import build_delivery_validation_report
from txscore.schema import (
    CANONICAL_COLUMNS,
    FEATURE_FIELDS,
    FEATURES,
    REQUIRED_COLUMNS,
    REQUIRED_FIELDS,
)
from txscore.sources.archive import restore_deliveries
from txscore.sources.deliveries import (
    CATALOG_SCHEMA,
    as_transactions,
    from_lines,
    landing_fingerprint,
    preview_deliveries,
    read_deliveries,
)


def apply_to_texts(spark, column_fn, texts):
    df = create_local_df(spark, [{"text": text} for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def make_archive_tables(spark, *deliveries):
    return [
        table(spark, name, records)
        for name, records in make_archive(*deliveries).items()
    ]


def test_split_cells_follows_csv_quoting_rules(spark):
    expected = {
        "a,b": ["a", "b"],
        ",a,": ["", "a", ""],
        ',"x, y","say ""hi""",""': ["", "x, y", 'say "hi"', ""],
        ' a ,"é"': [" a ", "é"],
        '5" disk,b': ['5" disk', "b"],
        '"' + 'long ""text"" ' * 5000 + '",1': ['long "text" ' * 5000, "1"],
    }
    assert apply_to_texts(spark, split_cells, expected) == expected


def test_cell_number_parses_only_finite_decimals(spark):
    valid = {"1.5": 1.5, "  -2 ": -2.0, "+.5": 0.5, "3.": 3.0, "1E-2": 0.01, "007": 7.0}
    invalid = [
        "",
        " ",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "n/a",
        "$4.10",
        "1.5f",
        "2d",
        "0x1p3",
        "1\t",
        "١",
        "1 2",
        ".",
    ]
    assert apply_to_texts(
        spark, cell_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_ids_parse_as_int64_and_labels_accept_booleans(spark):
    ids = {
        " +7 ": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "7.0": None,
        "1e3": None,
    }
    labels = {
        "True": 1.0,
        "False": 0.0,
        "1.0": 1.0,
        "0.7": 0.7,
        "true": None,
        "fraud": None,
    }
    assert apply_to_texts(spark, cell_integer, ids) == ids
    assert apply_to_texts(spark, cell_label, labels) == labels


def test_columns_resolve_by_name_regardless_of_file_layout(
    spark, tmp_path, tiny_splits
):
    rows = make_random_txns(40)
    (tmp_path / "a [1]+%20.csv").write_text(
        "\N{BYTE ORDER MARK}" + make_csv_text(rows), encoding="utf-8"
    )
    (tmp_path / "b.csv").write_text(
        "\n" + make_csv_text(rows, CANONICAL_COLUMNS[::-1]), newline="\r\n"
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(make_csv_text(rows, REQUIRED_COLUMNS).encode())
    )
    txns_df = as_transactions(read_deliveries(spark, [str(tmp_path)]).rows, "file_id")

    expected = sorted(tuple(row[name] for name in REQUIRED_COLUMNS) for row in rows)
    for file_id, ids in ((1, range(40)), (2, range(40)), (3, [None] * 40)):
        delivery_df = txns_df.filter(col("file_id") == file_id)
        assert collect_sorted_values(delivery_df, *REQUIRED_COLUMNS) == expected
        assert collect_sorted_values(delivery_df, "id") == [(txn_id,) for txn_id in ids]


def test_reads_first_existing_location(spark, tmp_path):
    for name, n_rows in (("second.csv", 2), ("third.csv", 3)):
        (tmp_path / name).write_text(make_csv_text(make_random_txns(n_rows)))
    locations = [
        str(tmp_path / name) for name in ("first.csv", "second.csv", "third.csv")
    ]
    assert read_deliveries(spark, locations).rows.count() == 2
    with pytest.raises(FileNotFoundError):
        read_deliveries(spark, locations[:1])


def test_catalog_entry_with_missing_file_raises(spark, tmp_path):
    catalog_df = create_local_df(
        spark, [{"file_id": 1, "entry": "lost.csv"}], CATALOG_SCHEMA
    )
    with pytest.raises(FileNotFoundError, match="lost.csv"):
        read_deliveries(spark, [str(tmp_path)], catalog_df)


def test_adding_catalog_entry_changes_landing_fingerprint(spark, tmp_path):
    (tmp_path / "late.csv").write_text(make_csv_text([make_txn(1)]))
    initial_fingerprint = landing_fingerprint(spark, [str(tmp_path)])
    create_local_df(
        spark, [{"file_id": 7, "entry": "late.csv"}], CATALOG_SCHEMA
    ).write.parquet(f"{tmp_path}/_catalog")
    assert landing_fingerprint(spark, [str(tmp_path)]) != initial_fingerprint
    assert collect_sorted_values(
        read_deliveries(spark, [str(tmp_path)]).rows, "file_id"
    ) == [(7,)]


def test_empty_directory_has_no_deliveries_and_empty_file_is_invalid(spark, tmp_path):
    assert (
        build_delivery_validation_report(
            read_deliveries(spark, [str(tmp_path)])
        ).count()
        == 0
    )
    (tmp_path / "empty.csv").touch()
    report_df = build_delivery_validation_report(
        read_deliveries(spark, [str(tmp_path)])
    )
    assert collect_sorted_values(report_df, "n_rows", "errors") == [
        (0, ["missing columns"])
    ]


def test_restored_files_match_archive_tables(spark, tmp_path):
    ragged_csv = 'id,memo,V1,V1,Class\n1,"a, b",2,9,True\n   \n\t\nid,memo,V1,V1,Class\n#2\r7\n3,,4,5,0,surplus\n3,,4,5,0'
    (headerless_file,), headerless_lines = make_archived_delivery(2, "unused\n1,2\n3,4")
    csv_files, csv_lines = make_archive_tables(
        spark,
        make_archived_delivery(1, ragged_csv),
        ([headerless_file | {"header_line": None}], headerless_lines),
        make_archived_delivery(3, "id,V1"),
        ([], make_archived_delivery(4, "id\n99")[1]),
    )
    landing_dir = restore_deliveries(csv_files, csv_lines, str(tmp_path / "landing"))
    expected = (
        [(1, None, None, None)] * 3
        + [(1, 1, 2.0, 1.0)]
        + [(1, 3, 4.0, 0.0)] * 2
        + [(2, None, None, None)] * 2
    )
    for deliveries in (
        from_lines(csv_files, csv_lines),
        read_deliveries(spark, [landing_dir]),
    ):
        assert (
            collect_sorted_values(
                as_transactions(deliveries.rows, "file_id"),
                "file_id",
                "id",
                "v1",
                "class_label",
            )
            == expected
        )
        assert collect_sorted_values(deliveries.files, "file_id") == [(1,), (2,), (3,)]


def test_validation_report_lists_all_error_types(spark):
    deliveries = from_lines(
        *make_archive_tables(
            spark,
            make_archived_delivery(
                1, make_csv_text([make_txn(1, 1.0), make_txn(2, True)])
            ),
            make_archived_delivery(2, make_csv_text([])),
            make_archived_delivery(
                3, make_csv_text([make_txn(1, 7)], REQUIRED_COLUMNS[1:])
            ),
            make_archived_delivery(
                4, make_csv_text([make_txn(1, amount="n/a", v2=""), make_txn(2, "")])
            ),
            make_archived_delivery(5, make_csv_text([make_txn(1)], FEATURES)),
            make_archived_delivery(6, make_csv_text([make_txn(1)]).lower()),
        )
    )
    columns = (
        "file_id",
        "n_rows",
        "missing_columns",
        "null_columns",
        "bad_label_rows",
        "errors",
    )
    assert collect_sorted_values(
        build_delivery_validation_report(deliveries), *columns
    ) == [
        (1, 2, [], [], 0, []),
        (2, 0, [], [], 0, []),
        (3, 1, ["V1"], [], 1, ["missing columns", "invalid target values"]),
        (
            4,
            2,
            [],
            ["V2", "Amount", "Class"],
            1,
            ["unexpected nulls", "invalid target values"],
        ),
        (5, 1, ["Class"], [], 0, ["missing columns"]),
        (6, 1, list(REQUIRED_FIELDS), [], 0, ["missing columns"]),
    ]
    relaxed_report = collect_by_key(
        build_delivery_validation_report(deliveries, FEATURE_FIELDS[1:]), "file_id"
    )
    assert relaxed_report[5]["is_valid"]
    assert relaxed_report[3]["errors"] == ["invalid target values"]


def test_preview_returns_first_non_blank_lines(spark):
    csv_files, csv_lines = make_archive_tables(
        spark,
        make_archived_delivery(1, "id\n \n5\n5\n6\n7"),
        make_archived_delivery(2, "id\n8"),
    )
    preview_df = preview_deliveries(csv_files, csv_lines.orderBy(desc("line_no")))
    assert collect_sorted_values(preview_df, "file_id", "line_no", "id") == [
        (1, 2, 5),
        (1, 3, 5),
        (1, 4, 6),
        (2, 1, 8),
    ]
