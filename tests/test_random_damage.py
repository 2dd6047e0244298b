"""Fuzz tests comparing the parsers with Python's standard library on synthetic, randomly corrupted inputs."""

import csv
import json
import math
import random
import re

from tests.builders import (
    make_archive,
    make_archived_delivery,
    collect_by_key,
    make_csv_text,
    make_request,
    table,
    make_txn,
    collect_sorted_values,
)
from txscore.operators.requests import validate_requests, parse_requests
from txscore.operators.validation import build_delivery_validation_report
from txscore.schema import FEATURE_FIELDS, REQUIRED_COLUMNS
from txscore.sources.archive import restore_deliveries
from txscore.sources.deliveries import as_transactions, from_lines, read_deliveries

JSON_FUZZ_TOKENS = [
    *'{}[]",:\\ \t\n-+.eE019é🧾/\x00\x7f',
    "null",
    "true",
    "NaN",
    '"V1":',
    '"Amount":',
    "\\u00e9",
    "e400",
]
CELL_FUZZ_TOKENS = [*"0123456789" * 3, *' +-.eE,"\\#xfd\té', "True", "NaN", "Infinity"]


def refuse(constant):
    raise ValueError(constant)


def finite_number_or_none(value):
    if isinstance(value, str) and re.fullmatch(
        r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value
    ):
        value = float(value)
    return value if type(value) in (int, float) and math.isfinite(value) else None


def expected_record_errors(record):
    if not isinstance(record, dict):
        yield "not_object"
        return
    if "Amount" not in record:
        yield "missing_amount"
    for key, value in record.items():
        if key not in FEATURE_FIELDS:
            yield "unknown_field"
        elif finite_number_or_none(value) is None:
            yield "not_number"
        elif key == "Amount" and finite_number_or_none(value) < 0:
            yield "negative_amount"


def expected_rejection_reasons(payload):
    try:
        parsed = json.loads(payload, parse_constant=refuse)
    except ValueError:
        return ["unreadable"]
    records = parsed.get("transactions") if isinstance(parsed, dict) else None
    if not isinstance(records, list):
        return ["unreadable"]
    return (
        sorted(
            {error for record in records for error in expected_record_errors(record)}
        )
        if records
        else ["bad_size"]
    )


def test_fuzzed_payload_validation_matches_stdlib_json(spark):
    rng, payloads = random.Random(0), []
    for _ in range(20_000):
        text = '{"a": [], "transactions": [{"Amount": 10.5, "V1": "-2e1"}, {"V2": 0, "Amount": "3"}]}'
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(["", *JSON_FUZZ_TOKENS])
                + text[offset + rng.randint(0, 2) :]
            )
        payloads.append(text)
    requests_df = table(
        spark,
        "score_requests",
        [
            make_request(request_id, payload=text)
            for request_id, text in enumerate(payloads)
        ],
    )
    validated = collect_by_key(
        validate_requests(parse_requests(requests_df)).select("request_id", "reasons"),
        "request_id",
    )
    actual = {
        text: validated[request_id]["reasons"]
        for request_id, text in enumerate(payloads)
    }
    assert {
        text: reasons
        for text, reasons in actual.items()
        if reasons != expected_rejection_reasons(text)
    } == {}


def expected_cell_value(cell):
    is_decimal = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell
    )
    return float(cell) if is_decimal and math.isfinite(float(cell)) else None


def test_fuzzed_cell_parsing_matches_stdlib_csv(spark, tmp_path):
    rng = random.Random(0)

    def make_random_cell():
        text = "".join(rng.choices(CELL_FUZZ_TOKENS, k=rng.randint(0, 4)))
        needs_quotes = rng.random() < 0.2 or '"' in text or "," in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [
        ",".join([str(txn_id), *(make_random_cell() for _ in range(rng.randint(0, 5)))])
        for txn_id in range(10_000)
    ]
    padded_rows = [[*row, "", "", ""] for row in csv.reader(lines)]
    expected = [
        (int(row[0]), expected_cell_value(row[3]), expected_cell_value(row[1]))
        for row in padded_rows
    ]

    archive = make_archive(
        make_archived_delivery(1, "\n".join(["id,V2,memo,V1", *lines]))
    )
    csv_files, csv_lines = (table(spark, name, rows) for name, rows in archive.items())
    landing_dir = restore_deliveries(csv_files, csv_lines, str(tmp_path / "landing"))
    for deliveries in (
        from_lines(csv_files, csv_lines),
        read_deliveries(spark, [landing_dir]),
    ):
        assert (
            collect_sorted_values(as_transactions(deliveries.rows), "id", "v1", "v2")
            == expected
        )


def test_fuzzed_deliveries_yield_same_report_and_rows_from_files_and_tables(
    spark, tmp_path
):
    rng, fuzz_tokens = random.Random(0), [
        *'"" ,,\t\r\0\\#é',
        "\N{BYTE ORDER MARK}",
        '"0.5" ',
        '","',
    ]
    header, line = make_csv_text([make_txn(1)], REQUIRED_COLUMNS).splitlines()

    def corrupt(text, probability):
        while rng.random() < probability:
            offset = rng.choice(
                [0, len(text), rng.randint(0, len(text)), max(len(text) - 3, 0)]
            )
            text = text[:offset] + rng.choice(fuzz_tokens) + text[offset:]
        return text

    texts = [
        "\n".join(
            [
                corrupt(f"{header},memo", 0.25),
                corrupt(f"{line},note", 0.5),
                corrupt("", 0.1),
                f"{line},x",
            ]
        )
        for _ in range(150)
    ]
    archive = make_archive(
        *(make_archived_delivery(file_id, text) for file_id, text in enumerate(texts))
    )
    csv_files, csv_lines = (table(spark, name, rows) for name, rows in archive.items())
    landing_dir = restore_deliveries(csv_files, csv_lines, str(tmp_path / "landing"))
    table_deliveries = from_lines(csv_files, csv_lines)
    file_deliveries = read_deliveries(spark, [landing_dir])
    report = collect_by_key(
        build_delivery_validation_report(table_deliveries), "file_id"
    )
    assert (
        collect_by_key(build_delivery_validation_report(file_deliveries), "file_id")
        == report
    )
    assert 30 < sum(result["is_valid"] for result in report.values()) < 120
    columns = file_deliveries.rows.columns
    assert sorted(map(repr, file_deliveries.rows.collect())) == sorted(
        map(repr, table_deliveries.rows.select(columns).collect())
    )
