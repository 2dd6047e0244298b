"""Tests for request parsing, validation and scoring. The malformed payloads are synthetic."""

import json

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler

from tests import brute_force
from tests.builders import (
    NAN,
    collect_by_key,
    make_csv_text,
    make_random_txns,
    make_request,
    table,
    make_txn,
    collect_sorted_values,
    make_model_version,
)
from txscore.jobs.predict import predict_deliveries, predict_requests
from txscore.operators import backtesting, requests, scoring
from txscore.operators.scoring import Scorer
from txscore.operators.validation import filter_usable_rows
from txscore.schema import FEATURES

TREES = [
    [
        {"feature": 28, "threshold": 0.0, "low_child": 4, "high_child": 1},
        {"feature": 1, "threshold": 0.5, "low_child": 3, "high_child": 2},
        {"leaf_value": -1.0},
        {"leaf_value": 2.0},
        {"leaf_value": 0.25},
    ],
    [{"leaf_value": -0.5}],
]


def parse_calls(spark, request_rows):
    return requests.parse_requests(
        requests.deduplicate_requests(table(spark, "score_requests", request_rows))
    )


def get_rejection_reasons(spark, payloads):
    request_rows = [
        make_request(request_id, payload=payload)
        for request_id, payload in enumerate(payloads)
    ]
    return dict(
        requests.validate_requests(parse_calls(spark, request_rows))
        .select("payload", "reasons")
        .collect()
    )


@pytest.fixture(params=["broadcast", "shuffle"])
def model_transport(request, monkeypatch):
    if request.param == "shuffle":
        monkeypatch.setattr(scoring, "MAX_BROADCAST_NODES", 0)


def test_rejects_malformed_payloads_as_unreadable(spark):
    valid_payload = '{"transactions": [{"Amount": 1}]}'
    payloads = [
        None,
        "",
        valid_payload[:-1],
        valid_payload + " x",
        valid_payload + "]",
        valid_payload + "," + valid_payload,
        f"[{valid_payload}]",
        json.dumps(valid_payload),
        valid_payload.replace('"', "'"),
        valid_payload.replace("1", "NaN"),
        valid_payload.replace("1", "01"),
        valid_payload.replace("}]", "},]"),
        valid_payload.replace("trans", "Trans"),
        '{"transactions": {"Amount": 1}}',
        '{"transactions": "[]"}',
    ]
    assert get_rejection_reasons(spark, payloads) == {
        payload: ["unreadable"] for payload in payloads
    }


def test_duplicate_json_keys_use_last_value(spark):
    expected = {
        ' {"transactions": 5, "note": 1, "transactions": [{"Amount": -1, "\\u0041mount": 2}]}\n': [],
        '{"transactions": [{"Amount": 2, "Amount": -1}]}': ["negative_amount"],
    }
    assert get_rejection_reasons(spark, expected) == expected


def test_accepts_only_finite_numbers_and_numeric_strings(spark):
    numeric = [
        "0",
        "-0.0",
        "1e3",
        "123456789012345678901234567890123456789012",
        '"12.5"',
        '"1E-2"',
    ]
    invalid = [
        "null",
        "true",
        "[1]",
        "{}",
        "1e999",
        '""',
        '" 1"',
        '"+1"',
        '".5"',
        '"1\\n"',
        '"NaN"',
        '"1,5"',
        '"1f"',
    ]
    payloads = {
        f'{{"transactions": [{{"Amount": {value}}}]}}': value
        for value in numeric + invalid
    }
    actual = {
        payloads[payload]: reasons
        for payload, reasons in get_rejection_reasons(spark, payloads).items()
    }
    assert actual == {
        value: [] if value in numeric else ["not_number"] for value in payloads.values()
    }


def test_requests_must_contain_1_to_1000_records(spark):
    request_rows = [
        make_request(size, *[{"Amount": 1}] * size) for size in (0, 1, 1, 1000, 1001)
    ]
    validated_df = requests.validate_requests(parse_calls(spark, request_rows))
    assert collect_sorted_values(validated_df, "n_records", "reasons") == [
        (0, ["bad_size"]),
        (1, []),
        (1000, []),
        (1001, ["bad_size"]),
    ]
    assert requests.explode_requests(validated_df).count() == 1001


def test_errors_report_record_number_and_field(spark):
    records = [
        {"Amount": 1},
        '{"Amount": 1}',
        None,
        {"amount": None},
        {"Amount": "-2", "V1": None, "V29": 1},
    ]
    parsed_df = parse_calls(spark, [make_request(1, *records)])
    assert collect_sorted_values(
        requests.field_errors(parsed_df).drop("request_id")
    ) == [
        (1, "", "not_object"),
        (2, "", "not_object"),
        (3, "Amount", "missing_amount"),
        (3, "amount", "unknown_field"),
        (4, "Amount", "negative_amount"),
        (4, "V1", "not_number"),
        (4, "V29", "unknown_field"),
    ]
    reasons = [
        "missing_amount",
        "negative_amount",
        "not_number",
        "not_object",
        "unknown_field",
    ]
    assert requests.validate_requests(parsed_df).first().reasons == reasons
    rows = collect_sorted_values(
        requests.explode_requests(parsed_df), "record_no", "field_names", "amount"
    )
    assert (rows[2], rows[4]) == ((2, None, None), (4, ["Amount", "V1", "V29"], -2))


def test_missing_features_default_to_zero_and_invalid_record_rejects_request(spark):
    request_rows = [
        make_request(1, {"Amount": 0}, {"V10": "2", "Amount": 3, "V2": 1}),
        make_request(2, {"Amount": 1}, {"V1": 1}),
    ]
    features_df = requests.build_feature_rows(
        requests.validate_requests(parse_calls(spark, request_rows))
    )
    assert collect_sorted_values(
        features_df,
        "request_id",
        "record_no",
        "v1",
        "v2",
        "v10",
        "amount",
        "n_defaulted",
    ) == [
        (1, 0, 0, 0, 0, 0, 28),
        (1, 1, 0, 1, 2, 3, 26),
    ]


def test_scores_each_row_with_matching_saved_model(spark, model_transport):
    models = {
        "linear": make_model_version(
            "linear",
            2,
            weights=[0.1 * n - 1 for n in range(29)],
            amount_mean=40.0,
            amount_scale=50.0,
        ),
        "boosted": make_model_version(
            "boosted", 1, weights=None, trees=TREES, amount_mean=30.0, amount_scale=2.0
        ),
        "both": make_model_version(
            "both", 1, trees=TREES, intercept=-1.0, amount_scale=9.0
        ),
    }
    registry = [
        *models.values(),
        make_model_version("linear", 1, intercept=9.0),
        make_model_version("staged", 1, "Staging"),
        make_model_version("a", 1),
    ]
    rows = [
        row | {"model_name": list(models)[row["id"] % 3]}
        for row in make_random_txns(90)
    ]
    rows.append(make_txn(90, model_name="boosted", amount=30.0))
    edge_cases = [
        make_txn(91, v1=0.0),
        make_txn(92, v9=NAN),
        make_txn(93, model_name="staged"),
        make_txn(94, model_name=None, v1=None),
    ]
    scorer = Scorer.for_stage(table(spark, "model_versions", registry))
    scored = collect_by_key(
        scoring.score_transactions(
            table(spark, "card_txns", rows + edge_cases), scorer
        ),
        "id",
    )

    for row in rows:
        expected = brute_force.fraud_probability(models[row["model_name"]], row)
        assert scored[row["id"]]["probability"] == pytest.approx(expected, rel=1e-12)
    assert [
        tuple(
            map(scored[row["id"]].get, ("status", "version_no", "probability", "label"))
        )
        for row in edge_cases
    ] == [
        ("ok", 1, 0.5, 1),
        ("rejected", 1, None, None),
        ("unavailable", None, None, None),
        ("rejected", None, None, None),
    ]


def test_version_without_saved_model_is_unavailable(spark):
    scorer = Scorer.for_stage(
        table(
            spark,
            "model_versions",
            [make_model_version("a", 1), make_model_version("a", 2, intercept=None)],
        )
    )
    assert (
        scoring.score_transactions(table(spark, "card_txns", [make_txn(1)]), scorer)
        .first()
        .status
        == "unavailable"
    )


def test_mllib_models_score_with_or_without_probabilities(spark):
    txns_df = table(
        spark,
        "card_txns",
        [make_txn(1, 0, v1=0), make_txn(2, 0, v1=1), make_txn(3, 1, v1=1)],
    )
    stages = [
        VectorAssembler(inputCols=["v1"], outputCol="features"),
        DecisionTreeClassifier(labelCol="class_label"),
    ]
    tree_model = Pipeline(stages=stages).fit(txns_df.filter("v1 = 1"))
    rule_model = SQLTransformer(statement="SELECT *, v1 AS prediction FROM __THIS__")
    assert (
        collect_sorted_values(
            scoring.score_with_transformer(txns_df, tree_model), "probability", "label"
        )
        == [(0.5, 1)] * 3
    )
    assert collect_sorted_values(
        scoring.score_with_transformer(txns_df, rule_model), "probability", "label"
    ) == [(0, 0), (1, 1), (1, 1)]


def test_responses_preserve_record_order_and_failed_requests_are_quarantined(
    spark, tmp_path, model_transport
):
    valid_request = make_request(
        1, {"Amount": 1, "V1": 3}, {"Amount": 1, "V1": -3}, {"Amount": 1}
    )
    request_rows = [
        valid_request,
        valid_request,
        make_request(2, {"Amount": -1}),
        make_request(3, {"Amount": 1}, model_name="unknown"),
    ]
    registry_df = table(spark, "model_versions", [make_model_version("a", 42)])
    responses_df = predict_requests(
        table(spark, "score_requests", request_rows), registry_df, str(tmp_path)
    )

    assert collect_sorted_values(
        responses_df, "request_id", "status", "version_no", "labels"
    ) == [
        (1, "ok", 42, [1, 0, 1]),
        (2, "rejected", None, None),
        (3, "unavailable", None, None),
    ]
    (response,) = (
        json.loads(row.value)
        for row in spark.read.text(f"{tmp_path}/responses").collect()
    )
    assert (response["model_name"], response["model_version"]) == ("a", 42)
    assert response["predictions"][2] == {"label": 1, "probability": 0.5}
    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/quarantine"), "request_id", "reasons", "payload"
    ) == [
        (2, ["negative_amount"], request_rows[2]["payload"]),
        (3, ["no_live_model"], request_rows[3]["payload"]),
    ]


def test_scores_unlabelled_deliveries_and_reports_invalid_ones(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "bad_label.csv").write_text(make_csv_text([make_txn(1, 7)]))
    (landing_dir / "unlabelled.csv").write_text(
        make_csv_text([make_txn(2, v1=0, amount=-4)], FEATURES)
    )
    registry_df = table(spark, "model_versions", [make_model_version("a", 3)])
    scores_df = predict_deliveries(
        spark, [str(landing_dir)], registry_df, str(tmp_path), default_model="a"
    )
    assert collect_sorted_values(scores_df) == [(2, None, "a", 3, 0.5, 1)]
    skipped_df = spark.read.json(f"{tmp_path}/skipped")
    assert collect_sorted_values(skipped_df, "file_name", "reasons") == [
        ("bad_label.csv", ["invalid target values"])
    ]


def test_challenger_must_match_or_beat_incumbent_on_same_rows(spark, model_transport):
    registry = [
        make_model_version("a", 1),
        make_model_version("a", 2, "Staging", intercept=5.0),
        make_model_version("b", 1, "Staging"),
        make_model_version("c", 1),
    ]
    rows = [
        make_txn(1, label, v1=2 * label - 1, model_name=name)
        for name in "abc"
        for label in (0, 1)
    ]
    usable_df = filter_usable_rows(table(spark, "card_txns", rows))
    assert collect_sorted_values(
        backtesting.evaluate_challengers(
            usable_df, table(spark, "model_versions", registry)
        )
    ) == [
        ("a", 2, 2, 1, 2 / 3, 1.0, 1, False),
        ("b", 2, 1, None, 1.0, None, None, True),
    ]
