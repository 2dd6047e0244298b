"""Tests for physical plan properties that matter at scale but have no visible effect on small tables."""

import re

import pytest
from txscore.operators.scoring import score_transactions
from txscore.plans import (
    evaluation,
    exploration,
    ingestion,
    registry,
    serving,
    tracking,
)
from txscore.sources.tables import read_table


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (ingestion.check_labels, {"id", "class_label"}),
        (exploration.class_distribution, {"class_label"}),
        (exploration.amount_outliers, {"id", "amount", "class_label", "model_name"}),
        (
            evaluation.threshold_metrics,
            {"model_name", "model_family", "class_label", "prediction"},
        ),
        (
            registry.production_intervals,
            {"request_id", "model_name", "received_at", "version_no", "promoted_at"},
        ),
    ],
)
def test_scans_prune_unused_columns(spark, tables, plan_of, query, columns):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (.*)", plan_of(query(spark, tables)))
    )
    assert set(re.findall(r"(\w+):", read_schemas)) == columns


def test_metric_filter_is_pushed_down(spark, tables, plan_of):
    assert "EqualTo(metric,val_f1)" in plan_of(tracking.best_trial(spark, tables))


@pytest.mark.parametrize(
    "query",
    [serving.request_defaults, serving.request_field_errors, tracking.untuned_models],
)
def test_json_is_parsed_once_per_row(spark, tables, plan_of, query):
    assert plan_of(query(spark, tables)).count("parseJson") == 1


def test_preview_applies_partial_limit_before_shuffle(spark, tables, plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial", plan_of(ingestion.preview_rows(spark, tables))
    )
