"""Tests for run tracking, tuning reports and manifests. The malformed JSON bodies are synthetic."""

import json
import math

import pytest

from tests.builders import (
    NAN,
    at,
    collect_by_key,
    make_candidate,
    make_run_metric,
    make_manifest,
    table,
    collect_sorted_values,
    write_warehouse,
)
from txscore.plans import tracking


def run(run_id, kind="trial", parent="s", trial_no=None, status="FINISHED"):
    return {
        "run_id": run_id,
        "kind": kind,
        "parent_run_id": parent,
        "trial_no": trial_no,
        "status": status,
    }


def make_report(report_id, body, requested=None, hours=0):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "report_id": report_id,
        "model_name": "a",
        "written_at": at(hours),
        "requested": requested,
        "body": text,
    }


@pytest.fixture
def tracked(spark, tmp_path):
    runs = [
        run("s", "study", None),
        run("empty", "study", None),
        run("unnumbered"),
        run("winner", trial_no=4),
        run("failed", trial_no=0, status="FAILED"),
        run("diverged", trial_no=1),
        run("orphan", parent="purged"),
    ]
    scores = {
        "unnumbered": 0.8,
        "winner": 0.8,
        "failed": 0.99,
        "diverged": 0.95,
        "orphan": 1.0,
        "unknown": 1.0,
    }
    metrics = [
        make_run_metric(run_id, value, "val_f1") for run_id, value in scores.items()
    ] + [make_run_metric("diverged", NAN, "val_f1", 1)]
    params = [
        {"run_id": "winner", "param": name, "param_value": "1"}
        for name in ("solver", "C")
    ]
    return write_warehouse(
        spark, tmp_path, tracking_runs=runs, run_params=params, run_metrics=metrics
    )


def test_best_trial_considers_only_finished_trials_with_finite_scores(spark, tracked):
    params = [
        {"param": "C", "param_value": "1"},
        {"param": "solver", "param_value": "1"},
    ]
    best_trial_df = tracking.best_trial(spark, tracked)
    assert collect_sorted_values(
        best_trial_df, "study_run_id", "trial_run_id", "val_f1", "params"
    ) == [("s", "winner", 0.8, params)]


def test_run_history_append_is_idempotent(spark, tracked, tmp_path):
    tracking.run_history(spark, tracked, str(tmp_path))
    runs = collect_by_key(tracking.run_history(spark, tracked, str(tmp_path)), "run_id")
    assert len(runs) == 7
    trial_stats = {
        run_id: (runs[run_id]["n_trials"], runs[run_id]["best_val_f1"])
        for run_id in ("s", "empty", "winner")
    }
    assert trial_stats == {"s": (4, 0.8), "empty": (0, None), "winner": (None, None)}
    assert runs["s"]["params"] == runs["s"]["metrics"] == []


def test_invalid_documents_are_quarantined_with_their_ids(spark, tmp_path):
    tables = write_warehouse(
        spark,
        tmp_path,
        train_manifests=[
            make_manifest(1, make_candidate(f1=0.5)),
            make_manifest(2),
            make_manifest(3, body="[]"),
        ],
        tuning_reports=[make_report(4, {}), make_report(5, None)],
    )
    tracking.manifest_scan(spark, tables, f"{tmp_path}/manifests")
    tracking.best_candidate(spark, tables, f"{tmp_path}/manifests")
    tracking.tuning_report_scan(spark, tables, f"{tmp_path}/reports")
    assert collect_sorted_values(
        spark.read.json(f"{tmp_path}/manifests/unreadable"), "manifest_id"
    ) == [(3,)]
    assert collect_sorted_values(
        spark.read.json(f"{tmp_path}/manifests/errors"), "manifest_id"
    ) == [(2,), (3,)]
    assert collect_sorted_values(
        spark.read.json(f"{tmp_path}/reports/unreadable"), "report_id"
    ) == [(5,)]
