"""Tests for training one model per delivery on its own feature columns. All deliveries are synthetic."""

import numpy as np
import pytest

from tests.builders import (
    make_archive,
    make_archived_delivery,
    collect_by_key,
    table,
    collect_sorted_values,
)
from txscore.jobs import own_features
from txscore.jobs.own_features import ColumnRoles, terms, train_per_delivery


def fit_reference_logistic(features, labels):
    """Fit an L2-regularised logistic regression using Newton's method on centred features."""
    design_matrix = np.column_stack(
        [np.ones(len(labels)), features - features.mean(axis=0)]
    )
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design_matrix @ weights))
        weights -= np.linalg.solve(
            (design_matrix.T * p * (1 - p)) @ design_matrix + penalty,
            design_matrix.T @ (p - labels) + penalty @ weights,
        )
    return [weights[0] - weights[1:] @ features.mean(axis=0), *weights[1:]]


def test_per_delivery_models_match_reference_fit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(own_features, "NUMBERS_PER_WAVE", 1)
    rng = np.random.default_rng(0)
    labels = rng.random(200) < 0.4
    x = rng.normal(labels)
    price = rng.lognormal(3 + labels)
    time = 1.7e9 + rng.integers(0, 10**6, 200)
    lines = [
        f'{n},{price[n]},"a, b",{labels[n]},{x[n]},9,{time[n]},1e9' for n in range(200)
    ]
    lines += ["1,2,,1,n/a,0,0,0", "1,2,,7,0,0,0,0", " "]
    archive = make_archive(
        make_archived_delivery(
            1, "\n".join(["key,Price,memo,Fraud,x,x,time,fixed", *lines])
        ),
        make_archived_delivery(2, "Fraud,intercept\n0,1\n0,1\n1,2\n0,3"),
        make_archived_delivery(3, "x,Fraud\n1,1\n2,1"),
        make_archived_delivery(4, "key,memo,Fraud\n1,a,0\n2,b,1"),
        make_archived_delivery(5, "x\n1\n2"),
    )
    tables = (table(spark, name, rows) for name, rows in archive.items())
    models_df = train_per_delivery(
        *tables, str(tmp_path), ColumnRoles("key", "Fraud", ["Price"])
    )

    expected_wide = fit_reference_logistic(
        np.column_stack(
            [(price - price.mean()) / price.std(), x, time, np.full(200, 1e9)]
        ),
        labels,
    )
    expected_narrow = fit_reference_logistic(
        np.array([[1.0], [1], [2], [3]]), np.array([0, 0, 1, 0])
    )
    actual = collect_sorted_values(
        terms(models_df), "file_id", "term_no", "term", "n_rows", "coefficient"
    )
    assert [row[2] for row in actual] == [
        "intercept",
        "Price",
        "x",
        "time",
        "fixed",
        "intercept",
        "intercept",
    ]
    assert [row[3] for row in actual] == [200] * 5 + [4] * 2
    assert [row[4] for row in actual] == pytest.approx(
        [*expected_wide, *expected_narrow], abs=1e-6
    )
    assert collect_by_key(models_df, "file_id")[1]["scales"] == pytest.approx(
        [price.std(), 1, 1, 1]
    )
    report_df = spark.read.json(f"{tmp_path}/left_out")
    assert collect_sorted_values(
        report_df.selectExpr(
            "file_id", "isnull(left_out) AS fitted", "columns_left_out"
        )
    ) == [
        (1, True, ["memo"]),
        (3, False, []),
        (4, False, ["memo"]),
        (5, False, []),
    ]
