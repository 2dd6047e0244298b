import numpy as np
import pytest

from tests import brute_force
from tests.builders import NAN, collect_by_key, table, collect_sorted_values
from txscore.operators import metrics
from txscore.schema import METRICS

FAMILY_KEYS = ["model_family"]


def predictions(labels, scores, predicted_labels=None, family="logistic"):
    predicted_labels = (
        [int(score >= 0.5) for score in scores]
        if predicted_labels is None
        else predicted_labels
    )
    return [
        {
            "model_name": "a",
            "model_family": family,
            "class_label": label,
            "prediction": prediction,
            "score": score,
        }
        for label, prediction, score in zip(labels, predicted_labels, scores)
    ]


def make_score_distributions(n_rows):
    """Return labels and scores per family: continuous, heavily tied, clustered near 0 and 1, inverted, and single-class."""
    rng = np.random.default_rng(3)
    labels = (rng.random(n_rows) < 0.3).astype(int)
    margins = rng.normal(size=n_rows) + 1.5 * labels
    return {
        "smooth": (labels, margins),
        "tied": (labels, np.where(rng.random(n_rows) < 0.4, 0.5, margins.round(1))),
        "bunched": (labels, (margins > 1) + margins * 1e-13),
        "inverted": (labels, -margins),
        "no_fraud": (0 * labels[:50], margins[:50]),
        "only_fraud": (0 * labels[:50] + 1, margins[:50]),
    }


def make_holdout_scores_df(spark, distributions):
    rows = []
    for family, (labels, scores) in distributions.items():
        rows += predictions(labels.tolist(), scores.tolist(), family=family)
    return table(spark, "holdout_scores", rows)


def test_metrics_match_known_values(spark):
    rows = [
        *predictions([0, 1, 1, 0], [0.2, 0.7, 0.9, 0.3], family="perfect"),
        *predictions([0, 0, 1], [None, NAN, None], [0, 0, 0], family="silent"),
        *predictions([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], family="mixed"),
        *predictions([-1, None, 1], [0.9, 0.9, 0.9], [1, 1, None], family="mixed"),
    ]
    metrics_df = metrics.compute_all_metrics(
        table(spark, "holdout_scores", rows), FAMILY_KEYS
    )
    assert collect_sorted_values(metrics_df, "model_family", "n_rows", *METRICS) == [
        pytest.approx(("mixed", 4, 3 / 4, 1, 1 / 2, 2 / 3, 3 / 4, 5 / 6)),
        pytest.approx(("perfect", 4, 1, 1, 1, 1, 1, 1)),
        pytest.approx(("silent", 3, 2 / 3, 0, 0, 0, 1 / 2, 1 / 3)),
    ]


@pytest.mark.parametrize(
    ("operator", "n_rows", "tolerance"),
    [
        (metrics.ranking_metrics, 1000, 1e-12),
        (metrics.approximate_ranking_metrics, 10_000, 0.005),
    ],
)
def test_ranking_metrics_match_brute_force(
    spark, many_partitions, operator, n_rows, tolerance
):
    distributions = make_score_distributions(n_rows)
    actual = collect_by_key(
        operator(make_holdout_scores_df(spark, distributions), FAMILY_KEYS),
        "model_family",
    )
    for family, (labels, scores) in distributions.items():
        expected = {
            "model_family": family,
            "n_fraud": labels.sum(),
            "n_legit": len(labels) - labels.sum(),
            "roc_auc": brute_force.roc_auc(labels, scores),
            "avg_precision": brute_force.average_precision(labels, scores),
        }
        assert actual[family] == pytest.approx(expected, abs=tolerance)


def test_curves_have_one_point_per_distinct_score(spark, many_partitions):
    distributions = make_score_distributions(300)
    points = collect_by_key(
        metrics.compute_ranking_curves(
            make_holdout_scores_df(spark, distributions), FAMILY_KEYS
        ),
        "model_family",
        "threshold",
    )
    assert len(points) == sum(len(set(scores)) for _, scores in distributions.values())
    for (family, threshold), point in points.items():
        labels, scores = distributions[family]
        flagged_labels = labels[scores >= threshold]
        assert (point["tp"], point["fp"]) == (
            flagged_labels.sum(),
            len(flagged_labels) - flagged_labels.sum(),
        )
        assert point["recall"] == pytest.approx(
            flagged_labels.sum() / max(labels.sum(), 1)
        )


def test_comparison_lists_tied_leaders_and_none_for_undefined_metrics(spark):
    rows = predictions([1, 1], [0.9, 0.1], family="boosted_leaves") + predictions(
        [1, 1], [0.9, 0.9]
    )
    metrics_df = metrics.compute_all_metrics(
        table(spark, "holdout_scores", rows), ["model_name", *FAMILY_KEYS]
    )
    comparison = collect_by_key(
        metrics.compare_families(metrics_df, ["model_name"]), "metric"
    )
    assert comparison["precision"]["leaders"] == ["logistic", "boosted_leaves"]
    assert comparison["recall"]["leaders"] == ["logistic"]
    assert comparison["roc_auc"]["leaders"] == []
    assert comparison["f1"]["boosted_depth"] is None
