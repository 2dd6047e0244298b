"""Slow, simple reference implementations used to verify the library's results."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from txscore.schema import FEATURES


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    labels = np.array(labels)
    scores = np.array(scores)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return (
        float(np.mean((score_diffs > 0) + 0.5 * (score_diffs == 0)))
        if score_diffs.size
        else None
    )


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels, scores = np.array(labels), np.array(scores)
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    return float(np.mean(precisions)) if precisions else 0.0


def log_loss(labels: Sequence[int], probabilities: Sequence[float] | float) -> float:
    return float(
        -np.log(
            np.where(np.array(labels) == 1, probabilities, 1 - np.array(probabilities))
        ).mean()
    )


def kernel_density(values: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    values = np.array(values)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    kernels = np.exp(-0.5 * (np.subtract.outer(grid, values) / bandwidth) ** 2)
    return grid, kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))


def allocate_class_quotas(class_sizes: Sequence[int], total: int) -> list[int]:
    """Allocate ``total`` across classes by the largest remainder method, breaking ties by lowest class label."""
    shares = [divmod(size * total, sum(class_sizes)) for size in class_sizes]
    quotas = [quotient for quotient, _ in shares]
    for label in sorted(range(len(shares)), key=lambda label: -shares[label][1])[
        : total - sum(quotas)
    ]:
        quotas[label] += 1
    return quotas


def find_leaf_index(tree: Sequence[dict], inputs: Sequence[float]) -> int:
    node_index = 0
    while (node := tree[node_index]).get("feature") is not None:
        node_index = (
            node["low_child"]
            if inputs[node["feature"]] <= node["threshold"]
            else node["high_child"]
        )
    return node_index


def build_model_inputs(model: dict, transaction: dict) -> list[float]:
    inputs = [transaction[name] for name in FEATURES]
    if model.get("amount_mean") is not None and model.get("amount_scale") is not None:
        inputs[-1] = (inputs[-1] - model["amount_mean"]) / model["amount_scale"]
    return inputs


def fraud_probability(model: dict, transaction: dict) -> float:
    inputs = build_model_inputs(model, transaction)
    margin = model["intercept"] + sum(
        weight * value for weight, value in zip(model.get("weights") or (), inputs)
    )
    margin += sum(
        tree[find_leaf_index(tree, inputs)]["leaf_value"]
        for tree in model.get("trees") or ()
    )
    return 1 / (1 + math.exp(-margin))


def logistic_gradient(
    transactions: Sequence[dict], coefs: Sequence[float], inverse_penalty: float
) -> np.ndarray:
    """Return the gradient of the regularized logistic loss, which is zero only at the optimum."""
    inputs = np.array(
        [[1.0, *(row[name] for name in FEATURES)] for row in transactions]
    )
    amounts = inputs[:, -1]
    inputs[:, -1] = (amounts - amounts.mean()) / (
        amounts.std() if np.ptp(amounts) else 1
    )
    labels = np.array([row["class_label"] for row in transactions])
    probabilities = np.exp(-np.logaddexp(0, -inputs @ np.array(coefs)))
    return inverse_penalty * (probabilities - labels) @ inputs + np.array(
        [0, *coefs[1:]]
    )
