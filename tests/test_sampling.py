import math
from collections import Counter

import numpy as np
import pytest
from tests.builders import (
    INF,
    NAN,
    table,
    make_txn,
    collect_sorted_values,
    make_model_version,
)
from txscore.frames import create_local_df
from txscore.operators import scaling


def make_labelled_df(spark, *class_sizes, model_name="a"):
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    records = [
        {"id": txn_id, "class_label": label, "model_name": model_name}
        for txn_id, label in enumerate(labels)
    ]
    return create_local_df(
        spark, records, "id bigint, class_label int, model_name string"
    )


def class_counts(df):
    counts = Counter(collect_sorted_values(df, "side", "class_label"))
    return {split: [counts[split, 0], counts[split, 1]] for split, _ in counts}


def test_scalers_use_population_stddev_and_unit_scale_for_constants(spark):
    rows = [make_txn(1, 7, amount=value) for value in (1, 2, 3, 4, NAN, INF)] + [
        make_txn(2, amount=0.1, model_name=None)
    ] * 7
    assert collect_sorted_values(
        scaling.fit_scalers(table(spark, "card_txns", rows), ["model_name"])
    ) == [
        (None, 7, pytest.approx(0.1), 1.0),
        ("a", 4, 2.5, pytest.approx(math.sqrt(1.25))),
    ]


def test_amounts_stay_unscaled_when_scaler_is_missing_or_incomplete(spark):
    versions = [
        make_model_version("a", 1, amount_mean=4.0, amount_scale=2.0),
        make_model_version("b", 1, amount_mean=4.0),
    ]
    rows = [
        make_txn(1, amount=10),
        make_txn(2, amount=INF),
        make_txn(3, amount=10, model_name="b"),
        make_txn(4, amount=10, model_name="A"),
    ]
    scaled_df = scaling.apply_saved_scalers(
        table(spark, "card_txns", rows), table(spark, "model_versions", versions)
    )
    assert collect_sorted_values(
        scaled_df, "id", "version_no", "has_scaler", "amount_scaled"
    ) == [
        (1, 1, True, 3),
        (2, 1, True, None),
        (3, 1, False, 10),
        (4, None, False, 10),
    ]
