import logging
import math

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.builders import (
    INF,
    NAN,
    at,
    collect_by_key,
    make_random_txns,
    collect_records,
    table,
    make_txn,
    collect_sorted_values,
)
from txscore.jobs.explore import explore
from txscore.operators import correlation, density, profiling, quartiles
from txscore.operators.features import class_moments
from txscore.schema import CANONICAL_COLUMNS, FEATURES


def finite_values(rows, feature, label):
    values = (row[feature] for row in rows if row["class_label"] == label)
    return [value for value in values if value is not None and math.isfinite(value)]


@pytest.fixture(scope="module")
def awkward_rows():
    """Return rows with large IDs, nulls, a constant column, an extreme outlier, and v7 constant where v6 is non-null."""
    rows = make_random_txns(600, first_id=10**12, v5=0.1, v7=2.5, v8=None)
    rows[0] |= {"v6": None, "v7": 1e9, "v1": NAN}
    rows[1] |= {"class_label": 7.0, "v2": INF}
    rows[2] |= {"v9": 5e4, "v8": 1.0}
    return rows + rows[3:4] * 300


def test_null_count_includes_nan_but_not_infinity(spark):
    rows = [
        make_txn(1, None, v1=NAN),
        make_txn(2, v1=INF),
        make_txn(3, model_name=None, booked_at=None),
    ]
    profile_df = profiling.count_rows_and_nulls(
        table(spark, "card_txns", rows), CANONICAL_COLUMNS, ["model_name"]
    )
    assert collect_sorted_values(profile_df) == [
        (None, 1, 0, 0, True),
        ("a", 2, 2, 1, True),
    ]


def test_duplicate_count_treats_null_as_nan_and_ignores_sign_of_zero(spark):
    rows = [
        make_txn(1, v1=None, v2=0.0),
        make_txn(1, v1=NAN, v2=-0.0),
        make_txn(1, v1=None, v2=0.0, booked_at=at(1)),
        make_txn(1, v1=0.0, v2=None),
        make_txn(2),
        make_txn(3),
    ]
    assert collect_sorted_values(
        profiling.count_duplicates_by_scope(table(spark, "card_txns", rows))
    ) == [
        ("all_columns", 6, 1, 1),
        ("content", 6, 3, 2),
    ]
    assert collect_sorted_values(
        profiling.count_duplicates_by_scope(table(spark, "card_txns", [])), "n_rows"
    ) == [(0,), (0,)]


def test_label_counts_always_include_both_classes(spark):
    rows = [make_txn(1, 0), make_txn(2, 7), make_txn(3, None), make_txn(4, NAN)]
    assert collect_sorted_values(
        profiling.label_counts(table(spark, "card_txns", rows))
    ) == [(0, 1, 25), (1, 0, 0), (7, 1, 25)]
    assert collect_sorted_values(
        profiling.label_counts(table(spark, "card_txns", []))
    ) == [(0, 0, 0), (1, 0, 0)]


def test_box_statistics_and_outliers_are_exact_across_partitions(
    spark, awkward_rows, many_partitions
):
    rows = [*awkward_rows, make_txn(1, 0, amount=-900), make_txn(2, 1, amount=NAN)]
    amounts_df = quartiles.labelled_amounts(table(spark, "card_txns", rows))
    stats_by_label = collect_by_key(
        quartiles.box_statistics(amounts_df, "amount", ["class_label"]), "class_label"
    )
    outliers = collect_records(
        quartiles.find_outliers(amounts_df, "amount", ["class_label"])
    )
    for label, stats in stats_by_label.items():
        values = np.sort(finite_values(rows, "amount", label))
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        is_low = values < q1 - 1.5 * (q3 - q1)
        is_high = values > q3 + 1.5 * (q3 - q1)
        inliers = values[~is_low & ~is_high]
        expected = [
            label,
            len(values),
            q1,
            median,
            q3,
            inliers[0],
            inliers[-1],
            is_low.sum(),
            is_high.sum(),
        ]
        assert list(stats.values()) == pytest.approx(expected, rel=1e-12)
        assert sorted(
            row["amount"] for row in outliers if row["class_label"] == label
        ) == list(values[is_low | is_high])


def test_constant_amounts_have_no_outliers_and_null_keys_form_a_group(spark):
    rows = [make_txn(1, amount=0.1234567)] * 3 + [
        make_txn(n, amount=n, model_name=None) for n in (1, 2, 3, 4, 50)
    ]
    outliers_df = quartiles.find_outliers(
        table(spark, "card_txns", rows), "amount", ["model_name"]
    )
    assert collect_sorted_values(
        outliers_df, "model_name", "amount", "direction", "fence"
    ) == [(None, 50, "high", 7)]


def test_approximate_quartiles_are_within_rank_error_bound(spark, awkward_rows):
    rows = awkward_rows + make_random_txns(30_000, seed=1)
    actual = collect_by_key(
        quartiles.approximate_quartiles(table(spark, "card_txns", rows)),
        "feature",
        "class_label",
    )
    assert len(actual) == 2 * len(FEATURES)
    for (feature, label), row in actual.items():
        values = np.array(finite_values(rows, feature, label))
        assert (row["n_values"], row["min_value"], row["max_value"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, probability in quartiles.QUARTILES.items():
            assert (values < row[name]).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (probability - 0.001) * len(
                values
            ) - 1


def test_correlations_use_pairwise_complete_rows(spark, awkward_rows):
    df = table(spark, "card_txns", awkward_rows)
    pandas_df = (
        pd.DataFrame(awkward_rows)[list(CANONICAL_COLUMNS)]
        .astype(float)
        .replace(INF, NAN)
    )
    pandas_df["id"] -= 10**12
    pandas_df.loc[pandas_df["class_label"] == 7, "class_label"] = NAN
    matrix = collect_by_key(
        correlation.pairwise_correlations(df), "column_a", "column_b"
    )
    assert len(matrix) == 961
    for (a, b), row in matrix.items():
        left, right = pandas_df[[a, b]].dropna().to_numpy().T
        is_defined = len(left) > 1 and np.ptp(left) > 0 and np.ptp(right) > 0
        assert row["n_pairs"] == len(left)
        assert row["r"] == (
            pytest.approx(np.corrcoef(left, right)[0, 1], abs=1e-6)
            if is_defined
            else None
        )
    assert matrix["v6", "v7"]["r"] is None and matrix["v3", "v7"]["r"] is not None

    ranking = collect_by_key(
        correlation.rank_all_features(class_moments(df, correlation.RANKED_COLUMNS)),
        "rank_no",
    )
    assert [ranking[rank]["feature"] for rank in (29, 30)] == ["v5", "v8"]
    for row in ranking.values():
        r = matrix[row["feature"], "class_label"]["r"]
        assert row["abs_r"] == (r and pytest.approx(abs(r), abs=1e-6))


def test_empty_table_returns_full_correlation_matrix(spark):
    matrix_df = correlation.pairwise_correlations(table(spark, "card_txns", []))
    assert collect_sorted_values(matrix_df, "n_pairs", "r") == [(0, None)] * 961


def test_top_features_skip_single_class_groups_and_break_ties_by_column_order(spark):
    rows = [
        make_txn(1, 0, model_name=None),
        make_txn(2, 1, v10=3, v2=-1, model_name=None),
        make_txn(3, 1),
        make_txn(4, 1, v1=9),
    ]
    top_features_df = correlation.select_top_features(
        table(spark, "card_txns", rows), 10, ["model_name"]
    )
    assert collect_sorted_values(
        top_features_df, "model_name", "rank_no", "feature"
    ) == [(None, 1, "id"), (None, 2, "v2"), (None, 3, "v10")]


@pytest.mark.parametrize(
    ("estimate", "n_features", "tolerance"),
    [(density.top_feature_densities, 6, 1e-9), (density.binned_densities, 27, 0.01)],
)
def test_densities_match_brute_force_kde(
    spark, awkward_rows, estimate, n_features, tolerance
):
    rows = [row | {"id": 1} for row in awkward_rows]
    curves = (
        estimate(table(spark, "card_txns", rows)).toPandas().sort_values("point_no")
    )
    assert curves["feature"].nunique() == n_features
    for (feature, label), curve in curves.groupby(["feature", "class_label"]):
        grid, expected = brute_force.kernel_density(finite_values(rows, feature, label))
        assert curve["x"].to_numpy() == pytest.approx(grid)
        assert (
            np.abs(curve["density"].to_numpy() - expected).max()
            <= tolerance * expected.max() + 1e-12
        )


def test_small_single_class_table_produces_full_report_and_warning(
    spark, tmp_path, caplog
):
    rows = [
        make_txn(1, amount=1),
        make_txn(1, amount=1),
        make_txn(2, amount=4, booked_at=None),
        make_txn(3, NAN),
    ]
    with caplog.at_level(logging.WARNING):
        stats = collect_by_key(
            explore(table(spark, "card_txns", rows), str(tmp_path)), "subject", "stat"
        )
    assert "only 4 rows" in caplog.text
    assert [
        stats["all", stat]["figure"]
        for stat in ("n_rows", "null_cells", "duplicate_rows")
    ] == [4, 2, 1]
    assert [stats["0", stat]["figure"] for stat in ("percent", "amount_q3")] == [
        75,
        2.5,
    ]
    assert [stats["1", stat]["figure"] for stat in ("percent", "amount_q3")] == [
        0,
        None,
    ]
    assert len(stats) == 13
    assert {"class_balance", "amounts", "correlations", "densities"} <= {
        path.name for path in tmp_path.iterdir()
    }
