"""Explore: profile a labelled table and write small report tables that any charting tool can plot."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from txscore.frames import broadcast_if_small, run_in_parallel
from txscore.functions.numeric import is_binary
from txscore.operators.correlation import RANKED_COLUMNS, rank_all_features
from txscore.operators.density import top_feature_densities
from txscore.operators.features import class_moments
from txscore.operators.profiling import duplicate_rows, profile_size_and_class_balance
from txscore.operators.quartiles import QUARTILES, box_statistics, labelled_amounts
from txscore.schema import AMOUNT, LABEL
from txscore.sources.tables import store_json

N_TOP_FEATURES = 10

log = logging.getLogger(__name__)


def explore(transactions: DataFrame, output_dir: str) -> DataFrame:
    """Write the report tables to ``output_dir`` and return summary statistics by section, subject and stat."""

    def write_correlations_and_densities() -> DataFrame:
        moments = broadcast_if_small(class_moments(transactions, RANKED_COLUMNS))
        store_json(
            top_feature_densities(transactions, moments=moments),
            f"{output_dir}/densities",
        )
        return store_json(rank_all_features(moments), f"{output_dir}/correlations")

    def write_size_and_class_balance() -> list[DataFrame]:
        reports = zip(
            profile_size_and_class_balance(transactions), ("size", "class_balance")
        )
        return [store_json(report, f"{output_dir}/{name}") for report, name in reports]

    (size_stats, class_balance), duplicates, box_stats, correlations = run_in_parallel(
        transactions.sparkSession,
        write_size_and_class_balance,
        lambda: store_json(duplicate_rows(transactions), f"{output_dir}/duplicates"),
        lambda: store_json(
            box_statistics(labelled_amounts(transactions), AMOUNT, [LABEL]),
            f"{output_dir}/amounts",
        ),
        write_correlations_and_densities,
    )
    size_row = size_stats.first()
    if size_row.is_small:
        log.warning(
            "the table has only %d rows, too few for stable figures", size_row.n_rows
        )

    quartile_aliases = {name: f"{AMOUNT}_{name}" for name in QUARTILES}
    class_stats = class_balance.filter(is_binary(LABEL)).join(
        box_stats.drop("n_rows").withColumnsRenamed(quartile_aliases), LABEL, "left"
    )
    top_features = correlations.filter(
        (col("rank_no") <= N_TOP_FEATURES) & col("abs_r").isNotNull()
    )
    return (
        _unpivot_stats(size_stats, "table", lit("all"), ["n_rows", "null_cells"])
        .union(_unpivot_stats(duplicates, "table", lit("all"), ["duplicate_rows"]))
        .union(
            _unpivot_stats(
                class_stats,
                "class",
                col(LABEL).cast("int"),
                ["n_rows", "percent", *quartile_aliases.values()],
            )
        )
        .union(_unpivot_stats(top_features, "correlation", col("feature"), ["abs_r"]))
    )


def _unpivot_stats(
    report: DataFrame, section: str, subject: Column, stat_cols: Sequence[str]
) -> DataFrame:
    id_cols = [lit(section).alias("section"), subject.cast("string").alias("subject")]
    wide_df = report.select(*id_cols, *(col(name).cast("double") for name in stat_cols))
    return wide_df.unpivot(["section", "subject"], list(stat_cols), "stat", "figure")
