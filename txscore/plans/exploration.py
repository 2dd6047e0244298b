"""Profiles, distributions and correlations of the transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txscore.frames import repartition_small_scan
from txscore.jobs.explore import explore
from txscore.operators import correlation, density, profiling, quartiles
from txscore.operators.features import class_moments
from txscore.schema import AMOUNT, CANONICAL_COLUMNS, ID, LABEL
from txscore.sources.scratch import new_scratch_path
from txscore.sources.tables import read_table


def explore_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the exploratory analysis report and return its summary statistics."""
    return explore(
        read_table(spark, tables, "card_txns"),
        output or new_scratch_path(spark, "exploration"),
    )


def table_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows and missing values per portfolio, and flag small samples."""
    return profiling.count_rows_and_nulls(
        read_table(spark, tables, "card_txns"), CANONICAL_COLUMNS, ["model_name"]
    )


def duplicate_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count duplicate rows, both across all columns and across the features and label only."""
    return profiling.count_duplicates_by_scope(read_table(spark, tables, "card_txns"))


def class_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count the transactions per label, with percentages."""
    return profiling.label_counts(read_table(spark, tables, "card_txns"))


def amount_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact box-plot statistics of the amount for legitimate and fraudulent transactions."""
    amounts = quartiles.labelled_amounts(read_table(spark, tables, "card_txns"))
    return quartiles.box_statistics(amounts, AMOUNT, [LABEL])


def amount_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return transactions whose amount is an outlier for their portfolio and class under the 1.5 * IQR rule."""
    amounts = quartiles.labelled_amounts(read_table(spark, tables, "card_txns"))
    return quartiles.find_outliers(
        amounts.select(ID, "model_name", LABEL, AMOUNT), AMOUNT, ["model_name", LABEL]
    )


def feature_quartiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate the quartiles of every feature per class, to a relative rank error of 0.001."""
    return quartiles.approximate_quartiles(
        repartition_small_scan(read_table(spark, tables, "card_txns"))
    )


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns using pairwise-complete observations."""
    return correlation.pairwise_correlations(read_table(spark, tables, "card_txns"))


def target_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Rank numeric columns by absolute correlation with the fraud label, and flag strong correlations."""
    transactions = read_table(spark, tables, "card_txns")
    return correlation.rank_all_features(
        class_moments(transactions, correlation.RANKED_COLUMNS)
    )


def top_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten columns most correlated with the fraud label in each portfolio."""
    return correlation.select_top_features(
        read_table(spark, tables, "card_txns"), 10, ["model_name"]
    )


def class_density(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact per-class kernel density estimates for the six features most correlated with the fraud label."""
    return density.top_feature_densities(read_table(spark, tables, "card_txns"))


def class_density_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate the per-class density of all 29 features, to within 1% of each curve's peak."""
    return density.binned_densities(read_table(spark, tables, "card_txns"))
