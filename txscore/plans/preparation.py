"""Training data preparation: feature vectors, splits and scalers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, size

from txscore.jobs.preprocess import preprocess
from txscore.jobs.workspace import Workspace
from txscore.operators import sampling, scaling
from txscore.operators.features import feature_vector
from txscore.operators.sampling import SIDE, TICKET, TuningShares
from txscore.operators.versions import latest_in_stage
from txscore.plans.inputs import read_usable
from txscore.schema import AMOUNT, CANONICAL_COLUMNS, DEFAULT_SEED, ID, LABEL
from txscore.sources.scratch import checkpoint, new_scratch_path
from txscore.sources.tables import read_raw_table, read_table, store_parquet


def preprocess_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid rows, make a stratified 80/20 split, scale the amount, and save both splits and the scaler."""
    workspace = Workspace(spark, output or new_scratch_path(spark, "preprocess"))
    preprocessed = preprocess(workspace, read_raw_table(spark, tables, "card_txns"))
    return preprocessed.select(ID, LABEL, AMOUNT, SIDE, scaling.SCALED_AMOUNT)


def feature_project(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ID, feature vector and integer label of each valid transaction."""
    return read_usable(spark, tables).select(ID, feature_vector(), LABEL)


def stratified_split(
    spark: SparkSession, tables: str, test_share: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split into train and test sets with an exact test size, stratified by class."""
    return sampling.split_train_test(
        _read_with_sampling_keys(spark, tables, seed), test_share
    ).drop(TICKET)


def random_split(
    spark: SparkSession, tables: str, test_share: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split into train and test sets with an exact test size, without stratification."""
    return sampling.split_train_test(
        _read_with_sampling_keys(spark, tables, seed), test_share, stratify=False
    ).drop(TICKET)


def tuning_subsample(
    spark: SparkSession,
    tables: str,
    shares: TuningShares = TuningShares(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Take an exact stratified sample (20% by default) of a large training set; return a small one in full."""
    return sampling.subsample(
        _read_with_sampling_keys(spark, tables, seed), shares
    ).drop(TICKET)


def validation_split(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save each transaction's tuning split (test, train_only, fit or validation) for reuse across all trials."""
    assignments = sampling.tuning_roles(
        _read_with_sampling_keys(spark, tables, DEFAULT_SEED), test_share=0.2
    )
    return store_parquet(
        assignments, f"{output or new_scratch_path(spark, 'tuning')}/roles", [SIDE]
    ).drop(TICKET)


def split_summary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a stratified train/test split per portfolio, then read back and summarise each split."""
    keyed_df = sampling.issue_tickets(
        read_usable(spark, tables).select("model_name", *CANONICAL_COLUMNS)
    )
    split_df = sampling.split_each_group(keyed_df, ["model_name"]).select(
        "model_name", ID, feature_vector(), LABEL, SIDE
    )
    stored = store_parquet(
        split_df, f"{output or new_scratch_path(spark, 'portfolios')}/split", [SIDE]
    )

    def summarise_split(split_name: str) -> DataFrame:
        return (
            stored.filter(col(SIDE) == split_name)
            .groupBy("model_name", SIDE)
            .agg(
                count("*").alias("n_rows"),
                F.sum(LABEL).alias("n_fraud"),
                avg(LABEL).alias("fraud_rate"),
                F.max(size("features")).alias("n_features"),
            )
        )

    return reduce(DataFrame.union, map(summarise_split, ("train", "test")))


def scaler_fit(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit and save an amount scaler for each portfolio."""
    scalers = scaling.fit_scalers(
        read_table(spark, tables, "card_txns"), ["model_name"]
    )
    return store_parquet(
        scalers, f"{output or new_scratch_path(spark, 'portfolios')}/scalers"
    )


def scaler_apply(spark: SparkSession, tables: str) -> DataFrame:
    """Standardise each amount using the scaler saved with its portfolio's Production model."""
    production_versions = latest_in_stage(read_table(spark, tables, "model_versions"))
    scaled = scaling.apply_saved_scalers(
        read_table(spark, tables, "card_txns"), production_versions
    )
    return scaled.select(
        ID, "model_name", "version_no", "has_scaler", scaling.SCALED_AMOUNT
    )


def _read_with_sampling_keys(spark: SparkSession, tables: str, seed: int) -> DataFrame:
    """Read valid transactions, add sampling keys, and checkpoint only the columns needed downstream.

    Sampling reads its input three times, so checkpointing avoids rescanning the wide table.
    """
    keyed_df = sampling.issue_tickets(
        read_usable(spark, tables).select(*CANONICAL_COLUMNS), seed
    )
    return checkpoint(keyed_df.select(ID, LABEL, AMOUNT, TICKET))
