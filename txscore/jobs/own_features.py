"""Train one logistic regression per delivery, using that delivery's numeric columns as features.

Rows are never grouped by delivery: each task computes partial aggregates for the deliveries in its partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_prepend,
    array_sort,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exp,
    forall,
    get,
    isnotnull,
    isnull,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from txscore.frames import (
    broadcast_if_small,
    run_in_parallel,
    create_local_df,
    repartition_small_scan,
    with_column_once,
)
from txscore.functions.arrays import let, string_array
from txscore.functions.csv_text import cell_label, cell_numbers, is_blank, split_cells
from txscore.functions.numeric import deviation, is_binary
from txscore.models.logistic import LogisticFit, converge
from txscore.models.passes import repartition_for_training, prior_margin
from txscore.schema import AMOUNT_FIELD, ID, LABEL, LABEL_FIELD
from txscore.sources import files
from txscore.sources.deliveries import with_header
from txscore.sources.scratch import checkpoint, materialize
from txscore.sources.tables import store_json

# A model's margin is its intercept plus the sum of weight * (value - mean) / scale over its features.
MODELS_SCHEMA = (
    "file_id bigint, n_rows bigint, features array<string>, means array<double>, scales array<double>, "
    "intercept double, weights array<double>"
)

# Target number of Hessian entries per training batch, which keeps each task's output near 4 MB.
NUMBERS_PER_WAVE = 500_000


@dataclass(frozen=True)
class ColumnRoles:
    """Names of the key, label and scaled columns. Any other column with a numeric value is an unscaled feature."""

    key: str = ID
    label: str = LABEL_FIELD
    scaled: Sequence[str] = (AMOUNT_FIELD,)


def train_per_delivery(
    csv_files: DataFrame,
    csv_lines: DataFrame,
    folder: str,
    column_roles: ColumnRoles = ColumnRoles(),
) -> DataFrame:
    """Train, save and return a model for each delivery with a feature and both classes, and report any exclusions.

    Each model is trained on the delivery's rows that have a numeric value for every feature and a label of 0 or 1.
    """
    spark = csv_files.sparkSession
    path = f"{folder}/models"
    if files.exists(spark, path):
        raise FileExistsError(f"{path} already holds models")
    files.make_folder(spark, path)
    candidate_features = array_except(
        "header", string_array([column_roles.key, column_roles.label])
    )
    deliveries = with_header(csv_files).withColumn("names", candidate_features)
    parsed_df = materialize(_parse_numeric_rows(csv_lines, deliveries, column_roles))

    numeric_cells = parsed_df.select(
        "file_id", posexplode("numbers").alias("place", "number")
    ).filter(isnotnull("number"))
    numeric_indices = numeric_cells.groupBy("file_id").agg(
        array_sort(collect_set("place")).alias("places")
    )
    feature_names = coalesce(
        transform("places", lambda i: col("names")[i]), string_array([])
    )
    feature_schemas = checkpoint(
        deliveries.join(numeric_indices, "file_id", "left").withColumn(
            "features", feature_names
        )
    )
    train_df = (
        parsed_df.join(
            broadcast_if_small(feature_schemas.select("file_id", "places")), "file_id"
        )
        .select(
            "file_id",
            LABEL,
            transform("places", lambda i: col("numbers")[i]).alias("values"),
        )
        .filter(forall("values", isnotnull) & is_binary(LABEL))
    )
    exclusion_reason = (
        when(size("features") == 0, "no column holds a number")
        .when(isnull("n_rows"), "no row has a label and a number in every feature")
        .when(
            col("n_fraud").isin(0, col("n_rows")),
            "the usable rows are all of one class",
        )
    )
    delivery_stats = checkpoint(
        feature_schemas.join(
            _compute_delivery_stats(train_df), "file_id", "left"
        ).withColumn("left_out", exclusion_reason)
    )

    def fit_and_save_models() -> None:
        for batch in _batch_deliveries(
            delivery_stats.filter(isnull("left_out")).toLocalIterator()
        ):
            models = create_local_df(
                spark, _fit_batch(train_df, batch, column_roles), MODELS_SCHEMA
            )
            models.coalesce(1).write.parquet(path, mode="append")

    exclusions = delivery_stats.select(
        "file_id",
        "left_out",
        array_except("names", "features").alias("columns_left_out"),
    )
    exclusions = exclusions.filter(
        isnotnull("left_out") | (size("columns_left_out") > 0)
    )
    run_in_parallel(
        spark, fit_and_save_models, lambda: store_json(exclusions, f"{folder}/left_out")
    )
    return spark.read.schema(MODELS_SCHEMA).parquet(path)


def terms(models: DataFrame) -> DataFrame:
    """Return one row per model coefficient: the intercept (``term_no`` 0) and each feature weight."""
    coefficients = posexplode(array_prepend("weights", col("intercept"))).alias(
        "term_no", "coefficient"
    )
    term = array_prepend("features", "intercept")[col("term_no")]
    return models.select("*", coefficients).select(
        "file_id",
        "term_no",
        term.alias("term"),
        "n_rows",
        "coefficient",
        exp("coefficient").alias("odds_ratio"),
    )


def _parse_numeric_rows(
    csv_lines: DataFrame, deliveries: DataFrame, column_roles: ColumnRoles
) -> DataFrame:
    """Parse each CSV line into a label and a ``numbers`` array of candidate feature values."""

    def get_column_index(name: Column | str) -> Column:
        return (array_position("header", name) - 1).cast("int")

    column_indices = deliveries.select(
        "file_id",
        transform("names", get_column_index).alias("at"),
        get_column_index(column_roles.label).alias("label_at"),
    )
    lines = (
        repartition_small_scan(csv_lines)
        .filter(~is_blank(col("line_text")))
        .join(broadcast_if_small(column_indices), "file_id")
    )
    return with_column_once(lines, "cells", split_cells(col("line_text"))).select(
        "file_id",
        cell_label(get("cells", "label_at")).alias(LABEL),
        let(transform("at", lambda i: get("cells", i)), cell_numbers).alias("numbers"),
    )


def _compute_delivery_stats(train_df: DataFrame) -> DataFrame:
    """Compute each delivery's row count, fraud count, and feature means and standard deviations."""
    moments = array_sort(collect_list(struct("place", "mean", "deviation")))
    return (
        train_df.select("file_id", LABEL, posexplode("values").alias("place", "value"))
        .groupBy("file_id", "place")
        .agg(
            count("*").alias("n_rows"),
            count_if(col(LABEL) == 1).alias("n_fraud"),
            when(deviation("value") == 0, F.min("value"))
            .otherwise(avg("value"))
            .alias("mean"),
            deviation("value").alias("deviation"),
        )
        .groupBy("file_id", "n_rows", "n_fraud")
        .agg(moments["mean"].alias("means"), moments["deviation"].alias("deviations"))
    )


def _batch_deliveries(deliveries: Iterable[Row]) -> Iterator[list[Row]]:
    batch, n_entries = [], 0
    for delivery in deliveries:
        batch.append(delivery)
        n_entries += (len(delivery.features) + 2) ** 2
        if n_entries >= NUMBERS_PER_WAVE:
            yield batch
            batch, n_entries = [], 0
    if batch:
        yield batch


def _fit_batch(
    train_df: DataFrame, batch: Sequence[Row], column_roles: ColumnRoles
) -> Iterator[dict]:
    """Fit one model per delivery, centring all features for numerical stability with values such as timestamps.

    Centring only shifts the intercept, which is not penalised, and is reversed afterwards for unscaled features.
    """
    scale_masks = [
        np.array([name in column_roles.scaled for name in row.features])
        for row in batch
    ]
    stddevs = [np.array(row.deviations) for row in batch]
    scales = [
        np.where(is_scaled & (stddev > 0), stddev, 1)
        for is_scaled, stddev in zip(scale_masks, stddevs)
    ]
    scalers = create_local_df(
        train_df.sparkSession,
        (
            {"group": group, "scales": scales[group], **row.asDict()}
            for group, row in enumerate(batch)
        ),
        "file_id bigint, group int, means array<double>, scales array<double>",
    )
    features = transform(
        "values", lambda value, i: (value - col("means")[i]) / col("scales")[i]
    )
    scaled_df = train_df.join(broadcast(scalers), "file_id").select(
        features.alias("features"), LABEL, "group"
    )
    fits = [
        LogisticFit(
            1.0,
            prior_margin(row.n_rows, row.n_fraud),
            group,
            n_features=len(row.features),
        )
        for group, row in enumerate(batch)
    ]
    converge(
        repartition_for_training(
            scaled_df, sum(row.n_rows for row in batch), train_df.rdd.getNumPartitions()
        ),
        fits,
    )
    for row, fit, is_scaled, feature_scales in zip(batch, fits, scale_masks, scales):
        intercept = fit.terms[0]
        weights = fit.terms[1:]
        means = np.array(row.means)
        model = {
            "intercept": intercept - weights[~is_scaled] @ means[~is_scaled],
            "weights": weights,
        }
        yield row.asDict() | model | {
            "means": np.where(is_scaled, means, 0),
            "scales": feature_scales,
        }
