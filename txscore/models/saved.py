"""The model format stored in the registry, shared by all model families.

The scaler is saved with the model, so a rejected retraining run cannot change how the Production
model scales amounts, and scoring accepts unscaled rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_name,
    lit,
    regexp_replace,
    replace,
    url_decode,
)

from txscore.frames import create_local_df
from txscore.models.trees import LEAF, NODE, Forest
from txscore.schema import FEATURES
from txscore.sources import files
from txscore.sources.tables import SAVED_MODEL_SCHEMA


@dataclass(frozen=True)
class Scaler:
    """Parameters for standardising an amount as (amount - amount_mean) / amount_scale."""

    amount_mean: float
    amount_scale: float


@dataclass(frozen=True, eq=False)
class Model:
    """A fraud classifier whose margin is the sum of the intercept, the weighted features and each tree's leaf value."""

    family: str
    scaler: Scaler | None
    intercept: float
    weights: np.ndarray | None = None
    trees: Sequence[np.ndarray] = ()

    @cached_property
    def _forest(self) -> Forest:
        return Forest(self.trees)

    def probabilities(self, raw_features: np.ndarray) -> np.ndarray:
        features = np.array(raw_features, order="C")
        if self.scaler:
            features[:, -1] = (
                features[:, -1] - self.scaler.amount_mean
            ) / self.scaler.amount_scale
        linear = 0.0 if self.weights is None else (features * self.weights).sum(axis=1)
        return sigmoid(self.intercept + linear + self._forest.margins(features))

    @classmethod
    def from_arrow(cls, table: pa.Table, row: int) -> Model:
        family, mean, scale, intercept, weights = (
            table[name][row].as_py()
            for name in (
                "model_family",
                "amount_mean",
                "amount_scale",
                "intercept",
                "weights",
            )
        )
        scaler = None if mean is None or scale is None else Scaler(mean, scale)
        return cls(
            family,
            scaler,
            intercept,
            np.array(weights) if weights else None,
            _read_trees(table["trees"][row]),
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def feature_matrix(features: pa.Array) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per transaction."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))


def model_table(
    spark: SparkSession, models: Sequence[Model], **keys: Sequence
) -> DataFrame:
    """Build a DataFrame with one row per model and the given key columns first."""
    columns = {
        "model_family": pa.array([model.family for model in models], pa.string()),
        "amount_mean": pa.array(
            [model.scaler and model.scaler.amount_mean for model in models],
            pa.float64(),
        ),
        "amount_scale": pa.array(
            [model.scaler and model.scaler.amount_scale for model in models],
            pa.float64(),
        ),
        "intercept": pa.array([model.intercept for model in models], pa.float64()),
        "weights": pa.array(
            [model.weights for model in models], pa.list_(pa.float64())
        ),
        "trees": _tree_column(models),
    }
    return spark.createDataFrame(pa.table(keys | columns))


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model to a new directory. Registry versions reference these paths, so they are never overwritten."""
    model_table(spark, [model], model_uri=[path]).write.parquet(path)


def load_models(spark: SparkSession, *paths: str, keys: str = "") -> DataFrame:
    """Load saved models for scoring. ``keys`` is the DDL schema of any extra columns saved with them."""
    for path in paths:
        files.require_path(spark, path, "train the model first")
    return spark.read.schema(
        ", ".join(filter(None, [keys, SAVED_MODEL_SCHEMA]))
    ).parquet(*paths)


def load_existing_models(
    spark: SparkSession, model_uris: Sequence[str | None]
) -> DataFrame:
    """Load models from the reachable URIs, tagging each with the ``model_uri`` used to request it."""
    existing_uris = [uri for uri in model_uris if files.is_reachable(spark, uri)]
    locations = [
        {"model_uri": uri, "folder": files.qualify_path(spark, uri)}
        for uri in existing_uris
    ]
    locations_df = create_local_df(spark, locations, "model_uri string, folder string")
    models_df = spark.read.schema(SAVED_MODEL_SCHEMA).parquet(
        *{files.literal(row["folder"]) for row in locations}
    )
    encoded_folder = regexp_replace(input_file_name(), "^(file:)//|/[^/]*$", "$1")
    folder = url_decode(replace(encoded_folder, lit("+"), lit("%2B")))
    return (
        models_df.withColumn("folder", folder)
        .join(locations_df, "folder")
        .drop("folder")
    )


def _read_trees(arrow_trees: pa.ListScalar) -> list[np.ndarray]:
    if not arrow_trees.is_valid or len(arrow_trees) == 0:
        return []
    arrow_nodes = arrow_trees.values.flatten()
    nodes = np.empty(len(arrow_nodes), NODE)
    for name in NODE.names:
        nodes[name] = (
            arrow_nodes.field(name)
            .fill_null(LEAF if name == "feature" else 0)
            .to_numpy()
        )
    return np.split(nodes, arrow_trees.values.value_lengths().to_numpy().cumsum()[:-1])


def _tree_column(models: Sequence[Model]) -> pa.Array:
    def to_list_array(values: pa.Array, sizes: list[int]) -> pa.Array:
        offsets = pa.array(np.cumsum([0, *sizes]), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, values, mask=pa.array([not size for size in sizes], pa.bool_())
        )

    trees = [tree for model in models for tree in model.trees]
    nodes = np.concatenate([np.empty(0, NODE), *trees])
    is_leaf = nodes["feature"] == LEAF
    fields = [
        pa.array(nodes[name].copy(), mask=is_leaf != (name == "leaf_value"))
        for name in NODE.names
    ]
    nodes_by_tree = to_list_array(
        pa.StructArray.from_arrays(fields, NODE.names), [len(tree) for tree in trees]
    )
    return to_list_array(nodes_by_tree, [len(model.trees) for model in models])
