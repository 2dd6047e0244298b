"""Scoring of transactions and requests, each with its own saved model.

Dozens of forests are too large for generated SQL, and joining a forest to the input would copy it for every
row. Instead, models are sent to the tasks once, and only a model key and the features are passed to Python.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    col,
    concat,
    explode,
    flatten,
    get,
    lit,
    sequence,
    spark_partition_id,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from txscore.frames import broadcast_if_small
from txscore.functions.numeric import null_to_false
from txscore.models.passes import group_indices_by_code
from txscore.models.saved import Model, feature_matrix, model_table
from txscore.operators.features import feature_vector
from txscore.operators.requests import record_features
from txscore.operators.validation import has_finite_features
from txscore.operators.versions import serving_versions
from txscore.schema import DECISION_THRESHOLD, FEATURES, LABEL, PRODUCTION
from txscore.sources.scratch import checkpoint

VERSION_KEY = ("model_name", "version_no")
MODEL_COLUMNS = (
    "model_family",
    "amount_mean",
    "amount_scale",
    "intercept",
    "weights",
    "trees",
)

# Counts tree nodes and weights, at about 30 bytes each.
MAX_BROADCAST_NODES = 2_000_000


class Scorer:
    """Score rows using a table of saved models, loaded once and identified by ``key_cols``.

    If the total model size is at most ``MAX_BROADCAST_NODES``, the models are broadcast and rows are scored
    without a shuffle. Otherwise, rows are shuffled by model and input partition and cogrouped with a copy of
    their model. This limits skew, as a heavily used model is still spread over one group per input partition.
    """

    def __init__(
        self, models: DataFrame, key_cols: Sequence[str] = VERSION_KEY
    ) -> None:
        spark = models.sparkSession
        self._key = concat(
            *(
                part
                for name in key_cols
                for part in (col(name).cast("string"), lit("/"))
            )
        )
        saved_models = models.where(col("intercept").isNotNull())
        self._models = saved_models.select(
            *key_cols, self._key.alias("model_key"), *MODEL_COLUMNS
        )
        keys_df = self._models.select(*key_cols)
        n_nodes = zeroifnull(array_size(flatten("trees"))) + len(FEATURES)
        if (saved_models.agg(F.sum(n_nodes)).first()[0] or 0) <= MAX_BROADCAST_NODES:
            table = self._models.toArrow()
            self._broadcast = spark.sparkContext.broadcast(table)
            self.available = F.broadcast(
                spark.createDataFrame(table.select(list(key_cols)), keys_df.schema)
            )
        else:
            self._broadcast = None
            self.available = broadcast_if_small(keys_df)

    @classmethod
    def for_stage(cls, versions: DataFrame, stage: str = PRODUCTION) -> Scorer:
        """Build a scorer for the serving versions in ``stage``. Join ``available`` on model_name to get version_no."""
        return cls(serving_versions(versions, stage))

    def score(self, rows: DataFrame) -> DataFrame:
        """Replace raw ``features`` with ``probability`` and ``label``, both null if features or model are missing."""
        scored = self.score_lists(rows).withColumn(
            "probability", get("probabilities", 0)
        )
        return scored.withColumn("label", predicted_label(col("probability"))).drop(
            "probabilities"
        )

    def score_lists(self, rows: DataFrame) -> DataFrame:
        """Replace ``features``, the concatenated vectors of any number of transactions, with ``probabilities``."""
        if self._broadcast is None:
            return self._score_by_shuffle(rows)
        broadcast = self._broadcast

        @arrow_udf("array<double>")
        def fraud_probabilities(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            model_cache = _LazyModelCache(broadcast.value)
            for keys, features in batches:
                yield model_cache.score(keys, features)

        return rows.withColumn(
            "probabilities", fraud_probabilities(self._key, "features")
        ).drop("features")

    def _score_by_shuffle(self, rows: DataFrame) -> DataFrame:
        def score_group(group: pa.Table, model: pa.Table) -> pa.Table:
            keys = group["model_key"].combine_chunks()
            features = group["features"].combine_chunks()
            scored = group.append_column(
                "probabilities", _LazyModelCache(model).score(keys, features)
            )
            return scored.cast(to_arrow_schema(schema))

        group_key = ["model_key", "input_part"]
        keyed = checkpoint(
            rows.withColumns(
                {"model_key": self._key, "input_part": spark_partition_id()}
            )
        )
        replicas = (
            keyed.select(group_key)
            .distinct()
            .join(self._models.select("model_key", *MODEL_COLUMNS), "model_key")
        )
        schema = keyed.withColumn(
            "probabilities", lit(None).cast("array<double>")
        ).schema
        cogrouped = keyed.groupBy(group_key).cogroup(
            replicas.toDF(*replicas.columns).groupBy(group_key)
        )
        return cogrouped.applyInArrow(score_group, schema).drop(*group_key, "features")


def predicted_label(probability: Column) -> Column:
    return (probability >= DECISION_THRESHOLD).cast("int")


def score_transactions(transactions: DataFrame, scorer: Scorer) -> DataFrame:
    """Add version_no, status, probability and label. Rows with invalid features or no model are kept unscored."""
    rows = transactions.join(scorer.available, "model_name", "left")
    rows = rows.withColumn("status", _status(null_to_false(has_finite_features())))
    return scorer.score(
        rows.withColumn("features", when(col("status") == "ok", feature_vector()))
    )


def score_requests(validated_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Score each validated request with the model version in its version_no, returning one row per request.

    Requests that are not ``ok`` keep their payload and get ``reasons`` instead of labels and probabilities.
    """
    status = col("status")
    is_ok = status == "ok"
    rows = validated_df.withColumn("status", _status(col("accepted"))).select(
        "request_id",
        "model_name",
        "status",
        when(is_ok, col("version_no")).alias("version_no"),
        when(~is_ok, col("payload")).alias("payload"),
        when(status == "unavailable", array(lit("no_live_model")))
        .otherwise(col("reasons"))
        .alias("reasons"),
        when(is_ok, flatten(transform("records", record_features))).alias("features"),
    )
    return scorer.score_lists(rows).withColumn(
        "labels", transform("probabilities", predicted_label)
    )


def select_failed_requests(responses: DataFrame) -> DataFrame:
    """Return the failed requests to quarantine, with the columns that callers need to resubmit them."""
    return responses.where(col("status") != "ok").select(
        "request_id", "model_name", "status", "reasons", "payload"
    )


def score_with_model(valid_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add probability and label using the single model in ``model``. Input rows must have finite features."""
    constant_key = {"model_no": lit(0)}
    scorer = Scorer(model.withColumns(constant_key), ["model_no"])
    return scorer.score(
        valid_df.withColumns(constant_key).select("*", feature_vector())
    ).drop("model_no")


def score_with_transformer(rows: DataFrame, model: Transformer) -> DataFrame:
    """Add probability and label from any MLlib model, falling back to its prediction if it outputs no probability."""
    scored = model.transform(rows)
    probability = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else col("prediction")
    )
    return scored.select(
        *rows.columns,
        probability.alias("probability"),
        predicted_label(probability).alias("label"),
    )


def predict_with_models(valid_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return ``model_no``, class_label, prediction and score per row and model, for evaluating a few models."""
    scorer = Scorer(
        model_table(valid_df.sparkSession, models, model_no=list(range(len(models)))),
        ["model_no"],
    )
    model_no = explode(sequence(lit(0), lit(len(models) - 1))).alias("model_no")
    scored = scorer.score(valid_df.select(model_no, LABEL, feature_vector()))
    return scored.withColumnsRenamed({"probability": "score", "label": "prediction"})


def _status(is_valid: Column) -> Column:
    return (
        when(~is_valid, "rejected")
        .when(col("version_no").isNull(), "unavailable")
        .otherwise("ok")
    )


class _LazyModelCache:
    """Per-task cache that deserialises each model on first use."""

    def __init__(self, table: pa.Table) -> None:
        self._table = table
        self._keys = table["model_key"].combine_chunks()
        self._unpacked: dict[int, Model] = {}

    def score(self, keys: pa.Array, features: pa.Array) -> pa.Array:
        model_indices = pc.index_in(keys, self._keys).fill_null(-1).to_numpy()
        counts = pc.list_value_length(features).fill_null(0).to_numpy() // len(FEATURES)
        matrix = feature_matrix(features)
        probabilities = np.zeros(len(matrix))
        row_model_indices = model_indices.repeat(counts)
        for model_index, rows in group_indices_by_code(row_model_indices):
            if model_index >= 0:
                probabilities[rows] = self._model(model_index).probabilities(
                    matrix[rows]
                )
        counts = np.where(model_indices >= 0, counts, 0)
        offsets = pa.array(np.append(0, counts.cumsum()), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, probabilities[row_model_indices >= 0], mask=pa.array(counts == 0)
        )

    def _model(self, model_index: int) -> Model:
        if model_index not in self._unpacked:
            self._unpacked[model_index] = Model.from_arrow(self._table, model_index)
        return self._unpacked[model_index]
