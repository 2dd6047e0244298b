"""Serialize transactions to JSON documents, and read and write document collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    count,
    expr,
    lit,
    max_by,
    replace,
    sha2,
    size,
    struct,
    substr,
    to_json,
    when,
)

from txscore.frames import broadcast_if_small
from txscore.functions.numeric import finite_or_null
from txscore.functions.times import JSON_WRITE_OPTIONS
from txscore.schema import FEATURE_FIELDS, ID, LABEL, LABEL_FIELD
from txscore.sources.tables import observe_counts, overwrite_writer

LOAD_MODES = ("replace", "append")
COLLECTIONS_SCHEMA = (
    "model_name string, file_id bigint, document string, collection string"
)


def to_json_documents(df: DataFrame) -> DataFrame:
    """Serialize all columns of each row to a strict JSON ``document``. NaN and infinity (invalid JSON) become null."""
    fields = (
        (finite_or_null(df[name]) if dtype in ("double", "float") else df[name]).alias(
            name
        )
        for name, dtype in df.dtypes
    )
    return df.select(to_json(struct(*fields), JSON_WRITE_OPTIONS).alias("document"))


def build_delivery_documents(
    rows_df: DataFrame, valid_deliveries: DataFrame
) -> DataFrame:
    """Return file_id and ``document`` for each row of the valid deliveries, using header names as JSON keys."""
    feature_cols = [
        expr(f"features[{index}] AS {name}")
        for index, name in enumerate(FEATURE_FIELDS)
    ]
    required_cols = [*feature_cols, col(LABEL).cast("int").alias(LABEL_FIELD)]
    numeric_json = when(
        col("has_id"), to_json(struct(ID, *required_cols), JSON_WRITE_OPTIONS)
    ).otherwise(to_json(struct(*required_cols), JSON_WRITE_OPTIONS))
    # The numeric JSON's only closing brace is its last character, so replacing it safely appends the extra fields.
    extras_json = concat(lit(","), substr(to_json("extras"), lit(2)))
    document = replace(
        numeric_json, lit("}"), when(size("extras") > 0, extras_json).otherwise("}")
    )
    layouts_df = valid_deliveries.select(
        "file_id", array_contains("header", ID).alias("has_id")
    )
    return rows_df.join(layouts_df, "file_id").select(
        "file_id", document.alias("document")
    )


def write_documents(documents: DataFrame, path: str) -> int:
    """Overwrite ``path`` with JSON Lines and return the number of documents written."""
    documents, observation = observe_counts(documents, n_documents=lit(True))
    overwrite_writer(documents).text(path)
    return observation.get["n_documents"]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("document string").text(path)


def write_delivery_documents(
    documents: DataFrame, path: str, *, keep_others: bool
) -> None:
    """Overwrite JSON Lines partitioned by file_id. ``keep_others`` preserves partitions absent from the input."""
    overwrite_writer(documents, ["file_id"], keep_others=keep_others).text(path)


def load_collections(
    rows_df: DataFrame, valid_deliveries: DataFrame, path: str, mode: str
) -> None:
    """Load the valid deliveries into their portfolios' collections, in arrival order.

    In ``replace`` mode each load overwrites its collection, so only a portfolio's latest delivery is written.
    In ``append`` mode all deliveries are written. Collections with no deliveries are unchanged in both modes.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"mode must be one of {LOAD_MODES}, not {mode!r}")
    loads_df = valid_deliveries.filter(col("model_name").isNotNull())
    if mode == "replace":
        loads_df = loads_df.join(
            summarize_loads(loads_df).select(col("last_file_id").alias("file_id")),
            "file_id",
        )
    loads_df = broadcast_if_small(loads_df)
    # Write a marker row with a null document for each load, so that an empty load still overwrites its partition.
    markers_df = loads_df.select("file_id", "model_name")
    output_df = (
        build_delivery_documents(rows_df, loads_df)
        .join(markers_df, "file_id")
        .unionByName(markers_df, allowMissingColumns=True)
        .withColumn("collection", sha2("model_name", 256))
    )
    if mode == "replace":
        overwrite_writer(output_df, ["collection"], keep_others=True).parquet(path)
    else:
        output_df.write.parquet(path, mode="append", partitionBy="collection")


def summarize_loads(valid_deliveries: DataFrame) -> DataFrame:
    """Return the number of deliveries to load and the latest delivery's file_id for each portfolio."""
    last_file_id = max_by("file_id", struct("delivered_at", "file_id"))
    loads_df = valid_deliveries.filter(col("model_name").isNotNull())
    return loads_df.groupBy("model_name").agg(
        count("*").alias("n_loads"), last_file_id.alias("last_file_id")
    )


def read_collections(spark: SparkSession, path: str) -> DataFrame:
    """Read model_name, file_id and ``document`` from all collections, excluding marker rows."""
    collections_df = spark.read.schema(COLLECTIONS_SCHEMA).parquet(path)
    return collections_df.filter(col("document").isNotNull()).drop("collection")
