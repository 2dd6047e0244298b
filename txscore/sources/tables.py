"""Schemas and readers for the warehouse input tables, and generic writers for the library's output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count_if

from txscore.functions.times import JSON_WRITE_OPTIONS
from txscore.schema import REQUIRED_COLUMNS
from txscore.sources import files

SAVED_MODEL_SCHEMA = (
    "model_family string, amount_mean double, amount_scale double, intercept double, weights array<double>, "
    "trees array<array<struct<feature:int,threshold:double,low_child:int,high_child:int,leaf_value:double>>>"
)

SCHEMAS = {
    "card_txns": (
        f"id bigint, {', '.join(f'{name} double' for name in REQUIRED_COLUMNS)}, "
        "model_name string, booked_at timestamp"
    ),
    "csv_files": "file_id bigint, file_name string, model_name string, header_line string, delivered_at timestamp",
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "score_requests": "request_id bigint, model_name string, received_at timestamp, payload string",
    "holdout_scores": (
        "txn_id bigint, model_name string, model_family string, class_label int, prediction int, "
        "score double, scored_at timestamp"
    ),
    "tracking_runs": (
        "run_id string, parent_run_id string, model_name string, kind string, model_family string, "
        "trial_no int, status string, started_at timestamp"
    ),
    "run_params": "run_id string, param string, param_value string",
    "run_metrics": "run_id string, metric string, metric_value double, logged_at timestamp",
    "tuning_reports": (
        "report_id bigint, model_name string, written_at timestamp, requested array<string>, body string"
    ),
    "train_manifests": (
        "manifest_id bigint, model_name string, written_at timestamp, gate_metric string, min_delta double, "
        "body string"
    ),
    "model_versions": (
        "model_name string, version_no bigint, stage string, run_id string, model_uri string, "
        f"created_at timestamp, promoted_at timestamp, {SAVED_MODEL_SCHEMA}"
    ),
    "saved_models": f"model_uri string, saved_at timestamp, {SAVED_MODEL_SCHEMA}",
}


def read_table(spark: SparkSession, tables_path: str, table_name: str) -> DataFrame:
    """Read ``<tables_path>/<table_name>.parquet`` (a file or a folder) with its declared schema."""
    return read_as(spark, f"{tables_path}/{table_name}.parquet", table_name)


def read_raw_table(spark: SparkSession, tables_path: str, table_name: str) -> DataFrame:
    """Read a table with its stored schema, for jobs that validate its columns."""
    return spark.read.parquet(f"{tables_path}/{table_name}.parquet")


def read_as(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read any Parquet path with the schema of the warehouse table named by ``layout``."""
    return spark.read.schema(SCHEMAS[layout]).parquet(path)


def overwrite_writer(
    df: DataFrame, partition_by: Sequence[str] = (), *, keep_others: bool = False
) -> DataFrameWriter:
    """Return a writer that overwrites the whole target or, with ``keep_others``, only the partitions in ``df``."""
    writer = df.write.mode("overwrite").partitionBy(*partition_by)
    return writer.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )


def observe_counts(
    df: DataFrame, **conditions: Column
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame to write and an Observation that counts the written rows matching each condition.

    In Spark 4.1, a session that has used an Observation is no longer serializable, which breaks its MLlib models.
    The write therefore runs in a cloned session with the same configuration.
    """
    spark, counts = df.sparkSession, Observation()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    cloned_df = DataFrame(
        dataset_class.ofRows(
            spark._jsparkSession.cloneSession(), df._jdf.logicalPlan()
        ),
        spark,
    )
    return (
        cloned_df.observe(
            counts, *(count_if(cond).alias(name) for name, cond in conditions.items())
        ),
        counts,
    )


def store_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    overwrite_writer(df, partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def store_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with JSON Lines and read it back."""
    overwrite_writer(df).options(**JSON_WRITE_OPTIONS).json(path)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def append_new_rows(df: DataFrame, path: str, key_col: str) -> DataFrame:
    """Append rows whose ``key_col`` value is not yet in the Parquet table at ``path``, and return the full table."""
    spark = df.sparkSession
    reader = spark.read.schema(df.schema)
    if files.exists(spark, path):
        df = df.join(reader.parquet(path), key_col, "left_anti")
    df.write.parquet(path, mode="append")
    return reader.parquet(path)
