"""Read and write the canonical CSV snapshot: only the columns id, V1..V28, Amount and Class, in that order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from txscore.functions.numeric import nan_to_null
from txscore.schema import CANONICAL_COLUMNS, COLUMN_TO_FIELD, ID
from txscore.sources.tables import overwrite_writer


def write_snapshot(df: DataFrame, path: str) -> int:
    """Overwrite the snapshot at ``path`` and return the number of rows written."""
    df.select(canonical_csv_columns(df)).write.csv(path, mode="overwrite", header=True)
    columns = [name for name in CANONICAL_COLUMNS if name in df.columns]
    return read_snapshot(df.sparkSession, path, columns).count()


def write_delivery_snapshots(df: DataFrame, path: str, *, keep_others: bool) -> None:
    """Overwrite a snapshot partitioned by file_id. ``keep_others`` preserves partitions absent from the input."""
    writer = overwrite_writer(
        df.select("file_id", *canonical_csv_columns(df)),
        ["file_id"],
        keep_others=keep_others,
    )
    writer.csv(path, header=True)


def canonical_csv_columns(df: DataFrame) -> list[Column]:
    """Return the canonical columns in ``df``, in order and aliased to their CSV names. NaN becomes an empty cell."""
    dtypes = dict(df.dtypes)
    return [
        (nan_to_null(name) if dtypes[name] == "double" else col(name)).alias(
            COLUMN_TO_FIELD[name]
        )
        for name in CANONICAL_COLUMNS
        if name in dtypes
    ]


def read_snapshot(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = CANONICAL_COLUMNS,
    *,
    per_delivery: bool = False,
) -> DataFrame:
    """Read a snapshot, failing on a mismatched header or a malformed cell."""
    partition_cols = ["file_id"] if per_delivery else []
    fields = [
        f"{COLUMN_TO_FIELD[name]} {'bigint' if name == ID else 'double'}"
        for name in columns
    ]
    schema = ", ".join([*fields, *(f"{name} bigint" for name in partition_cols)])
    snapshot_df = spark.read.csv(
        path, schema=schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
    return snapshot_df.toDF(*columns, *partition_cols)
