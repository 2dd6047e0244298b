"""Store intermediate results in the cluster's shared checkpoint folder, where they survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from txscore.sources import files


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without the setting."""
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_root = tempfile.mkdtemp(prefix="txscore-")
        sc.setCheckpointDir(scratch_root)
    return scratch_root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root, for output with no configured location."""
    return files.ManagedFolder(spark, get_scratch_root(spark), prefix).path


class ScratchTable:
    """A DataFrame materialized as temporary Parquet files, deleted by ``remove`` or when the application exits."""

    def __init__(self, df: DataFrame) -> None:
        spark = df.sparkSession
        self._folder = files.ManagedFolder(spark, get_scratch_root(spark), "table")
        # Dictionary encoding rarely helps for feature values, and attempting it takes a third of the write time.
        df.write.option("parquet.enable.dictionary", False).parquet(self._folder.path)
        self._folder.remove_at_exit()
        self.frame = spark.read.schema(df.schema).parquet(self._folder.path)

    def remove(self) -> None:
        self._folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, for consumers that need column pruning or size statistics."""
    return ScratchTable(df).frame


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with few columns. This is cheaper than writing Parquet and preserves partitioning."""
    spark = df.sparkSession
    scratch_root = get_scratch_root(spark)
    if not (spark.sparkContext.getCheckpointDir() or "").startswith(
        files.qualify_path(spark, scratch_root)
    ):
        spark.sparkContext.setCheckpointDir(scratch_root)
    return df.checkpoint()
