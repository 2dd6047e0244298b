"""DataFrame helpers that optimise query execution without changing results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_entries,
    octet_length,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_LISTED_KEYS = 200
_SLOT_BYTES = 8


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from records. Using Arrow avoids Python workers and preserves size statistics."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a lookup table or grouped aggregate for a broadcast join if it is small enough.

    Spark estimates an aggregate to be as large as its source, and would then shuffle both sides of the join
    on a skewed key. This measures the DataFrame instead. If it is too large, it is returned unchanged for a
    shuffle join, where adaptive query execution splits the skewed partitions.
    """
    broadcast_df = broadcast_or_none(df, max_rows)
    return df if broadcast_df is None else broadcast_df


def broadcast_or_none(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Return the DataFrame with a broadcast hint, or None if it exceeds the row or byte limit.

    An executor estimates row sizes and nulls out rows past the byte limit, so oversized data is never collected.
    """
    cumulative_window = Window.partitionBy(spark_partition_id()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within_limit = (
        F.sum(_estimate_size_bytes(col("row"), df.schema)).over(cumulative_window)
        <= MAX_BROADCAST_BYTES
    )
    limited_df = df.limit(max_rows + 1).select(struct("*").alias("row"))
    rows = limited_df.select(when(within_limit, col("row")).alias("row")).toArrow()[
        "row"
    ]
    if len(rows) > max_rows or rows.null_count:
        return None
    return broadcast(
        df.sparkSession.createDataFrame(pa.table(rows.flatten(), df.columns), df.schema)
    )


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in memory: a fixed-size slot per scalar or array, plus any variable-length content."""
    zero = lit(0).cast("long")
    match kind:
        case StructType():
            return sum(
                (
                    _estimate_size_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                zero,
            )
        case ArrayType():
            content_bytes = aggregate(
                value,
                zero,
                lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
            )
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            return _estimate_size_bytes(map_entries(value), ArrayType(entry_type))
        case StringType() | BinaryType():
            content_bytes = octet_length(value)
        case _:
            return lit(_SLOT_BYTES)
    return coalesce(content_bytes, zero) + _SLOT_BYTES


def join_group_summary(
    rows: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-group summary to ``rows`` using null-safe equality on the join keys."""
    aliases = {name: f"summary_{name}" for name in join_keys}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(summary.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, name: str) -> DataFrame:
    """Semi join ``rows`` on one column to a DataFrame returned by ``broadcast_if_small``.

    A join has to scan every row, so small key sets use an IN filter instead, which lets Parquet skip row groups.
    """
    keys = [key for (key,) in keys_df.select(name).take(MAX_LISTED_KEYS + 1)]
    return (
        rows.join(keys_df, name, "left_semi")
        if len(keys) > MAX_LISTED_KEYS
        else rows.where(col(name).isin(keys))
    )


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as parsed text, evaluating it only once per row.

    Catalyst inlines a projected expression into every filter and lambda that uses it. It does not inline
    through a generator, so exploding a single-element array prevents re-evaluation.
    """
    return df.withColumn(name, explode(array(value)))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has fewer partitions. Larger scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks in one job overlap with the other jobs."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
