"""Shared utilities for both trainers: the training set and distributed array aggregation over its rows."""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    expr,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from txscore.models.saved import Scaler
from txscore.operators.features import feature_vector
from txscore.operators.scaling import SCALED_AMOUNT, scaled_amount, scaler_statistics
from txscore.schema import LABEL
from txscore.session import settings_applied
from txscore.sources.scratch import checkpoint

MIN_ROWS_PER_TASK = 16_000
FAN_IN = 32
MAX_FETCHED_BYTES = 256 << 20
VALUES_PER_REDUCER = 250_000
UPDATES_PER_CHECKPOINT = 8
PASS_SETTINGS = {
    # Each pass has a fixed plan, and adaptive replanning between stages takes as long as a short stage.
    "spark.sql.adaptive.enabled": "false",
    # Each row is a whole block or histogram, so the default row limit would put a partition in one batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
SUMS_SCHEMA = StructType().add("key", "long").add("value", "binary")
ROUTED_SCHEMA = StructType(list(SUMS_SCHEMA)).add("reducer", "integer")

Batches = Iterator[pa.RecordBatch]
PartitionAggregator = Callable[[Batches], Mapping[int, np.ndarray]]


@dataclass(frozen=True)
class TrainingSet:
    """Training data. ``rows`` holds class_label and ``features``, with the amount standardised by ``scaler``."""

    rows: DataFrame
    scaler: Scaler
    n_rows: int
    n_fraud: int

    @classmethod
    def of(cls, valid_df: DataFrame, scaler: Scaler | None = None) -> TrainingSet:
        """Build a training set from rows already scaled by ``scaler``, or fit and apply a scaler if none is given."""
        stats = compute_training_stats(valid_df).first()
        if scaler is None:
            scaler = Scaler(stats.amount_mean, stats.amount_scale)
            valid_df = valid_df.withColumn(
                SCALED_AMOUNT, scaled_amount(scaler.amount_mean, scaler.amount_scale)
            )
        df = valid_df.select(feature_vector(SCALED_AMOUNT), LABEL)
        return cls(
            repartition_for_training(df, stats.n_rows, stats.n_splits),
            scaler,
            stats.n_rows,
            stats.n_fraud,
        )

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.n_fraud < self.n_rows


def prior_margin(n_rows: int, n_fraud: int) -> float:
    """Return the prior log odds of fraud, smoothed to stay finite when only one class is present."""
    return math.log((n_fraud + 0.5) / (n_rows - n_fraud + 0.5))


def compute_training_stats(valid_df: DataFrame, *by: str) -> DataFrame:
    """Compute the row count, fraud count, approximate input split count and amount scaler statistics per group."""
    return (
        valid_df.withColumn("split", spark_partition_id())
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            count_if(col(LABEL) == 1).alias("n_fraud"),
            approx_count_distinct("split", 0.15).alias("n_splits"),
            *scaler_statistics(),
        )
    )


def repartition_for_training(df: DataFrame, n_rows: int, n_splits: int) -> DataFrame:
    """Match a small table's partition count to its size and the available cores. Large tables keep their splits."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(1, min(cores, n_rows // MIN_ROWS_PER_TASK))
    if 2 * n_splits <= n_tasks:
        return df.repartition(n_tasks)
    return df.coalesce(n_tasks) if n_tasks < cores else df


def group_indices_by_code(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a (code, indices) pair for each distinct code in a batch."""
    order = np.argsort(codes, kind="stable")
    unique_codes, starts = np.unique(codes[order], return_index=True)
    return zip(unique_codes.tolist(), np.split(order, starts[1:]))


def partition_by_cost(costs: Mapping[int, float], n_partitions: int) -> list[list[int]]:
    """Balance keys across partitions by assigning each, in descending cost order, to the least loaded one."""
    partitions = [[] for _ in range(n_partitions)]
    loads = np.zeros(n_partitions)
    for key in sorted(costs, key=costs.get, reverse=True):
        least_loaded = loads.argmin()
        partitions[least_loaded].append(key)
        loads[least_loaded] += costs[key]
    return partitions


class CachedRows:
    """A DataFrame cached on the executors between training passes. Spark recomputes any lost partition."""

    def __init__(self, df: DataFrame) -> None:
        self._frame = _cache_blocks(df)
        self._outdated = []
        self._n_updates = 0
        self._n_partitions = self._frame.rdd.getNumPartitions()

    def close(self) -> None:
        self._outdated.append(self._frame)
        self._drop_outdated()

    def update(self, transform: Callable[[Batches], Batches]) -> None:
        """Transform each partition without a shuffle. Periodic checkpoints limit recomputation of lost partitions."""
        updated_df, self._n_updates = (
            self._frame.mapInArrow(transform, self._frame.schema),
            self._n_updates + 1,
        )
        self._outdated.append(self._frame)
        with settings_applied(updated_df.sparkSession, PASS_SETTINGS):
            self._frame = _cache_blocks(
                updated_df
                if self._n_updates % UPDATES_PER_CHECKPOINT
                else checkpoint(updated_df)
            )

    def sum(
        self, aggregate: PartitionAggregator, max_values: int, dtype: type = float
    ) -> dict[int, np.ndarray]:
        """Sum the per-partition arrays from ``aggregate`` by key. ``max_values`` bounds the size across all keys.

        Executors merge ``FAN_IN`` partial sums at a time until the result is small enough to collect to the driver.
        """
        max_partials = np.clip(
            MAX_FETCHED_BYTES // (max_values * np.dtype(dtype).itemsize), 1, FAN_IN
        )
        sums = self._partial_sums(aggregate, {}, max_partials, dtype)
        with settings_applied(sums.sparkSession, PASS_SETTINGS):
            totals = _sum_by_key(sums.toArrow().to_batches(), dtype)
        self._drop_outdated()
        return totals

    def reduce(
        self,
        aggregate: PartitionAggregator,
        finalise: Callable[[int, np.ndarray], np.ndarray],
        sizes: Mapping[int, int],
        dtype: type = float,
        unit: float | None = None,
    ) -> dict[int, bytes]:
        """Aggregate like ``sum``, but apply ``finalise`` to each total on the executors and collect only its output.

        ``sizes`` gives each key's array length and is used to balance keys across reducers. If all values are
        multiples of ``unit``, fixed-point encoding roughly halves the shuffle size.
        """

        def reduce_partition(batches: Batches) -> Batches:
            _freeze_worker_gc()
            if totals := _sum_by_key(batches, dtype, unit):
                results = [
                    finalise(key, total).tobytes() for key, total in totals.items()
                ]
                yield pa.record_batch({"key": list(totals), "value": results})

        cores = self._frame.sparkSession.sparkContext.defaultParallelism
        n_reducers = min(
            cores, len(sizes), math.ceil(sum(sizes.values()) / VALUES_PER_REDUCER)
        )
        reducers = {
            key: index
            for index, keys in enumerate(partition_by_cost(sizes, n_reducers))
            for key in keys
        }
        routed_df = self._partial_sums(
            aggregate, reducers, FAN_IN, dtype, unit
        ).repartitionById(n_reducers, "reducer")
        with settings_applied(routed_df.sparkSession, PASS_SETTINGS):
            results = dict(
                routed_df.mapInArrow(reduce_partition, SUMS_SCHEMA).collect()
            )
        self._drop_outdated()
        return results

    def _partial_sums(
        self,
        aggregate: PartitionAggregator,
        reducers: Mapping[int, int],
        max_partials: int,
        dtype: type,
        unit: float | None = None,
    ) -> DataFrame:
        """Tree-aggregate to at most ``max_partials`` partial sums per key, tagged with the ``reducer`` ID, if any."""

        def aggregate_partition(batches: Batches) -> Batches:
            _freeze_worker_gc()
            if totals := aggregate(batches):
                reducer_ids = pa.array(map(reducers.get, totals), pa.int32())
                values = [_encode_sparse(total, unit) for total in totals.values()]
                yield pa.record_batch(
                    {"key": list(totals), "value": values, "reducer": reducer_ids}
                )

        def merge_partials(partials: pa.Table) -> pa.Table:
            (total,) = _sum_by_key(partials.to_batches(), dtype, unit).values()
            return partials[:1].set_column(1, "value", [[_encode_sparse(total, unit)]])

        sums = self._frame.mapInArrow(aggregate_partition, ROUTED_SCHEMA)
        branch_expr = "spark_partition_id()"
        n_branches = self._n_partitions
        while n_branches > max_partials:
            branches = sums.withColumn("branch", expr(f"{branch_expr} div {FAN_IN}"))
            sums = branches.groupBy("key", "branch").applyInArrow(
                merge_partials, branches.schema
            )
            branch_expr = "branch"
            n_branches = math.ceil(n_branches / FAN_IN)
        return sums

    def _drop_outdated(self) -> None:
        while self._outdated:
            self._outdated.pop().unpersist()


def _cache_blocks(df: DataFrame) -> DataFrame:
    """Persist with a much smaller batch size than the default, because each row holds a block of transactions."""
    with settings_applied(
        df.sparkSession, {"spark.sql.inMemoryColumnarStorage.batchSize": "8"}
    ):
        return df.persist()


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded modules from garbage collection, once per Python worker.

    Workers run garbage collection after every task, and scanning the modules takes longer than a short task.
    """
    gc.collect()
    gc.freeze()


def _encode_sparse(array: np.ndarray, unit: float | None) -> bytes:
    """Encode an array as its size, its non-zero values and a bitmap. Histograms of deep trees are mostly zeros."""
    is_nonzero = array.ravel() != 0
    values = array.ravel()[is_nonzero]
    return b"".join(
        (
            array.size.to_bytes(8),
            _encode_fixed_point(values, unit) if unit else values,
            np.packbits(is_nonzero),
        )
    )


def _encode_fixed_point(values: np.ndarray, unit: float) -> np.ndarray:
    """Encode as multiples of ``unit``: low 32-bit words, then high words, whose zeros compress well in a shuffle."""
    quantised = (values.view(float) / unit).astype(np.int64)
    low = quantised.astype(np.int32)
    return np.concatenate((low, (quantised - low) >> 32), dtype=np.int32)


def _decode_fixed_point(encoded: np.ndarray, unit: float) -> np.ndarray:
    low, high = np.split(encoded.view(np.int32), 2)
    return (low + high * 2.0**32) * unit


def _sum_by_key(
    batches: Iterable[pa.RecordBatch], dtype: type, unit: float | None = None
) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for key, payload in zip(batch["key"].to_pylist(), batch["value"]):
            packed = np.frombuffer(payload.as_py(), np.uint8)
            size = int.from_bytes(packed[:8])
            values, bitmap = np.split(packed[8:], [-size // 8])
            if unit:
                values = _decode_fixed_point(values, unit)
            if key not in totals:
                totals[key] = np.zeros(size, dtype)
            np.add.at(
                totals[key],
                np.flatnonzero(np.unpackbits(bitmap).view(bool)),
                values.view(dtype),
            )
    return totals
