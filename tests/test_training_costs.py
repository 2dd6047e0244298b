"""Tests for the resource usage of a training pass: task overhead, data transfer and memory."""

import gc
import uuid
from collections import Counter
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql.functions import col, randn, rpad

from tests.builders import table
from txscore.models.passes import CachedRows, TrainingSet
from txscore.models.trees import new_leaves
from txscore.schema import FEATURES


def make_noisy_training_set(spark, n_rows):
    features_df = spark.range(n_rows, numPartitions=8).withColumns(
        {name: randn(99 * n) for n, name in enumerate(FEATURES)}
    )
    return TrainingSet.of(
        features_df.withColumn(
            "class_label", (col("v1") + randn(-99) > 1).cast("int")
        ).checkpoint()
    )


@pytest.fixture(scope="module")
def data(spark):
    return make_noisy_training_set(spark, 96_000)


@contextmanager
def traffic(spark):
    """Yield a counter of the bytes ``fetched`` and ``shuffled`` by jobs in the block, populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    byte_counts = Counter()
    sc.addJobTag(tag)
    try:
        yield byte_counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage in map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        byte_counts.update(
            fetched=stage.resultSize(), shuffled=stage.shuffleWriteBytes()
        )


def make_full_tree(rng, depth, n_bins):
    nodes = new_leaves(2 ** (depth + 1) - 1)
    splits = np.arange(2**depth - 1)
    nodes["feature"][splits] = rng.integers(len(FEATURES), size=len(splits))
    nodes["threshold"][splits] = rng.integers(n_bins, size=len(splits))
    nodes["low_child"][splits], nodes["high_child"][splits] = (
        2 * splits + 1,
        2 * splits + 2,
    )
    nodes["leaf_value"] = rng.normal(size=len(nodes))
    return nodes


def test_workers_freeze_module_objects_to_avoid_repeated_gc_scans(spark):
    cached = CachedRows(spark.range(1, numPartitions=1))
    freeze_counts = cached.sum(
        lambda batches: {0: np.array([float(gc.get_freeze_count()) for _ in batches])},
        1,
    )
    cached.close()
    assert freeze_counts[0] > 10_000


def test_tasks_receive_blocks_in_small_arrow_batches(spark):
    def get_batch_sizes(batches):
        return {0: np.array([float(batch.num_rows) for batch in batches])}

    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    cached = CachedRows(
        spark.range(40, numPartitions=1).select(
            rpad(col("id").cast("string"), 1 << 20, "x")
        )
    )
    summed = cached.sum(get_batch_sizes, 40)[0]
    reduced = np.frombuffer(
        cached.reduce(get_batch_sizes, lambda _, total: total, {0: 40})[0]
    )
    cached.close()
    assert summed.sum() == reduced.sum() == 40
    assert max(*summed, *reduced) <= 5
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )
