"""Connected components by iterative graph contraction.

Each task contracts the edges in its partition. A node that appears in several tasks then connects their local roots,
and this much smaller edge set is the next iteration's graph. The first iteration runs without a shuffle, so the
edges of a high-degree node are contracted before any data is shuffled by node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    size,
    when,
    xxhash64,
)

from txscore.llm.corpus import CheckpointScope

EDGES_PER_BATCH = 1 << 19


def connected_components(edges: DataFrame, checkpoints: CheckpointScope) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest node id in that component."""
    edges = edges.toDF("one", "other")
    label_stack = []
    while True:
        local_roots = checkpoints.in_few_tasks(edges).mapInArrow(
            _contract_partition_edges, "node long, root long"
        )
        node_roots = checkpoints.store(
            local_roots.groupBy("node").agg(collect_set("root").alias("roots"))
        )
        label_stack.append(
            node_roots.select("node", array_min("roots").alias("component"))
        )
        multi_root_nodes = node_roots.filter(size("roots") > 1)
        if multi_root_nodes.isEmpty():
            break
        # Partition edges by a pseudorandom endpoint, reseeded each iteration, so even a path shrinks by a constant factor.
        src, dst = col("one"), col("other")
        partition_key = when(
            xxhash64(src, lit(len(label_stack))) < xxhash64(dst, lit(len(label_stack))),
            src,
        )
        edges = multi_root_nodes.select(
            array_min("roots").alias("one"), explode("roots").alias("other")
        )
        edges = edges.filter(src != dst).repartition(partition_key.otherwise(dst))
    labels = label_stack.pop()
    while label_stack:
        final_labels = labels.toDF("component", "final")
        labels = label_stack.pop().join(final_labels, "component", "left")
        labels = labels.select(
            "node", coalesce("final", "component").alias("component")
        )
    return checkpoints.store(labels)


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, node_indices = np.unique(np.concatenate((src, dst)), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def contract_edges(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        return pa.record_batch(
            list(local_connected_components(*endpoints)), ["node", "root"]
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_BATCH:
            yield contract_edges(buffer)
            buffer = []
    if buffer:
        yield contract_edges(buffer)
