"""Exact top-k inner-product search as a Voronoi kNN join (Lu et al., VLDB 2012).

1. Assign data rows and queries to the cell of their nearest pivot.
2. Summarise each cell by the rows closest to its pivot. Their scores give each query a lower bound on its k-th best
   score, which in turn gives each query cell a search radius around its pivot that contains all of its results.
3. Combine neighbouring cells into query groups. Replicate a data row only to groups with a cell whose radius covers it.
4. Search each group against slices of its candidate rows, then merge the per-slice results.

Skewed cells are split across several groups and slices, so task size is bounded regardless of the data distribution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from txscore.frames import broadcast_if_small
from txscore.llm.arrays import to_list_array, counts_to_offsets, concat_ranges
from txscore.llm.corpus import CheckpointScope
from txscore.llm.voronoi import (
    NO_SCORE,
    DISTANCE_TOLERANCE,
    QuantizedVectorSpace,
    order_by_nearest_neighbour,
    distances,
    kth_highest,
)
from txscore.sources.scratch import materialize

# Size limits for the broadcast pivots and cell summaries.
MAX_PIVOTS = 2048
MAX_SUMMARY_BYTES = 32 << 20
_PRODUCTS_PER_BATCH = 1 << 21
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    queries_per_group: int = 4096,
    rows_per_slice: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id, ties go to the smaller
    id, and fewer than ``k`` rows are returned if there are too few candidates. Shorter vectors are zero-padded.
    Vectors are dropped if they are null, contain a null, or have a norm of at least 2^31, which could overflow a score.
    Duplicate ids are resolved by keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with CheckpointScope() as checkpoints:
        data, queries = checkpoints.store(_prepare_vectors(data)), checkpoints.store(
            _prepare_vectors(queries)
        )
        n_rows, dimension, max_squared_norm = data.agg(
            count("*"), F.max(size("vector")), F.max("square")
        ).first()
        if not n_rows:
            return data.sparkSession.createDataFrame(
                [], "query_id long, rank int, vec_id long, score long"
            )
        space = QuantizedVectorSpace(dimension, math.sqrt(max(max_squared_norm, 1)))
        index = _PivotIndex(space, _choose_pivots(data, space, n_rows, k), k)

        queries = queries.select(
            "vec_id", F.slice("vector", 1, dimension).alias("vector")
        )
        queries = checkpoints.store(index.with_bounds(queries, index.summaries(data)))
        queries, routed_data = index.in_groups(queries, data, queries_per_group)
        tiles = _cogroup_tiles(queries, checkpoints.store(routed_data), rows_per_slice)
        matches = tiles.applyInArrow(
            lambda query_table, data_table: _search_tile(
                query_table, data_table, space, k
            ),
            _RESULT_SCHEMA,
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return materialize(
            matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                col("rank") <= k
            )
        )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        typed.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("square", squared_norm)
    )


def _choose_pivots(
    data: DataFrame, space: QuantizedVectorSpace, n_rows: int, k: int
) -> Broadcast:
    """Sample pivots by id hash and broadcast them. The choice of pivots does not affect the search results."""
    pivot_budget = MAX_SUMMARY_BYTES // (8 * (space.dimension + 1) * (k + 1))
    n_pivots = max(min(math.isqrt(n_rows), MAX_PIVOTS, pivot_budget), 1)
    sample = (
        data.orderBy(xxhash64("vec_id"))
        .limit(n_pivots)
        .select("vector")
        .toArrow()["vector"]
    )
    return data.sparkSession.sparkContext.broadcast(
        order_by_nearest_neighbour(space.data_points(space.matrix(sample)))
    )


@dataclass(frozen=True)
class _PivotIndex:
    sphere: QuantizedVectorSpace
    pivots: Broadcast
    k: int

    def summaries(self, data: DataFrame) -> Broadcast:
        """Broadcast the ids and vectors of each cell's most central rows: k + 1, as one may be the query itself."""

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, vectors in self._blocks(batches, len(self.pivots.value)):
                pivot_distances = distances(
                    self.sphere.data_points(vectors), self.pivots.value
                )
                yield _append_columns(
                    batch,
                    cell=pivot_distances.argmin(axis=1),
                    distance=pivot_distances.min(axis=1),
                )

        assigned = data.drop("square").mapInArrow(
            assign_cells, "vec_id long, vector array<long>, cell long, distance double"
        )
        distance_rank = row_number().over(
            Window.partitionBy("cell").orderBy("distance", "vec_id")
        )
        nearest = (
            assigned.withColumn("depth", distance_rank)
            .filter(col("depth") <= self.k + 1)
            .toArrow()
        )
        summary = nearest["vec_id"].to_numpy(), self.sphere.matrix(nearest["vector"])
        return data.sparkSession.sparkContext.broadcast(summary)

    def with_bounds(self, queries: DataFrame, summaries: Broadcast) -> DataFrame:
        """Add each query's ``cell``, score lower bound (``floor``) and search radius around the pivot (``reach``)."""

        def compute_bounds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summary_ids, summary_vectors = summaries.value
            for batch, vectors in self._blocks(
                batches, len(summary_vectors) + len(self.pivots.value)
            ):
                scores = self.sphere.scores(vectors, summary_vectors)
                scores[batch["vec_id"].to_numpy()[:, None] == summary_ids] = NO_SCORE
                lower_bounds = kth_highest(scores, self.k)
                pivot_distances = distances(
                    self.sphere.query_points(vectors), self.pivots.value
                )
                radii = (
                    pivot_distances.min(axis=1)
                    + self.sphere.distances_at(vectors, lower_bounds)
                    + DISTANCE_TOLERANCE
                )
                yield _append_columns(
                    batch,
                    cell=pivot_distances.argmin(axis=1),
                    floor=lower_bounds,
                    reach=radii,
                )

        return queries.mapInArrow(
            compute_bounds,
            "vec_id long, vector array<long>, cell long, floor long, reach double",
        )

    def in_groups(
        self, queries: DataFrame, data: DataFrame, queries_per_group: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the queries with their ``group``, and the data rows with the ``groups`` to replicate them to.

        Queries are ordered by cell, following the pivots' nearest-neighbour order, and split into similar-sized groups.
        """
        cell_stats = queries.groupBy("cell").agg(
            count("*").alias("size"), F.max("reach").alias("reach")
        )
        cell_stats = cell_stats.toArrow().sort_by("cell")
        cells = cell_stats["cell"].to_numpy()
        radii = cell_stats["reach"].to_numpy()
        offsets = counts_to_offsets(cell_stats["size"].to_numpy())
        group_starts = offsets[:-1] // queries_per_group
        group_ends = (offsets[1:] - 1) // queries_per_group + 1

        def route_to_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, vectors in self._blocks(batches, len(cells)):
                row_idx, cell_idx = np.nonzero(
                    distances(
                        self.sphere.data_points(vectors), self.pivots.value[cells]
                    )
                    <= radii
                )
                # A cell may start in the group where the previous one ends; avoid emitting that group twice.
                previous_ends = np.where(
                    np.diff(row_idx, prepend=-1) == 0,
                    np.roll(group_ends[cell_idx], 1),
                    0,
                )
                starts = np.maximum(group_starts[cell_idx], previous_ends)
                counts = group_ends[cell_idx] - starts
                row_offsets = counts_to_offsets(counts)[
                    np.searchsorted(row_idx, np.arange(len(batch) + 1))
                ]
                yield _append_columns(
                    batch,
                    groups=to_list_array(row_offsets, concat_ranges(starts, counts)),
                )

        # Safe to broadcast: at most one row per pivot.
        cell_layout = queries.sparkSession.createDataFrame(
            cell_stats.drop_columns("reach").append_column("first", [offsets[:-1]])
        )
        group = floor(
            (col("first") + pmod(xxhash64("vec_id"), col("size"))) / queries_per_group
        )
        grouped_queries = queries.join(broadcast(cell_layout), "cell").select(
            "vec_id", "vector", "floor", group.alias("group")
        )
        return grouped_queries, data.drop("square").mapInArrow(
            route_to_groups, "vec_id long, vector array<long>, groups array<long>"
        )

    def _blocks(
        self, batches: Iterator[pa.RecordBatch], comparisons_per_row: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        block_size = max(
            _PRODUCTS_PER_BATCH // (comparisons_per_row + self.sphere.dimension + 1), 1
        )
        for batch in batches:
            for start in range(0, len(batch), block_size):
                block = batch.slice(start, block_size)
                yield block, self.sphere.matrix(block["vector"])


def _cogroup_tiles(queries: DataFrame, routed_data: DataFrame, rows_per_slice: int):
    """Cogroup each group's queries with each slice of its candidate rows."""
    candidates = routed_data.select(
        "vec_id", "vector", explode("groups").alias("group")
    )
    slice_counts = broadcast_if_small(
        candidates.groupBy("group").agg(
            ceil(count("*") / rows_per_slice).alias("n_slices")
        )
    )
    tile_queries = queries.join(slice_counts, "group").withColumn(
        "slice", explode(sequence(lit(0), col("n_slices") - 1))
    )
    tile_data = candidates.join(slice_counts, "group").withColumn(
        "slice", pmod(xxhash64("vec_id"), col("n_slices"))
    )
    return (
        tile_queries.drop("n_slices")
        .groupBy("group", "slice")
        .cogroup(tile_data.drop("n_slices").groupBy("group", "slice"))
    )


def _search_tile(
    query_table: pa.Table, data_table: pa.Table, space: QuantizedVectorSpace, k: int
) -> pa.Table:
    data_table = data_table.sort_by("vec_id")
    data_ids = data_table["vec_id"].to_numpy()
    data_vectors = space.matrix(data_table["vector"])
    batch_size = max(_PRODUCTS_PER_BATCH // (len(data_ids) + 1), 1)
    results = [np.empty((3, 0), np.int64)]
    for batch in query_table.to_batches(batch_size):
        query_ids = batch["vec_id"].to_numpy()
        scores = space.scores(space.matrix(batch["vector"]), data_vectors)
        scores[query_ids[:, None] == data_ids] = NO_SCORE
        threshold = np.maximum(kth_highest(scores, k), batch["floor"].to_numpy()).clip(
            NO_SCORE + 1
        )[:, None]
        is_above = scores > threshold
        is_tied = scores == threshold
        query_idx, data_idx = np.nonzero(
            is_above
            | is_tied
            & (is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True))
        )
        results.append(
            np.stack(
                (query_ids[query_idx], data_ids[data_idx], scores[query_idx, data_idx])
            )
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)
