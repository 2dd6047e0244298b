"""Bin-pack document pieces into training sequences, minimising their number with an island-model genetic algorithm.

The search runs on the piece-length histogram of the whole corpus, so no capacity is wasted at shard boundaries.
Each island is a task that evolves its own population; between epochs, a shuffle migrates each island's best packing to
its neighbour. The final packing defines slots for each length, and the n-th piece of a length takes the n-th slot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    struct,
    when,
)

from txscore.frames import broadcast_if_small, create_local_df
from txscore.llm import bin_genetics as genetics
from txscore.llm.bin_genetics import ItemCounts, Packing
from txscore.llm.corpus import CheckpointScope
from txscore.operators.ordering import running_sums

_POPULATION_SCHEMA = "island int, n_bins long, fill_cost double, bins array<array<long>>, counts array<long>"


@dataclass(frozen=True)
class IslandConfig:
    """Genetic algorithm settings. Each island runs up to ``children`` crossover and mutation steps per epoch."""

    count: int = 4
    population: int = 6
    epochs: int = 3
    children: int = 30
    seed: int = 0


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    order: Sequence[str] = ("doc_id", "piece"),
    config: IslandConfig = IslandConfig(),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` so that sequences have no gaps and fit within ``capacity``.

    Rows need a ``length``; a null or a value outside 1 to ``capacity`` cannot be packed and raises ``ValueError``.
    Equal-length pieces are assigned by the ``order`` columns, and duplicate rows each get their own slot. Existing
    ``sequence_id`` and ``offset`` columns are replaced. The result never has more sequences than best-fit decreasing.
    """
    spark = pieces.sparkSession
    with CheckpointScope() as checkpoints:
        keys = col("length").cast("long").alias("length"), struct(*order).alias("order")
        keyed_pieces = checkpoints.store(
            pieces.select(*keys, struct("*").alias("given"))
        )
        valid_length = when(col("length").between(1, capacity), col("length"))
        length_counts = Counter(
            dict(keyed_pieces.groupBy(valid_length).count().collect())
        )
        if None in length_counts:
            raise ValueError(
                f"{length_counts[None]} pieces have no length between 1 and {capacity}"
            )
        ranked = running_sums(
            keyed_pieces.withColumn("pieces", lit(1)), ["length"], ["order"], ["pieces"]
        )

    schema = "length long, first_rank long, n_places long, first_sequence long, per_sequence long, first_offset long"
    slot_ranges = create_local_df(
        spark, _places(evolve_packing(spark, length_counts, capacity, config)), schema
    )
    assigned = (
        ranked.join(broadcast_if_small(slot_ranges), "length")
        .withColumn("place", col("running_pieces") - 1 - col("first_rank"))
        .filter(col("place").between(0, col("n_places") - 1))
    )
    result = col("given").withField(
        "sequence_id", expr("first_sequence + place div per_sequence")
    )
    result = result.withField(
        "offset", expr("first_offset + place % per_sequence * length")
    )
    return assigned.select(result.alias("result")).select("result.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            expr("pieces.doc_id doc_ids"),
            expr("pieces.offset offsets"),
        )
    )


def evolve_packing(
    spark: SparkSession,
    length_counts: ItemCounts,
    capacity: int,
    config: IslandConfig = IslandConfig(),
) -> Packing:
    """Run the genetic algorithm on a histogram of item lengths and return the best packing across all islands."""
    initial_rows = ({"island": island_id} for island_id in range(config.count))
    individuals = create_local_df(spark, initial_rows, _POPULATION_SCHEMA)
    for epoch in range(max(config.epochs, 1)):
        # Islands have few rows but are compute-heavy, so each gets its own partition and is never coalesced.
        by_island = individuals.repartitionById(config.count, "island").groupBy(
            "island"
        )
        individuals = by_island.applyInArrow(
            _make_epoch_fn(epoch, length_counts, capacity, config), _POPULATION_SCHEMA
        )
    return _decode_packing(
        individuals.orderBy("n_bins", "fill_cost", "bins", "counts").first().asDict()
    )


def _make_epoch_fn(
    epoch: int, length_counts: ItemCounts, capacity: int, config: IslandConfig
):
    def evolve_island(individuals: pa.Table) -> pa.Table:
        island_id = individuals["island"][0].as_py()
        rng = np.random.default_rng([config.seed, epoch, island_id])
        if epoch == 0:
            packings = [
                genetics.exact_fit(length_counts, capacity, rng)
                for _ in range(config.population - 1)
            ]
            packings.append(genetics.best_fit(Counter(), length_counts, capacity))
        else:
            packings = sorted(
                map(_decode_packing, individuals.to_pylist()),
                key=lambda packing: list(packing.items()),
            )
        # Deduplicate by cost so that copies of one packing cannot dominate the population.
        population = {genetics.packing_cost(packing): packing for packing in packings}
        for _ in range(config.children):
            best_costs = sorted(population)[: config.population]
            if best_costs[0][0] <= genetics.bin_count_lower_bound(
                length_counts, capacity
            ):
                break
            parent_a, parent_b = (
                population[best_costs[min(rng.integers(len(best_costs), size=2))]]
                for _ in range(2)
            )
            child = genetics.crossover(parent_a, parent_b, capacity, rng)
            offspring = child, genetics.mutate(child, capacity, rng)
            population = {cost: population[cost] for cost in best_costs} | {
                genetics.packing_cost(packing): packing for packing in offspring
            }
        best_costs = sorted(population)[: config.population]
        assignments = [(island_id, cost) for cost in best_costs] + [
            ((island_id + 1) % config.count, best_costs[0])
        ]
        return _encode_population(
            [(destination, cost, population[cost]) for destination, cost in assignments]
        )

    return evolve_island


def _encode_population(
    individuals: list[tuple[int, tuple[int, int], Packing]],
) -> pa.Table:
    island_ids, costs, packings = zip(*individuals)
    int_list_type = pa.list_(pa.int64())
    return pa.table(
        {
            "island": pa.array(island_ids, pa.int32()),
            "n_bins": [n_bins for n_bins, _ in costs],
            "fill_cost": [float(fill_cost) for _, fill_cost in costs],
            "bins": pa.array(
                [list(packing) for packing in packings], pa.list_(int_list_type)
            ),
            "counts": pa.array(
                [list(packing.values()) for packing in packings], int_list_type
            ),
        }
    )


def _decode_packing(individual: dict) -> Packing:
    return Counter(dict(zip(map(tuple, individual["bins"]), individual["counts"])))


def _places(packing: Packing) -> Iterator[dict]:
    """Yield a slot range for each length in each bin pattern, giving the ranks of the pieces assigned to it."""
    next_rank, first_sequence = Counter(), 0
    for lengths, n_bins in sorted(packing.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "n_places": n_bins * per_sequence,
                "first_sequence": first_sequence,
                "per_sequence": per_sequence,
                "first_offset": offset,
            }
            next_rank[length] += n_bins * per_sequence
            offset += length * per_sequence
        first_sequence += n_bins
