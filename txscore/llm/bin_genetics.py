"""Operators of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each gene is a bin. Items of equal length are interchangeable, so a bin is a tuple of item lengths and a packing maps
each distinct bin to its count. A packing's size therefore depends on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Bin = tuple[int, ...]
Packing = Counter[Bin]
ItemCounts = Counter[int]


def packing_cost(packing: Packing) -> tuple[int, int]:
    """Return the bin count and a tie-breaker that favours uneven fills, which are closer to freeing a bin."""
    return packing.total(), -sum(
        count * sum(lengths) ** 2 for lengths, count in packing.items()
    )


def bin_count_lower_bound(items: ItemCounts, capacity: int) -> int:
    volume_bound = -(
        -sum(length * count for length, count in items.items()) // capacity
    )
    return max(
        volume_bound,
        sum(count for length, count in items.items() if 2 * length > capacity),
    )


def best_fit(packing: Packing, items: ItemCounts, capacity: int) -> Packing:
    """Add items using best-fit decreasing: longest first, each into the fullest bin it fits in."""
    bins = sorted(
        (capacity - sum(lengths), lengths, count) for lengths, count in packing.items()
    )
    for length, remaining in sorted(items.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(bins, (length,))
            free_space, lengths, count = (
                bins.pop(best_idx)
                if best_idx < len(bins)
                else (capacity, (), remaining)
            )
            per_bin = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_bin)
            insort(
                bins,
                (
                    free_space - per_bin * length,
                    _make_bin(lengths + (length,) * per_bin),
                    n_filled,
                ),
            )
            if lengths and n_filled < count:
                insort(bins, (free_space, lengths, count - n_filled))
            remaining -= n_filled * per_bin
    result = Counter()
    for _, lengths, count in bins:
        result[lengths] += count
    return result


def exact_fit(items: ItemCounts, capacity: int, rng: np.random.Generator) -> Packing:
    """Pack one bin at a time, longest item first, completing each with an exactly fitting item or pair if possible.

    This produces many full bins for crossover to propagate, and its random choices diversify the population.
    """
    available = np.zeros(capacity + 1, np.int64)
    available[list(items)] = list(items.values())
    packing = Counter()
    while available.any():
        remaining = available.copy()
        lengths = []
        free_space = capacity
        while (fitting := np.flatnonzero(remaining[: free_space + 1])).size:
            length = fitting[-1]
            if lengths and length != free_space:
                pair_counts = np.minimum(
                    remaining[fitting], remaining[free_space - fitting]
                ) // np.where(2 * fitting == free_space, 2, 1)
                if pair_counts.any():
                    length = fitting[
                        np.argmax(pair_counts * rng.uniform(0.5, 1, len(pair_counts)))
                    ]
            lengths.append(int(length))
            remaining[length] -= 1
            free_space -= length
        used = available - remaining
        count = int((available[lengths] // used[lengths]).min())
        packing[_make_bin(lengths)] += count
        available -= count * used
    return packing


def crossover(
    recipient: Packing, donor: Packing, capacity: int, rng: np.random.Generator
) -> Packing:
    """Inject well-filled donor bins, remove recipient bins with the same items, and best-fit the displaced items."""
    donor_only = sorted((donor - recipient).items(), key=lambda gene: -sum(gene[0]))
    if not donor_only:
        return recipient
    well_filled = [
        gene
        for gene in donor_only
        if sum(gene[0]) >= sum(donor_only[len(donor_only) // 2][0])
    ]
    injected = Counter(dict(_sample_genes(well_filled, rng)))
    duplicates = _count_items(injected)
    retained = Counter()
    displaced = Counter()
    for lengths, count in sorted(recipient.items(), key=lambda gene: sum(gene[0])):
        if not duplicates.keys().isdisjoint(lengths):
            bin_items = Counter(lengths)
            n_removed_bins = min(
                count,
                max(-(-duplicates[length] // n) for length, n in bin_items.items()),
            )
            count -= n_removed_bins
            for length, n in bin_items.items():
                n_dropped_items = min(duplicates[length], n * n_removed_bins)
                duplicates[length] -= n_dropped_items
                displaced[length] += n * n_removed_bins - n_dropped_items
        if count:
            retained[lengths] = count
    return best_fit(retained + injected, displaced, capacity)


def mutate(packing: Packing, capacity: int, rng: np.random.Generator) -> Packing:
    """Remove a random sample of underfilled bins and a random sample of all bins, then repack their items."""
    genes = list(packing.items())
    underfilled = [gene for gene in genes if sum(gene[0]) < capacity]
    removed = Counter(dict(_sample_genes(underfilled, rng) + _sample_genes(genes, rng)))
    return packing - removed + exact_fit(_count_items(removed), capacity, rng)


def _sample_genes(
    genes: list[tuple[Bin, int]], rng: np.random.Generator, max_genes: int = 64
) -> list[tuple[Bin, int]]:
    return [
        genes[index]
        for index in rng.permutation(len(genes))[
            : rng.integers(1, max_genes, endpoint=True)
        ]
    ]


def _count_items(packing: Packing) -> ItemCounts:
    items = Counter()
    for lengths, count in packing.items():
        for length in lengths:
            items[length] += count
    return items


def _make_bin(lengths: Bin | list[int]) -> Bin:
    return tuple(sorted(lengths, reverse=True))
