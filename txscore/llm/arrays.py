"""Executor-side helpers for ragged NumPy arrays and their conversion to and from Arrow."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Bytes of text processed at a time, small enough for the derived arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18


def mix64(keys: np.ndarray) -> np.ndarray:
    """Mix 64-bit keys bijectively, so that every output bit depends on every input bit."""
    keys = keys.view(np.uint64)
    keys = (keys ^ (keys >> 30)) * MIX_MULTIPLIERS[0]
    keys = (keys ^ (keys >> 27)) * MIX_MULTIPLIERS[1]
    return keys ^ (keys >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def owners(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into index ranges. A range may exceed ``target_size``, but by less than its last element."""
    return pairwise(
        find_run_bounds(counts_to_offsets(sizes)[:-1] // target_size).tolist()
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_sizes(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings, treating null as empty and replacing invalid UTF-8, which Spark allows."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` in their ``text`` column."""
    row_overhead = 64
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + row_overhead
        for start, end in chunk_by_size(sizes, target_bytes):
            yield batch.slice(start, end - start)
