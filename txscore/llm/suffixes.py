"""Suffix arrays of bounded depth and their longest-previous-factor arrays (Crochemore and Ilie, 2008)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_arrow_strings(rows: np.ndarray) -> pa.Array:
    """Convert the rows of a byte matrix to a fixed-size binary Arrow array."""
    return pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.reshape(-1))]
    )


def longest_previous_factors(suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix each suffix shares with a suffix at a strictly smaller position.

    Each row of ``suffixes`` holds the leading bytes of one suffix, so the row width caps the lengths. Common prefixes
    never grow with distance in suffix order, so the best earlier match is the nearest smaller position on either side.
    """
    order = pc.sort_indices(to_arrow_strings(suffixes)).to_numpy().astype(np.int64)
    sorted_suffixes = suffixes.take(order, axis=0)
    positions = positions[order]
    prev_smaller = previous_smaller_indices(positions)
    next_smaller = len(order) - 1 - previous_smaller_indices(positions[::-1])[::-1]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(
        _common_prefix_lengths(sorted_suffixes, prev_smaller),
        _common_prefix_lengths(sorted_suffixes, next_smaller),
    )
    return factors


def previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest strictly smaller value left of each element, or -1, using pointer jumping."""
    nearest = np.arange(-1, len(values) - 1)
    unresolved = np.flatnonzero(values[:-1] >= values[1:]) + 1
    while len(unresolved):
        candidates = nearest[nearest[unresolved]]
        nearest[unresolved] = candidates
        unresolved = unresolved[
            (candidates >= 0) & (values[candidates] >= values[unresolved])
        ]
    return nearest


def _common_prefix_lengths(rows: np.ndarray, other_indices: np.ndarray) -> np.ndarray:
    """Return the common prefix length of rows ``i`` and ``other_indices[i]``, or 0 if that index is out of range."""
    mismatches = rows != rows.take(other_indices, axis=0, mode="clip")
    first_mismatch = mismatches.argmax(axis=1)
    lengths = np.where(
        (first_mismatch > 0) | mismatches[:, 0], first_mismatch, rows.shape[1]
    )
    return np.where((other_indices >= 0) & (other_indices < len(rows)), lengths, 0)
