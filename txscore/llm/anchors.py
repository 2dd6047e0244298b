"""Split texts into segments so that identical byte windows always fall in segments with the same anchor.

A window's anchor is its minimizer: the smallest hash among its short substrings (Roberts et al., 2004). Adjacent
windows usually share a minimizer, so a single text segment can represent all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from txscore.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    mix64,
    owners,
    concat_ranges,
    find_run_bounds,
)
from txscore.llm.suffixes import to_arrow_strings

MAX_SEGMENT_WINDOWS = 32
_CHUNK_BYTES = 1 << 15


class Segments(NamedTuple):
    """Runs of consecutive windows, each with its start offset in the shard, window count and anchor."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    def take(self, selector: np.ndarray | slice) -> Segments:
        return Segments(*(column[selector] for column in self))


class Shard:
    """The texts of a group of documents, concatenated in ``doc_id`` order."""

    def __init__(self, documents: pa.Table, window: int) -> None:
        sorted_docs = documents.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.window = window
        self.doc_ids = sorted_docs["doc_id"].to_numpy()
        self.bounds = counts_to_offsets(
            pc.binary_length(sorted_docs["text"]).to_numpy()
        )
        padding = bytes(window + MAX_SEGMENT_WINDOWS)
        self.data = np.frombuffer(
            b"".join([*sorted_docs["text"].to_pylist(), padding]), np.uint8
        )

    def doc_ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids[np.searchsorted(self.bounds, positions, "right") - 1]

    def segments(self) -> Segments:
        """Return segments that cover every window of every text exactly once."""
        starts, anchors = self._anchor_changes()
        start_limits = np.maximum(self.bounds[1:] - self.window + 1, self.bounds[:-1])
        splits = np.sort(np.concatenate((starts, self.bounds, start_limits)))
        splits = splits[find_run_bounds(splits)[:-1]]
        in_bounds = (
            splits[:-1]
            < start_limits[np.searchsorted(self.bounds, splits[:-1], "right") - 1]
        )
        run_starts = splits[:-1][in_bounds]
        lengths = np.diff(splits)[in_bounds]
        anchors = mix64(anchors[np.searchsorted(starts, run_starts, "right") - 1])
        n_segments = -(-lengths // MAX_SEGMENT_WINDOWS)
        run_idx = owners(n_segments)
        offsets = concat_ranges(0, n_segments) * MAX_SEGMENT_WINDOWS
        return Segments(
            run_starts[run_idx] + offsets,
            np.minimum(lengths[run_idx] - offsets, MAX_SEGMENT_WINDOWS),
            anchors[run_idx],
        )

    def single_windows(self, segments: Segments) -> Segments:
        """Explode segments into one segment per window, anchored by a hash of the full window."""
        starts = concat_ranges(segments.starts, segments.counts)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.window):
            hashes = hashes * GOLDEN_RATIO_64 + self.data[starts + offset]
        return Segments(starts, np.ones_like(starts), mix64(hashes))

    def contents(self, segments: Segments) -> np.ndarray:
        """Return one row of zero-padded bytes per segment, with the window count in the last column."""
        width = self.window + MAX_SEGMENT_WINDOWS
        rows = sliding_window_view(self.data, width)[segments.starts]
        rows *= np.tri(MAX_SEGMENT_WINDOWS + 1, width, self.window - 2, np.uint8)[
            segments.counts
        ]
        rows[:, -1] = segments.counts
        return rows

    def first_copies(self, segments: Segments) -> np.ndarray:
        """For each segment, return the start offset of the first byte-identical segment in ``segments``."""
        codes = pc.dictionary_encode(
            to_arrow_strings(self.contents(segments))
        ).indices.to_numpy()
        return segments.starts[np.unique(codes, return_index=True)[1][codes]]

    def _anchor_changes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions where the minimizer changes and its new values, ignoring document boundaries."""
        anchor_length = max(self.window * 2 // 5, 1)
        multipliers = mix64(np.arange(1, 65)) | 1
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for chunk_start in range(0, self.bounds[-1], _CHUNK_BYTES):
            values = self.data[
                chunk_start : min(chunk_start + _CHUNK_BYTES, self.bounds[-1])
                + self.window
                - 1
            ]
            values = values.astype(np.uint64) * GOLDEN_RATIO_64
            for step, multiplier in zip(_doubling_steps(anchor_length), multipliers):
                values = values[:-step] * multiplier + values[step:]
            for step in _doubling_steps(self.window - anchor_length + 1):
                values = np.minimum(values[:-step], values[step:])
            changes = find_run_bounds(values)[:-1]
            starts.append(changes + chunk_start)
            anchors.append(values[changes])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        changes = find_run_bounds(anchors)[:-1]
        return starts[changes], anchors[changes]


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts for combining an array with itself until each element aggregates ``width`` inputs."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step
