"""Vectorised word splitting and 64-bit hashing for batches of texts.

A word is a maximal run of letters, digits and combining marks, and is compared in lower case.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np

from txscore.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    mix64,
    owners,
    concat_ranges,
    find_true_runs,
)

_INVERSE_OF_GOLDEN = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def normalise_code_points(
    texts: Sequence[str], categories: str = "LMN"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lower-case code points of all texts, and the offsets of each text.

    Characters outside the given Unicode categories become 0, and each text is terminated with an extra 0.
    """
    code_points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    lookup = np.zeros(code_points.max(initial=127) + 1, np.uint32)
    lookup[:128] = lookup[code_points[code_points > 127]] = 1
    alphabet = np.flatnonzero(lookup)
    lookup[alphabet] = [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else 0
        )
        for character in map(chr, alphabet.tolist())
    ]
    return lookup.take(code_points), counts_to_offsets(
        np.array([len(text) + 1 for text in texts])
    )


class WordBatch:
    """The words of several texts in flat arrays. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[str]) -> None:
        code_points, self._text_bounds = normalise_code_points(texts)
        self._starts, self._ends = find_true_runs(code_points != 0)
        # Polynomial rolling hash: prefix sums give the hash of any substring with one subtraction.
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.broadcast_to(GOLDEN_RATIO_64, len(code_points)))
            * code_points,
            out=self._sums[1:],
        )
        self._shifts = np.cumprod(
            np.broadcast_to(_INVERSE_OF_GOLDEN, len(code_points))
        )[self._starts]
        self.bounds = np.searchsorted(self._starts, self._text_bounds)
        self.counts = np.diff(self.bounds)
        self.hashes = self._hashes_up_to(self._ends)

    def of_text(self, text_index: int) -> slice:
        return slice(self.bounds[text_index], self.bounds[text_index + 1])

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and exclusive end offsets within its text, in code points."""
        text_offsets = np.repeat(self._text_bounds[:-1], self.counts)
        return self._starts - text_offsets, self._ends - text_offsets

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of each word."""
        return self._hashes_up_to(np.minimum(self._ends, self._starts + length))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and first word index of every word n-gram within each text."""
        counts = np.maximum(self.counts - n + 1, 0)
        start_indices = concat_ranges(self.bounds[:-1], counts)
        return (
            ngram_hashes(self.hashes, n)[start_indices],
            owners(counts),
            start_indices,
        )

    def _hashes_up_to(self, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[self._starts]) * self._shifts).view(
            np.int64
        )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each sliding window of ``n`` hashes into a single hash."""
    combined = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + len(combined)].view(np.uint64)
    return mix64(combined).view(np.int64)
