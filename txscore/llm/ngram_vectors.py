"""Sparse vectors of hashed character n-grams, and spherical k-means over them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from txscore.llm.arrays import owners, find_run_bounds
from txscore.llm.words import normalise_code_points

FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
NO_NGRAM = N_FEATURES
# Knuth's multiplicative hashing constant for 32 bits.
_HASH_MULTIPLIER = np.uint32(2654435761)


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR format; the entries of row ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def weighted(self, idf: np.ndarray) -> SparseVectors:
        """Convert counts to L2-normalised TF-IDF vectors."""
        tfidf = self.values * idf[self.features]
        row_idx = owners(self.sizes)
        return self._replace(
            values=(tfidf / np.sqrt(np.bincount(row_idx, tfidf**2))[row_idx]).astype(
                np.float32
            )
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return each row's cosine similarity to each column of ``centroids``, assuming both are L2-normalised."""
        similarities = np.zeros((len(self.sizes), centroids.shape[1]))
        for row, (start, end) in enumerate(pairwise(self.bounds.tolist())):
            similarities[row] = self.values[start:end] @ centroids.take(
                self.features[start:end], axis=0
            )
        return similarities.clip(0, 1)


def hash_ngrams(texts: Sequence[str], max_n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed features of all n-grams of up to ``max_n`` characters, and each text's offsets into them.

    Letters are lowercased, and each run of non-letters collapses to one separator. Each position has one slot per
    n-gram length, set to ``NO_NGRAM`` if no such n-gram ends there. Every text has at least one ``NO_NGRAM`` slot.
    """
    code_points, offsets = normalise_code_points(texts, "L")
    is_letter = code_points != 0
    hashes = code_points * _HASH_MULTIPLIER
    features_by_length = [_features(hashes, is_letter)]
    # An n-gram is indexed by its end position: a letter or the separator right after one. It never spans two words.
    is_valid = is_letter | np.roll(is_letter, 1)
    for lag in range(1, max_n):
        hashes ^= hashes >> 15
        hashes[lag:] += code_points[:-lag]
        hashes += np.uint32(lag << 24)
        hashes *= _HASH_MULTIPLIER
        features_by_length.append(_features(hashes, is_valid))
        is_valid &= np.roll(is_letter, lag)
    return np.column_stack(features_by_length).ravel(), offsets * len(
        features_by_length
    )


def _features(hashes: np.ndarray, is_valid: np.ndarray) -> np.ndarray:
    return np.maximum(hashes >> 32 - FEATURE_BITS, ~is_valid * np.uint32(NO_NGRAM))


def count_ngrams(texts: Sequence[str], max_n: int) -> SparseVectors:
    """Count each text's n-grams of up to ``max_n`` characters. A text without letters yields an empty vector."""
    features, offsets = hash_ngrams(texts, max_n)
    for start, end in pairwise(offsets.tolist()):
        features[start:end].sort()
    # After sorting, each text ends with NO_NGRAM, so no run of a real feature crosses into the next text.
    run_bounds = find_run_bounds(features)
    is_ngram = features[run_bounds[:-1]] != NO_NGRAM
    run_starts = run_bounds[:-1][is_ngram]
    return SparseVectors(
        np.searchsorted(run_starts, offsets),
        features[run_starts].astype(np.int64),
        np.diff(run_bounds)[is_ngram],
    )


def spherical_k_means(
    vectors: SparseVectors, k: int, min_cluster_size: int = 5, max_iter: int = 20
) -> np.ndarray:
    """Return up to ``k`` unit centroids, one per column. Clusters too small to represent a style are dropped."""
    n_rows = len(vectors.sizes)
    row_idx = owners(vectors.sizes)
    labels = np.arange(n_rows) % max(min(k, n_rows // min_cluster_size), 1)
    for _ in range(max_iter):
        n_clusters = labels.max() + 1
        sums = np.bincount(
            vectors.features * n_clusters + labels[row_idx],
            vectors.values,
            N_FEATURES * n_clusters,
        )
        cluster_sizes = np.bincount(labels)
        sums = sums.reshape(N_FEATURES, n_clusters)[
            :, cluster_sizes >= min(min_cluster_size, cluster_sizes.max())
        ]
        centroids = np.ascontiguousarray(
            sums / np.linalg.norm(sums, axis=0), np.float32
        )
        previous_labels = labels
        labels = vectors.cosines(centroids).argmax(axis=1)
        if np.array_equal(previous_labels, labels):
            break
    return centroids
