"""Bags (multisets) of word shingles and their BagMinHash signatures (Ertl, KDD 2018).

Weights are discretised to levels 1, 2, 3, ..., and every element has a Poisson process of rate 1 for each level.
Each point of a process maps to a random signature slot. A bag includes the levels up to each element's weight, and
each slot keeps the earliest point from those levels. The probability that two bags collide in a slot is therefore
exactly their weighted Jaccard similarity.

There are two optimisations. First, levels are simulated hierarchically: tier ``t`` is a single process of rate
``2^t`` for levels ``2^t`` to ``2^(t+1) - 1``, and each of its points is assigned to a level using ``t`` random
bits. Second, a process terminates as soon as its time exceeds that of the point in every slot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np

from txscore.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    owners,
    concat_ranges,
    find_run_bounds,
)
from txscore.llm.words import WordBatch, ngram_hashes

_POINTS_PER_BATCH = 1 << 13


def build_shingle_bags(texts: Sequence[str], shingle_words: int) -> list[np.ndarray]:
    """Return each text's shingle hashes in ascending order, including duplicates.

    A text shorter than ``shingle_words`` becomes a single shingle. A text with no words gets one shingle hashed from
    its raw content, so it only matches identical texts.
    """
    words = WordBatch(texts)
    shingles, text_indices, _ = words.ngrams(shingle_words)
    bags = np.split(shingles, np.searchsorted(text_indices, np.arange(1, len(texts))))
    for text_idx in np.flatnonzero(words.counts < shingle_words):
        hashes = words.hashes[words.of_text(text_idx)]
        if not len(hashes):
            hashes = np.frombuffer(
                hashlib.blake2b(texts[text_idx].encode(), digest_size=8).digest(),
                np.int64,
            )
        bags[text_idx] = ngram_hashes(hashes, len(hashes))
    return [np.sort(bag) for bag in bags]


def bag_to_set(bag: np.ndarray) -> np.ndarray:
    """Encode a sorted bag as a set, preserving intersection sizes between bags."""
    return bag + concat_ranges(0, np.diff(find_run_bounds(bag)))


def compute_signatures(bags: Sequence[np.ndarray], n_slots: int) -> np.ndarray:
    """Return one signature row per sorted, non-empty bag, with a 32-bit hash of the earliest point in each slot."""
    elements, bag_idx = np.concatenate(bags), owners(
        np.array([len(bag) for bag in bags])
    )
    bounds = find_run_bounds(bag_idx, elements)
    weight = np.diff(bounds)
    n_tiers = np.frexp(weight)[1]
    element_idx = np.repeat(bounds[:-1], n_tiers)
    rate = (1 << concat_ranges(0, n_tiers)).view(np.uint64)
    bag_idx, weight = bag_idx[element_idx], np.repeat(weight, n_tiers).view(np.uint64)
    state = mix64(elements[element_idx].view(np.uint64) + rate)
    elapsed = np.zeros(len(element_idx))

    # Pack each point's time into the upper 32 bits and its hash into the lower 32, so that points sort by time.
    earliest = np.full((len(bags), n_slots), np.iinfo(np.uint64).max)
    while len(state):
        n_points = np.clip(_POINTS_PER_BATCH // len(state), 1, n_slots)
        states = (
            state
            + GOLDEN_RATIO_64 * np.arange(1, n_points + 1, dtype=np.uint64)[:, None]
        )
        draws = mix64(states)
        times = -np.log(((draws >> 11) + 1) * 2.0**-53) / rate
        times[0] += elapsed
        if n_points > 1:
            np.cumsum(times, axis=0, out=times)
        time_bits = times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
        random_bits = mix64(draws)
        slots = bag_idx * n_slots + ((random_bits >> 32) * n_slots >> 32).view(np.int64)
        accepted = rate + (random_bits & (rate - 1)) <= weight
        np.minimum.at(
            earliest.reshape(-1),
            slots[accepted],
            (time_bits | draws & 0xFFFFFFFF)[accepted],
        )
        active = np.flatnonzero(time_bits[-1] <= earliest.max(axis=1)[bag_idx])
        state, elapsed, bag_idx, weight, rate = (
            values[active] for values in (states[-1], times[-1], bag_idx, weight, rate)
        )
    return earliest & 0xFFFFFFFF


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeding with the band index so that keys differ across bands."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for slots in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(keys * GOLDEN_RATIO_64 + slots)
    return keys.view(np.int64)
