"""A Bloom filter for dropping most non-matching rows at scan time, ahead of a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

# Cap the filter at 2^22 64-bit words (32 MB). Beyond about 30 million keys, the false positive rate simply rises.
MAX_WORDS = 1 << 22
_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18


class BloomFilter:
    """Bloom filter over a single-column DataFrame of 64-bit hashes, with few false positives and no false negatives."""

    def __init__(self, keys: DataFrame) -> None:
        n_words = min(1 << keys.count().bit_length(), MAX_WORDS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        word_idx = shiftright("key", _WORD_SHIFT).bitwiseAND(n_words - 1)
        masks = (
            keys.toDF("key")
            .groupBy(word_idx.alias("word"))
            .agg(bit_or(expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[masks["word"].to_numpy()] = masks["bits"].to_numpy()
        self._words = keys.sparkSession.sparkContext.broadcast(words)

    def accepts(self, keys: np.ndarray) -> np.ndarray:
        words = self._words.value
        probed_words = words[(keys >> _WORD_SHIFT) & (len(words) - 1)]
        all_bits_set = np.ones(len(keys), np.int64)
        for shift in _BIT_SHIFTS:
            all_bits_set &= probed_words >> ((keys >> shift) & 63)
        return all_bits_set.astype(bool)
