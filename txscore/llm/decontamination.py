"""Detect exact and edited copies of benchmark items in a corpus using n-gram seeding and local alignment.

Every n-gram of an item is a seed regardless of frequency, because the n-grams that survive in edited copies are
exactly the ones that become frequent. Passages that share only a common phrase with an item are pruned before
alignment using an upper bound on their score.

Items are broadcast in chunks of bounded size. The corpus is scanned once per chunk, and seeds are counted and
aligned within that scan, so only the matches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, min_by, pmod, size, struct

from txscore.frames import broadcast_if_small, repartition_small_scan
from txscore.llm.alignment import EDIT, MATCH, local_alignment
from txscore.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    decode_texts,
    flatten_lists,
    list_sizes,
    owners,
    chunk_by_size,
    concat_ranges,
    find_run_bounds,
    slice_text_batches,
)
from txscore.llm.corpus import (
    CheckpointScope,
    hint_hash_join,
    select_texts_with_ids,
    text_key,
    text_or_empty,
)
from txscore.llm.key_filter import BloomFilter
from txscore.llm.words import WordBatch
from txscore.sources.scratch import materialize

# Approximate number of benchmark words per broadcast. Their index takes about 80 MB.
WORDS_PER_PART = 1 << 21

_MIN_SEEDS = 2
_CELLS_AT_A_TIME = 1 << 19
_COPIES = "doc_id long, item_key long, score double, start long, end long"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for matching a benchmark item.

    An alignment must reach the fraction ``threshold`` of the exact-match score, and at least the score of
    ``min_words`` matching words (or of the whole item, if shorter). The score of ``sure_words`` matching words is
    always sufficient. Seeds are n-grams of ``seed_words`` words.
    """

    threshold: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    seed_words: int = 3

    def points_needed(self, n_words: int) -> float:
        return MATCH * min(
            max(self.threshold * n_words, min(n_words, self.min_words)), self.sure_words
        )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where the document contains a match for the benchmark item.

    ``score`` is the best alignment score as a fraction of an exact match, and ``start`` and ``end`` are its code point
    offsets in the text. Case and punctuation are ignored. A passage needs two seed hits to be aligned, so items no
    longer than a seed are never found. For duplicate document or item ids, the highest-scoring match is returned,
    with ties broken by earliest position.
    """
    texts = repartition_small_scan(select_texts_with_ids(documents))
    valid_items = benchmark.filter(col("item_id").isNotNull()).select(
        "item_id", text_or_empty().alias("text")
    )
    valid_items = valid_items.withColumn("item_key", text_key())
    with CheckpointScope() as checkpoints:
        items = checkpoints.store(
            _tokenize_items(valid_items.select("item_key", "text").distinct(), rule)
        )
        n_chunks = math.ceil(
            (items.agg(F.sum(size("words"))).first()[0] or 1) / WORDS_PER_PART
        )
        chunks = (
            items.filter(pmod("item_key", lit(n_chunks)) == chunk_idx)
            for chunk_idx in range(n_chunks)
        )
        matches = reduce(
            DataFrame.union,
            (_find_best_matches(texts, chunk, rule, checkpoints) for chunk in chunks),
        )
        return materialize(
            matches.join(
                broadcast_if_small(
                    valid_items.select("item_key", "item_id").distinct()
                ),
                "item_key",
            )
            .groupBy("doc_id", "item_id")
            .agg(
                min_by(
                    struct("score", "start", "end"),
                    struct(-col("score"), "start", "end"),
                ).alias("best")
            )
            .select("doc_id", "item_id", "best.*")
        )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or belongs to a document that matches a benchmark item."""
    contaminated = find_leaks(documents, benchmark, rule).select("doc_id")
    valid_docs = documents.filter(col("doc_id").isNotNull())
    return valid_docs.join(
        hint_hash_join(contaminated),
        valid_docs["doc_id"] == contaminated["doc_id"],
        "left_anti",
    )


def _tokenize_items(items: DataFrame, rule: LeakRule) -> DataFrame:
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = WordBatch(decode_texts(batch["text"]))
            grams, item_indices, _ = words.ngrams(rule.seed_words)
            grams = to_list_array(
                counts_to_offsets(np.bincount(item_indices, minlength=len(batch))),
                grams,
            )
            hashes = to_list_array(words.bounds, words.hashes)
            yield pa.record_batch(
                {"item_key": batch["item_key"], "words": hashes, "grams": grams}
            )

    return items.mapInArrow(
        tokenize_partition, "item_key long, words array<long>, grams array<long>"
    )


class _ItemIndex:
    """Inverted index from n-grams to benchmark items.

    A *passage* is a column of four integers: item index, text index, and the start and exclusive end offsets into
    the words of the current batch.
    """

    def __init__(self, items: pa.Table, rule: LeakRule) -> None:
        self.keys = items["item_key"].to_numpy()
        self._words = flatten_lists(items["words"])
        self._lengths = list_sizes(items["words"])
        self._bounds = counts_to_offsets(self._lengths)
        self.points_needed = np.array(
            [rule.points_needed(length) for length in self._lengths.tolist()]
        )
        self._vocabulary = np.unique(self._words ^ np.repeat(self.keys, self._lengths))
        grams = flatten_lists(items["grams"])
        counts = list_sizes(items["grams"])
        order = np.argsort(grams, kind="stable")
        item_indices = owners(counts)
        first_idx = order[find_run_bounds(grams[order], item_indices[order])[:-1]]
        self._grams = grams[first_idx]
        self._holders = item_indices[first_idx]
        self._places = concat_ranges(0, counts)[first_idx]

    def words_of(self, item_idx: int) -> np.ndarray:
        return self._words[self._bounds[item_idx] : self._bounds[item_idx + 1]]

    def passages(
        self,
        words: WordBatch,
        grams: np.ndarray,
        texts: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[list[int]]:
        """Yield passages that have enough seed hits in ``grams`` and could reach their item's minimum score."""
        for entries, hits in self._seeds(grams):
            candidates = self._around_seeds(
                words,
                self._holders[entries],
                texts[hits],
                offsets[hits] - self._places[entries],
            )
            for start, end in chunk_by_size(
                candidates[3] - candidates[2], _CELLS_AT_A_TIME
            ):
                chunk = candidates[:, start:end]
                yield from chunk.T[
                    self._most_points(words, chunk) >= self.points_needed[chunk[0]]
                ].tolist()

    def _seeds(self, grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Join index entries to matching n-grams, a few items at a time, since many may share a common phrase."""
        order = np.argsort(grams)
        run_bounds = find_run_bounds(grams[order])
        low, high = (
            np.searchsorted(self._grams, grams[order[run_bounds[:-1]]], side)
            for side in ("left", "right")
        )
        entries = concat_ranges(low, high - low)
        item_order = np.argsort(self._holders[entries])
        entries = entries[item_order]
        run_idx = owners(high - low)[item_order]
        counts = np.diff(run_bounds)[run_idx]
        item_bounds = find_run_bounds(self._holders[entries])
        for start, end in chunk_by_size(
            np.diff(counts_to_offsets(counts)[item_bounds]), _CELLS_AT_A_TIME
        ):
            chunk = slice(item_bounds[start], item_bounds[end])
            yield np.repeat(entries[chunk], counts[chunk]), order[
                concat_ranges(run_bounds[run_idx[chunk]], counts[chunk])
            ]

    def _around_seeds(
        self,
        words: WordBatch,
        items: np.ndarray,
        texts: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Cluster seeds into passages by diagonal (implied item start), padded by the item length for insertions."""
        order = np.lexsort((diagonals, texts, items))
        items = items[order]
        texts = texts[order]
        diagonals = diagonals[order]
        cluster_bounds = find_run_bounds(
            items,
            texts,
            np.cumsum(np.diff(diagonals, prepend=0) > self._lengths[items]),
        )
        has_min_seeds = np.diff(cluster_bounds) >= _MIN_SEEDS
        first = cluster_bounds[:-1][has_min_seeds]
        last = cluster_bounds[1:][has_min_seeds] - 1
        items, texts = items[first], texts[first]
        starts = np.maximum(
            diagonals[first] - self._lengths[items], words.bounds[texts]
        )
        ends = np.minimum(
            diagonals[last] + 2 * self._lengths[items], words.bounds[texts + 1]
        )
        return np.stack((items, texts, starts, ends))

    def _most_points(self, words: WordBatch, passages: np.ndarray) -> np.ndarray:
        """Return an upper bound on each passage's alignment score.

        The bound is the maximum subarray sum when every word that occurs in the item counts as a match.
        """
        items, _, starts, ends = passages
        sizes = ends - starts
        keys = words.hashes[concat_ranges(starts, sizes)] ^ np.repeat(
            self.keys[items], sizes
        )
        in_item = (
            self._vocabulary.take(np.searchsorted(self._vocabulary, keys), mode="clip")
            == keys
        )
        word_scores = np.where(in_item, MATCH, -EDIT)
        # Offset each passage to start below all earlier prefix sums, so one cumulative minimum covers all passages.
        sums = np.cumsum(word_scores) - owners(sizes) * (MATCH * sizes.max())
        return np.maximum.reduceat(
            sums - np.minimum.accumulate(sums - word_scores),
            counts_to_offsets(sizes)[:-1],
        )


def _find_best_matches(
    texts: DataFrame, items: DataFrame, rule: LeakRule, checkpoints: CheckpointScope
) -> DataFrame:
    """Return the best match per text and item. ``items`` must be small enough to broadcast."""
    bloom_filter = BloomFilter(items.select(explode("grams")))
    index = texts.sparkSession.sparkContext.broadcast(_ItemIndex(items.toArrow(), rule))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = WordBatch(decode_texts(batch["text"]))
            passages = index.value.passages(
                words, *_filter_ngrams(words, bloom_filter, rule)
            )
            if matches := _align_passages(
                batch["doc_id"].to_pylist(), words, passages, index.value
            ):
                yield pa.RecordBatch.from_pylist(matches)

    best_matches = checkpoints.store(texts.mapInArrow(scan_partition, _COPIES))
    index.unpersist()
    return best_matches


def _filter_ngrams(
    words: WordBatch, wanted: BloomFilter, rule: LeakRule
) -> list[np.ndarray]:
    grams = words.ngrams(rule.seed_words)
    accepted = np.flatnonzero(wanted.accepts(grams[0]))
    return [column[accepted] for column in grams]


def _align_passages(
    doc_ids: list[int],
    words: WordBatch,
    passages: Iterator[list[int]],
    index: _ItemIndex,
) -> list[dict]:
    """Return the best alignment per text and item that reaches the minimum score, taking the earliest on ties."""
    (starts, ends), best = words.places(), {}
    for item_idx, text_idx, passage_start, passage_end in passages:
        best_score = (
            best[text_idx, item_idx]["score"] if (text_idx, item_idx) in best else 0
        )
        if best_score == 1:
            continue
        item_words = index.words_of(item_idx)
        raw_score, match_start, match_end = local_alignment(
            item_words, words.hashes[passage_start:passage_end]
        )
        score = raw_score / (MATCH * len(item_words))
        if score > best_score and raw_score >= index.points_needed[item_idx]:
            span = {
                "start": int(starts[passage_start + match_start]),
                "end": int(ends[passage_start + match_end - 1]),
            }
            best[text_idx, item_idx] = {
                "doc_id": doc_ids[text_idx],
                "item_key": int(index.keys[item_idx]),
                "score": score,
            } | span
    return list(best.values())
