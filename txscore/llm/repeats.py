"""Exact substring deduplication against earlier documents, using longest-previous-factor (LPF) arrays.

The corpus's suffix array is built in independent buckets. Suffixes that share their first ``min_length`` bytes have
the same anchor and therefore the same bucket, which is sufficient to find any earlier match of that length.

1. Texts are hash-partitioned into shards, once. Each shard sends its distinct anchors to their buckets.
2. Each bucket reports which anchors occur in multiple shards, and which are hot keys (``crowded``).
3. Each shard sends the text around anchors that occur more than once. Identical segments are deduplicated first, and
   the suffixes of a hot anchor are partitioned across all buckets by their full window to avoid skew.
4. Each bucket sorts its suffixes, computes their LPF lengths, and marks those of at least ``min_length``.
5. The marks are shuffled back to the shards, which remove the marked ranges from the texts.

Hashes are only used for partitioning; matches are determined by comparing bytes. Data sent from one task to another
is batched into a single row of arrays.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from txscore.llm.anchors import MAX_SEGMENT_WINDOWS, Segments, Shard
from txscore.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    flatten_lists,
    list_sizes,
    owners,
    chunk_by_size,
    concat_ranges,
    find_run_bounds,
    find_true_runs,
)
from txscore.llm.corpus import select_texts_with_ids, estimate_task_count
from txscore.llm.suffixes import longest_previous_factors

_ANCHORS_SCHEMA = "bucket int, tags array<int>, loads array<int>, shard int"
_ANCHOR_STATUS_SCHEMA = "shard int, tags array<int>, crowded array<boolean>, bucket int"
_SEGMENTS_SCHEMA = (
    "bucket int, starts array<int>, tags array<int>, doc_ids array<long>, shard int, contents binary, "
    "counts array<tinyint>, originals array<int>"
)
_MARKS_SCHEMA = (
    "shard int, starts array<int>, counts array<tinyint>, originals array<int>"
)
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
)

_SUFFIXES_PER_BATCH = 1 << 14
_WINDOWS_PER_BATCH = 1 << 18


def remove_repeated_passages(
    documents: DataFrame, min_length: int = 50, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte window that also occurs in a document with a smaller id.

    Matching uses the original UTF-8 bytes, before any removal. Repeats within one id are kept, so rows that share an
    id are never deduplicated against each other. Returns each row's ``doc_id``, ``n_bytes``, maximal ``removed`` byte
    ranges (end exclusive) and ``kept`` bytes. A removed range may split a multi-byte character.
    """
    if min_length < 1:
        raise ValueError("a passage holds at least one byte")
    texts = select_texts_with_ids(documents).withColumn(
        "text", col("text").cast("binary")
    )
    n_tasks = estimate_task_count(
        documents.sparkSession,
        texts.agg(F.sum(length("text") + 64)).first()[0],
        shard_bytes,
    )
    tasks = _PassageDedupTasks(min_length, n_tasks, crowd=max(shard_bytes >> 10, 2))

    def repartition_and_group(key: str, df: DataFrame) -> GroupedData:
        return df.repartitionById(n_tasks, key).groupBy(key)

    shards = repartition_and_group(
        "shard",
        texts.withColumn("shard", pmod(xxhash64("doc_id"), lit(n_tasks)).cast("int")),
    )
    anchors = shards.applyInArrow(
        lambda key, docs: tasks.list_anchors(key[0], docs), _ANCHORS_SCHEMA
    )
    anchor_statuses = repartition_and_group("bucket", anchors).applyInArrow(
        lambda key, messages: tasks.answer(key[0], messages), _ANCHOR_STATUS_SCHEMA
    )
    segments = shards.cogroup(
        repartition_and_group("shard", anchor_statuses)
    ).applyInArrow(
        lambda key, docs, statuses: tasks.send_segments(key[0], docs, statuses),
        _SEGMENTS_SCHEMA,
    )
    marks = repartition_and_group("bucket", segments).applyInArrow(
        lambda messages: tasks.mark_repeats(messages), _MARKS_SCHEMA
    )
    return shards.cogroup(repartition_and_group("shard", marks)).applyInArrow(
        lambda docs, shard_marks: tasks.cut(docs, shard_marks), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _PassageDedupTasks:
    """Per-shard and per-bucket deduplication steps. An anchor is shuffled as its bucket id and a 32-bit tag."""

    window: int
    n_buckets: int
    crowd: int

    def list_anchors(self, shard_id: pa.Scalar, documents: pa.Table) -> pa.Table:
        anchor_keys = np.sort(self._addresses(Shard(documents, self.window).segments()))
        run_bounds = find_run_bounds(anchor_keys)
        distinct_keys = anchor_keys[run_bounds[:-1]]
        counts = np.diff(run_bounds).astype(np.int32)
        return _with_sender(
            _group_by_destination(
                "bucket",
                distinct_keys >> 32,
                tags=distinct_keys.astype(np.int32),
                loads=counts,
            ),
            shard=shard_id,
        )

    def answer(self, bucket_id: pa.Scalar, anchors: pa.Table) -> pa.Table:
        tags = flatten_lists(anchors["tags"])
        _, tag_idx, n_shards = np.unique(tags, return_inverse=True, return_counts=True)
        is_hot = (np.bincount(tag_idx, flatten_lists(anchors["loads"])) > self.crowd)[
            tag_idx
        ]
        should_report = is_hot | (n_shards[tag_idx] > 1)
        source_shards = _repeat_per_element(anchors, "shard", "tags")[should_report]
        return _with_sender(
            _group_by_destination(
                "shard",
                source_shards,
                tags=tags[should_report],
                crowded=is_hot[should_report],
            ),
            bucket=bucket_id,
        )

    def send_segments(
        self, shard_id: pa.Scalar, documents: pa.Table, anchor_statuses: pa.Table
    ) -> pa.Table:
        shard = Shard(documents, self.window)
        segments, is_hot = self._shared_segments(shard, anchor_statuses)
        local_duplicates = []

        def deduplicate(candidates: Segments) -> Segments:
            original_starts = shard.first_copies(candidates)
            is_duplicate = original_starts != candidates.starts
            local_duplicates.append(
                (
                    candidates.starts[is_duplicate],
                    candidates.counts[is_duplicate],
                    original_starts[is_duplicate],
                )
            )
            return candidates.take(~is_duplicate)

        segment_batches = [deduplicate(segments.take(~is_hot))]
        hot_segments = deduplicate(segments.take(is_hot))
        for start, end in chunk_by_size(hot_segments.counts, _WINDOWS_PER_BATCH):
            segment_batches.append(
                deduplicate(shard.single_windows(hot_segments.take(slice(start, end))))
            )
        segment_messages = self._segment_parcels(
            shard_id, shard, Segments(*map(np.concatenate, zip(*segment_batches)))
        )

        # Local duplicates are only needed in this shard's removal step. Route them via the bucket with the same id.
        starts, counts, original_starts = (
            np.concatenate(column).astype(np.int32) for column in zip(*local_duplicates)
        )
        bucket_ids = np.full(len(starts), shard_id.as_py())
        duplicate_refs = _group_by_destination(
            "bucket",
            bucket_ids,
            starts=starts,
            counts=counts.astype(np.int8),
            originals=original_starts,
        )
        return pa.concat_tables(
            [segment_messages, _with_sender(duplicate_refs, shard=shard_id)],
            promote_options="default",
        )

    def mark_repeats(self, messages: pa.Table) -> pa.Table:
        duplicate_refs = messages.filter(messages["contents"].is_null()).select(
            ["shard", "starts", "counts", "originals"]
        )
        segment_messages = messages.filter(messages["contents"].is_valid())
        decompressed = b"".join(
            map(
                zstandard.ZstdDecompressor().decompress,
                segment_messages["contents"].to_pylist(),
            )
        )
        contents = np.frombuffer(decompressed, np.uint8).reshape(
            -1, self.window + MAX_SEGMENT_WINDOWS
        )
        suffixes = sliding_window_view(contents, self.window, axis=1)
        counts = contents[:, -1]
        tags = flatten_lists(segment_messages["tags"])
        doc_ids = flatten_lists(segment_messages["doc_ids"])

        is_repeated = np.zeros((len(contents), MAX_SEGMENT_WINDOWS + 1), bool)
        order = np.argsort(tags)
        anchor_bounds = find_run_bounds(tags[order])
        for start, end in chunk_by_size(
            np.diff(counts_to_offsets(counts[order])[anchor_bounds]),
            _SUFFIXES_PER_BATCH,
        ):
            batch_segments = order[anchor_bounds[start] : anchor_bounds[end]]
            segment_idx = np.repeat(batch_segments, counts[batch_segments])
            window_idx = concat_ranges(0, counts[batch_segments])
            match_lengths = longest_previous_factors(
                suffixes[segment_idx, window_idx], doc_ids[segment_idx]
            )
            is_repeated[segment_idx, window_idx] = match_lengths >= self.window

        run_starts, run_ends = find_true_runs(is_repeated.ravel())
        segment_idx, window_idx = np.divmod(run_starts, MAX_SEGMENT_WINDOWS + 1)
        starts = (
            flatten_lists(segment_messages["starts"])[segment_idx] + window_idx
        ).astype(np.int32)
        counts = (run_ends - run_starts).astype(np.int8)
        marks = _group_by_destination(
            "shard",
            _repeat_per_element(segment_messages, "shard", "starts")[segment_idx],
            starts=starts,
            counts=counts,
        )
        return pa.concat_tables([marks, duplicate_refs], promote_options="default")

    def cut(self, documents: pa.Table, marks: pa.Table) -> pa.Table:
        shard = Shard(documents, self.window)
        window_starts = np.flatnonzero(_repeated_window_mask(shard, marks))
        doc_idx = owners(np.diff(np.searchsorted(window_starts, shard.bounds)))
        cumulative_gaps = np.cumsum(
            np.diff(window_starts, prepend=0) > self.window, dtype=np.int32
        )
        run_bounds = find_run_bounds(doc_idx, cumulative_gaps)
        starts = window_starts[run_bounds[:-1]]
        ends = window_starts[run_bounds[1:] - 1] + self.window
        doc_idx = doc_idx[run_bounds[:-1]]

        split_points = np.concatenate(
            ([0], np.column_stack((starts, ends)).ravel(), shard.bounds[-1:])
        )
        retained_bytes = shard.data[: shard.bounds[-1]][
            np.repeat(np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points))
        ]
        span_offsets = np.searchsorted(doc_idx, np.arange(len(shard.bounds)))
        retained_offsets = shard.bounds - counts_to_offsets(ends - starts)[span_offsets]
        doc_starts = shard.bounds[doc_idx]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": shard.doc_ids,
                "n_bytes": np.diff(shard.bounds),
                "removed": to_list_array(span_offsets, spans),
                "kept": pa.array(
                    [
                        retained_bytes[start:end].tobytes()
                        for start, end in pairwise(retained_offsets)
                    ],
                    pa.binary(),
                ),
            }
        )

    def _addresses(self, segments: Segments) -> np.ndarray:
        """Return each segment's 64-bit anchor key: the bucket id in the high 32 bits and the tag in the low 32."""
        return (
            (segments.anchors >> 32) % self.n_buckets << 32
            | segments.anchors & 0xFFFFFFFF
        ).view(np.int64)

    def _shared_segments(
        self, shard: Shard, anchor_statuses: pa.Table
    ) -> tuple[Segments, np.ndarray]:
        """Return the segments whose anchor recurs in this or another shard, and a mask of those with a hot anchor."""
        segments = shard.segments()
        anchor_keys, key_idx, counts = np.unique(
            self._addresses(segments), return_inverse=True, return_counts=True
        )
        bucket_ids = _repeat_per_element(anchor_statuses, "bucket", "tags").astype(
            np.int64
        )
        reported_idx = np.searchsorted(
            anchor_keys,
            bucket_ids << 32 | flatten_lists(anchor_statuses["tags"]).view(np.uint32),
        )
        is_shared = counts > 1
        is_hot = np.zeros(len(anchor_keys), bool)
        is_shared[reported_idx], is_hot[reported_idx] = True, flatten_lists(
            anchor_statuses["crowded"]
        )
        has_shared_anchor = is_shared[key_idx]
        return segments.take(has_shared_anchor), is_hot[key_idx[has_shared_anchor]]

    def _segment_parcels(
        self, shard_id: pa.Scalar, shard: Shard, segments: Segments
    ) -> pa.Table:
        segments = segments.take(
            np.argsort(self._addresses(segments) >> 32, kind="stable")
        )
        anchor_keys = self._addresses(segments)
        starts = segments.starts.astype(np.int32)
        doc_ids = shard.doc_ids_at(segments.starts)
        messages = _group_by_destination(
            "bucket",
            anchor_keys >> 32,
            starts=starts,
            tags=anchor_keys.astype(np.int32),
            doc_ids=doc_ids,
        )
        contents = shard.contents(segments)
        compress = zstandard.ZstdCompressor(level=1).compress
        compressed = [
            compress(contents[start:end])
            for start, end in pairwise(find_run_bounds(anchor_keys >> 32))
        ]
        return _with_sender(messages, shard=shard_id).append_column(
            "contents", pa.array(compressed, pa.binary())
        )


def _repeated_window_mask(shard: Shard, marks: pa.Table) -> np.ndarray:
    """Return a mask of the shard positions whose window also occurs in a document with a smaller id."""
    matches = marks.filter(marks["originals"].is_null())
    duplicate_refs = marks.filter(marks["originals"].is_valid())
    is_repeated = np.zeros(shard.bounds[-1], bool)
    is_repeated[
        concat_ranges(
            flatten_lists(matches["starts"]), flatten_lists(matches["counts"])
        )
    ] = True
    starts, counts, original_starts = (
        flatten_lists(duplicate_refs[name])
        for name in ("starts", "counts", "originals")
    )
    in_later_doc = shard.doc_ids_at(original_starts) < shard.doc_ids_at(starts)
    is_repeated[concat_ranges(starts[in_later_doc], counts[in_later_doc])] = True
    # A same-document duplicate inherits its original's flags. Those windows may be duplicates too, hence two passes.
    duplicate_idx = concat_ranges(starts[~in_later_doc], counts[~in_later_doc])
    original_idx = concat_ranges(original_starts[~in_later_doc], counts[~in_later_doc])
    for _ in range(2):
        is_repeated[duplicate_idx] = is_repeated[original_idx]
    return is_repeated


def _group_by_destination(
    key: str, destinations: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Group each run of consecutive elements with the same destination into one row of arrays."""
    run_bounds = find_run_bounds(destinations)
    list_columns = {
        name: to_list_array(run_bounds, values) for name, values in columns.items()
    }
    return pa.table(
        {key: destinations[run_bounds[:-1]].astype(np.int32), **list_columns}
    )


def _with_sender(messages: pa.Table, **sender: pa.Scalar) -> pa.Table:
    ((column_name, sender_id),) = sender.items()
    return messages.append_column(column_name, pa.repeat(sender_id, len(messages)))


def _repeat_per_element(
    table: pa.Table, value_column: str, list_column: str
) -> np.ndarray:
    return np.repeat(table[value_column].to_numpy(), list_sizes(table[list_column]))
