"""Near-duplicate document clustering by the weighted Jaccard similarity of bags of word shingles.

Documents whose BagMinHash signatures agree in a band share an LSH bucket. The resulting equivalence classes are the
same as if every pair in every bucket were verified, but those pairs are never enumerated:

1. Documents with identical bags are deduplicated, keeping the smallest id.
2. Each bucket member is verified against the bucket's leader (its smallest id). This resolves most duplicate groups,
   regardless of size.
3. In buckets that still contain several classes, a member remains a candidate only if enough of its shingles occur
   in another class. This prunes the buckets created by shared boilerplate.
4. The remaining candidates are compared across classes, in bounded-size tiles that return only a spanning forest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from txscore.frames import repartition_small_scan
from txscore.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    decode_texts,
    flatten_lists,
    list_sizes,
    owners,
    slice_text_batches,
)
from txscore.llm.bag_minhash import (
    compute_band_keys,
    bag_to_set,
    build_shingle_bags,
    compute_signatures,
)
from txscore.llm.components import connected_components, local_connected_components
from txscore.llm.corpus import (
    CheckpointScope,
    hint_hash_join,
    select_texts_with_ids,
    unique_column_names,
)
from txscore.llm.key_filter import BloomFilter
from txscore.operators.ordering import running_sums
from txscore.sources.scratch import materialize

# Floating-point tolerance, so that a similarity exactly at the threshold is not rejected.
_EPSILON = 1e-12
_MAX_TILE_DOCUMENTS = 2048
_COLUMNS_PER_BATCH = 1024


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_bands: int = 32,
    band_slots: int = 5,
    tile_shingles: int = 1 << 19,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` (the smallest id in its class) and ``is_duplicate``.

    Two documents share an edge if the weighted Jaccard similarity of their shingle multisets is at least ``threshold``,
    and each class is a connected component. With the default bands, the false negative rate is three in a million at
    similarity 0.8 and under one in a trillion at 0.9. Case and punctuation are ignored. A text shorter than a shingle
    matches only texts with the same words, and a text with no words matches only identical texts. Rows that share an
    id are treated as one document with the edges of all those rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and be at most 1")
    texts, threshold = (
        repartition_small_scan(select_texts_with_ids(documents)),
        threshold - _EPSILON,
    )
    with CheckpointScope(texts) as checkpoints:
        compute_minhash = partial(
            _minhash_batches,
            shingle_words=shingle_words,
            n_bands=n_bands,
            band_slots=band_slots,
        )
        signatures = checkpoints.store(
            texts.mapInArrow(
                compute_minhash, "doc_id long, digest binary, buckets array<long>"
            )
        )
        exact_edges, distinct_signatures = _collapse_exact_duplicates(
            signatures, checkpoints
        )
        bucket_members = _find_bucket_candidates(distinct_signatures, checkpoints)
        pairs = checkpoints.store(bucket_members.select("doc_id", "leader").distinct())
        bags = checkpoints.store(_shingle_candidates(texts, pairs, shingle_words))
        edges = checkpoints.store(
            _verify_pairs(pairs, bags, threshold).union(exact_edges)
        )
        classes = connected_components(edges, checkpoints).toDF("doc_id", "class_id")
        result = _with_class(signatures.select("doc_id").distinct(), classes)

        mixed_members = _filter_mixed_buckets(
            _with_class(bucket_members.select("bucket", "doc_id"), classes), checkpoints
        )
        candidates = _prune_candidates(mixed_members, bags, threshold, checkpoints)
        if not candidates.isEmpty():
            tiles = _group_into_tiles(
                candidates,
                _group_connected_classes(mixed_members, candidates, checkpoints),
                tile_shingles,
            )
            class_edges = tiles.applyInArrow(
                lambda tile: _link_classes(tile, threshold), "one long, other long"
            )
            merged_classes = connected_components(
                checkpoints.store(class_edges), checkpoints
            ).toDF("class_id", "merged_id")
            result = result.join(merged_classes, "class_id", "left").withColumn(
                "class_id", coalesce("merged_id", "class_id")
            )
        is_duplicate = col("doc_id") != col("class_id")
        return materialize(
            result.select("doc_id", "class_id", is_duplicate.alias("is_duplicate"))
        )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate class, breaking ties by text."""
    leader_id_col, row_count_col, row_number_col = unique_column_names(
        documents, "doc_id", "n_rows", "place"
    )
    leaders = cluster_near_duplicates(documents, **options).filter(~col("is_duplicate"))
    leaders = materialize(
        documents.groupBy("doc_id")
        .count()
        .join(leaders, "doc_id", "left_semi")
        .toDF(leader_id_col, row_count_col)
    )
    deduplicated_df = documents.join(
        hint_hash_join(leaders), col("doc_id") == col(leader_id_col)
    )
    # Breaking ties requires sorting the texts, so skip it unless some id has multiple rows.
    if not leaders.filter(col(row_count_col) > 1).isEmpty():
        doc_window = Window.partitionBy("doc_id").orderBy("text")
        deduplicated_df = deduplicated_df.withColumn(
            row_number_col, row_number().over(doc_window)
        ).filter(col(row_number_col) == 1)
    return deduplicated_df.drop(leader_id_col, row_count_col, row_number_col)


def _minhash_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, n_bands: int, band_slots: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        bags = build_shingle_bags(decode_texts(batch["text"]), shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(bags, n_bands * band_slots), n_bands
        )
        digests = [hashlib.sha256(bag).digest()[:16] for bag in bags]
        buckets = to_list_array(np.arange(len(bags) + 1) * n_bands, band_keys.ravel())
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "digest": digests, "buckets": buckets}
        )


def _collapse_exact_duplicates(
    signatures: DataFrame, checkpoints: CheckpointScope
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical bags, returning the edges from duplicates to their leader and the remaining signatures."""
    with_leaders = signatures.join(
        checkpoints.store(_find_group_leaders(signatures, "digest")), "digest", "left"
    )
    is_duplicate = coalesce(col("doc_id") != col("leader"), lit(False))
    distinct_signatures = checkpoints.store(
        with_leaders.filter(~is_duplicate).select("doc_id", "buckets")
    )
    return (
        with_leaders.filter(is_duplicate).select("doc_id", "leader"),
        distinct_signatures,
    )


def _find_bucket_candidates(
    signatures: DataFrame, checkpoints: CheckpointScope
) -> DataFrame:
    """Pair the smallest id in each ``bucket`` (its ``leader``) with every other ``doc_id`` in that bucket."""
    entries = signatures.select("doc_id", explode("buckets").alias("bucket"))
    leaders = checkpoints.store(_find_group_leaders(entries, "bucket"))
    return checkpoints.store(
        entries.join(leaders.hint("shuffle_hash"), "bucket").filter(
            col("doc_id") != col("leader")
        )
    )


def _find_group_leaders(
    df: DataFrame, key_col: str, member_col: str = "doc_id"
) -> DataFrame:
    """Return the smallest member as ``leader`` for each key that has more than one distinct member."""
    min_max_df = df.groupBy(key_col).agg(
        F.min(member_col).alias("leader"), F.max(member_col).alias("last")
    )
    return min_max_df.filter(col("leader") != col("last")).drop("last")


def _shingle_candidates(
    texts: DataFrame, pairs: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``shingles`` for the documents in candidate pairs.

    A Bloom filter selects them without shuffling any text, so a few false positives are included.
    """
    bloom_filter = BloomFilter(
        pairs.select(explode(array(xxhash64("doc_id"), xxhash64("leader"))))
    )

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_text_batches(
            batch.filter(bloom_filter.accepts(batch["key"].to_numpy()))
            for batch in batches
        ):
            bags = [
                bag_to_set(bag)
                for bag in build_shingle_bags(
                    decode_texts(chunk["text"]), shingle_words
                )
            ]
            shingles = to_list_array(
                counts_to_offsets(np.array([len(bag) for bag in bags])),
                np.concatenate(bags),
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": shingles})

    return texts.withColumn("key", xxhash64("doc_id")).mapInArrow(
        shingle_batches, "doc_id long, shingles array<long>"
    )


def _verify_pairs(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    paired_bags = bags.join(hint_hash_join(pairs), "doc_id").join(
        bags.toDF("leader", "leading"), "leader"
    )
    overlap = size(array_intersect("shingles", "leading"))
    is_similar = overlap >= _min_required_overlap(
        size("shingles") + size("leading"), threshold
    )
    return paired_bags.filter(is_similar).select("doc_id", "leader")


def _min_required_overlap(
    summed_sizes: Column | np.ndarray, threshold: float
) -> Column | np.ndarray:
    return summed_sizes * (threshold / (1 + threshold))


def _with_class(df: DataFrame, classes: DataFrame) -> DataFrame:
    return df.join(classes, "doc_id", "left").withColumn(
        "class_id", coalesce("class_id", "doc_id")
    )


def _filter_mixed_buckets(
    bucket_members: DataFrame, checkpoints: CheckpointScope
) -> DataFrame:
    """Keep the non-leader members that share a bucket with a non-leader from another class.

    Leaders have already been compared with every member of their bucket.
    """
    mixed_buckets = checkpoints.store(
        _find_group_leaders(bucket_members, "bucket", "class_id")
    )
    return checkpoints.store(bucket_members.join(mixed_buckets, "bucket", "left_semi"))


def _prune_candidates(
    mixed_members: DataFrame,
    bags: DataFrame,
    threshold: float,
    checkpoints: CheckpointScope,
) -> DataFrame:
    """Return the bags that could match across classes, with their full ``size`` and only cross-class ``shingles``."""
    member_bags = bags.join(
        hint_hash_join(mixed_members.select("doc_id", "class_id").distinct()), "doc_id"
    )
    member_bags = checkpoints.store(
        member_bags.withColumns(
            {"bag_key": xxhash64("shingles"), "size": size("shingles")}
        )
    )
    entries = member_bags.withColumn("shingle", explode("shingles")).drop("shingles")
    cross_class_shingles = checkpoints.store(
        _find_group_leaders(entries, "shingle", "class_id")
    )
    return checkpoints.store(
        entries.join(cross_class_shingles.hint("shuffle_hash"), "shingle", "left_semi")
        .groupBy("doc_id", "class_id", "bag_key", "size")
        .agg(collect_list("shingle").alias("shingles"))
        .withColumn("shingles", array_distinct("shingles"))
        .filter(size("shingles") >= col("size") * threshold)
    )


def _group_connected_classes(
    mixed_members: DataFrame, candidates: DataFrame, checkpoints: CheckpointScope
) -> DataFrame:
    """Map each ``class_id`` to its ``family``: a connected component of classes whose candidates share buckets."""
    bucket_classes = checkpoints.store(
        mixed_members.join(candidates, "doc_id", "left_semi")
        .select("bucket", "class_id")
        .distinct()
    )
    leaders = checkpoints.store(
        _find_group_leaders(bucket_classes, "bucket", "class_id")
    )
    edges = bucket_classes.join(leaders, "bucket").select("class_id", "leader")
    return connected_components(edges, checkpoints).toDF("class_id", "family")


def _group_into_tiles(
    candidates: DataFrame, class_groups: DataFrame, tile_shingles: int
) -> GroupedData:
    """Group candidates so that every pair from different classes of the same ``family`` shares a tile.

    The classes in a family are concatenated and split into blocks. Each document is replicated to the tiles that pair
    its block with a block of a later or earlier class, so a very large class is never paired with itself.
    """
    weight = greatest(size("shingles"), lit(tile_shingles // _MAX_TILE_DOCUMENTS))
    class_weights = (
        candidates.groupBy("class_id")
        .agg(F.sum(weight).alias("load"))
        .join(class_groups, "class_id")
    )
    class_offsets = materialize(
        running_sums(class_weights, ["family"], ["class_id"], ["load"])
    )
    start = col("running_load") - col("load")
    end = col("running_load")
    total = col("total_load")

    def get_block_index(position: Column) -> Column:
        return floor(position / tile_shingles)

    def get_block_range(range_start: Column, range_end: Column) -> Column:
        return when(
            range_start < range_end,
            sequence(get_block_index(range_start), get_block_index(range_end - 1)),
        ).otherwise(array())

    def build_tile(row: Column, column: Column, is_row: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_row).alias("is_row")
        )

    doc_block = get_block_index(start + pmod(xxhash64("doc_id"), col("load")))
    row_tiles = transform(
        get_block_range(end, total),
        lambda other_block: build_tile(doc_block, other_block, True),
    )
    column_tiles = transform(
        get_block_range(lit(0), start),
        lambda other_block: build_tile(other_block, doc_block, False),
    )
    return (
        candidates.join(class_offsets, "class_id")
        .select(
            "family",
            "class_id",
            "size",
            "shingles",
            inline(concat(row_tiles, column_tiles)),
        )
        .groupBy("family", "row", "column")
    )


def _link_classes(tile: pa.Table, threshold: float) -> pa.Table:
    is_row = tile["is_row"].to_numpy()
    rows = tile.filter(is_row)
    columns = tile.filter(~is_row)
    min_overlap = _min_required_overlap(
        rows["size"].to_numpy()[:, None] + columns["size"].to_numpy(), threshold
    )
    matches = _intersection_sizes(rows["shingles"], columns["shingles"]) >= min_overlap
    row_classes = rows["class_id"].to_numpy()
    column_classes = columns["class_id"].to_numpy()
    nodes = roots = np.empty(0, np.int64)
    for offset in range(0, len(matches), 128):
        row_indices, column_indices = np.nonzero(matches[offset : offset + 128])
        nodes, roots = local_connected_components(
            np.r_[nodes, row_classes[offset + row_indices]],
            np.r_[roots, column_classes[column_indices]],
        )
    return pa.table({"one": nodes, "other": roots}).filter(nodes != roots)


def _intersection_sizes(
    row_sets: pa.ChunkedArray, column_sets: pa.ChunkedArray
) -> np.ndarray:
    """Compute the pairwise intersection sizes of the row and column sets as a product of indicator matrices."""
    common_elements = np.intersect1d(
        flatten_lists(row_sets), flatten_lists(column_sets)
    )

    def iter_indicator_matrices(sets: pa.ChunkedArray) -> Iterator[np.ndarray]:
        elements = flatten_lists(sets)
        order = np.argsort(elements)
        order = order[np.isin(elements[order], common_elements)]
        set_indices = owners(list_sizes(sets))[order]
        element_indices = np.searchsorted(common_elements, elements[order])
        for offset in range(0, len(common_elements), _COLUMNS_PER_BATCH):
            batch_slice = slice(
                *np.searchsorted(element_indices, (offset, offset + _COLUMNS_PER_BATCH))
            )
            matrix = np.zeros((len(sets), _COLUMNS_PER_BATCH), np.float32)
            matrix[set_indices[batch_slice], element_indices[batch_slice] - offset] = 1
            yield matrix

    overlaps = np.zeros((len(row_sets), len(column_sets)), np.int32)
    for left, right in zip(
        iter_indicator_matrices(row_sets), iter_indicator_matrices(column_sets)
    ):
        overlaps += (left @ right.T).astype(np.int32)
    return overlaps
