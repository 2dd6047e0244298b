"""Nearest-centroid language identification, using several TF-IDF centroids per language.

A text is rejected if it is much further from its nearest centroid than that language's training texts are. Short texts
are always further away, so each text is compared against texts with a similar number of distinct n-grams.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    from_json,
    get,
    lit,
    log2,
    row_number,
    shiftright,
    when,
)
from pyspark.sql.types import StructType

from txscore.frames import create_local_df, repartition_small_scan
from txscore.functions.arrays import string_array
from txscore.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    decode_texts,
    flatten_lists,
    list_sizes,
    slice_text_batches,
)
from txscore.llm.corpus import CheckpointScope, text_key
from txscore.llm.ngram_vectors import (
    FEATURE_BITS,
    N_FEATURES,
    SparseVectors,
    count_ngrams,
    spherical_k_means,
)
from txscore.sources.scratch import checkpoint, materialize

UNDETERMINED = "und"
NEAREST_COLUMN = "nearest"
# The model is broadcast. This limit allows 256 languages with four centroids each.
MAX_MODEL_BYTES = 256 << 20
_N_SIZE_CLASSES = FEATURE_BITS + 2
_NEAREST_SCHEMA = "number int, cosine double, size_class int"


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid model. ``owners`` maps each column of ``centroids`` to an index into ``languages``.

    ``typical_cosines`` holds the training texts' mean cosine similarity to their centroid, by language and size class.
    """

    longest_ngram: int
    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    typical_cosines: np.ndarray | None = None

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest language index, cosine similarity and size class.

        The index is -1 if the text has no letters or the model has no languages.
        """
        vectors = count_ngrams(decode_texts(texts), self.longest_ngram).weighted(
            self.idf
        )
        size_classes = np.frexp(vectors.sizes)[1]
        if not len(self.owners):
            return np.full(len(texts), -1), np.zeros(len(texts)), size_classes
        cosines = vectors.cosines(self.centroids)
        return (
            np.where(size_classes > 0, self.owners[cosines.argmax(axis=1)], -1),
            cosines.max(axis=1),
            size_classes,
        )


def fit_languages(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    sample_rows: int = 1000,
    longest_ngram: int = 3,
    *,
    calibrate: bool = True,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with no language label or no letters.

    Each language's centroids are clustered from at most ``sample_rows`` of its distinct texts, sampled by hash.
    Document frequencies and rejection thresholds are computed from all rows. Languages are weighted equally in the
    document frequencies, so that the n-grams of the largest language are not down-weighted.

    Callers that already score the training texts can disable ``calibrate`` and call ``calibrate_model`` afterwards.
    """
    train_df = labelled_df.select(
        col("text").cast("string").alias("text"),
        col("lang").cast("string").alias("lang"),
    )
    train_df = repartition_small_scan(
        train_df.filter(col("lang").isNotNull() & _has_letter())
    )
    max_languages = MAX_MODEL_BYTES // (4 * N_FEATURES * centroids_per_language)
    # Checkpoint the keys so that the per-language counts and samples share one scan of the texts.
    keys = checkpoint(train_df.select("lang", text_key().alias("key")))
    counts = dict(keys.groupBy("lang").count().limit(max_languages + 1).collect())
    if len(counts) > max_languages:
        raise ValueError(
            f"a model has room for {max_languages} languages with {centroids_per_language} centroids each"
        )
    languages = tuple(sorted(counts))
    records = (
        {"lang": name, "number": index, "share": 1 / counts[name]}
        for index, name in enumerate(languages)
    )
    language_lookup = create_local_df(
        train_df.sparkSession, records, "lang string, number long, share double"
    )
    train_df = train_df.join(broadcast(language_lookup), "lang")

    frequencies = _sum_document_frequencies(train_df, longest_ngram) / max(
        len(languages), 1
    )
    idf = 1 - np.log(frequencies + 1 / (sum(counts.values()) + 1))
    sampled_keys = select_smallest_keys(
        keys.join(broadcast(language_lookup), "lang"), sample_rows
    )
    centroids, language_indices = _fit_centroids(
        train_df, sampled_keys, idf, centroids_per_language, longest_ngram
    )
    model = LanguageModel(longest_ngram, languages, idf, centroids, language_indices)
    return (
        calibrate_model(model, score_texts(train_df.select("text", "lang"), model))
        if calibrate
        else model
    )


def training_label() -> Column:
    """Return ``lang`` as the training label, or null if the text has no letters to train on."""
    return when(_has_letter(), col("lang").cast("string"))


def _has_letter() -> Column:
    return col("text").cast("string").rlike(r"\p{L}")


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with a ``nearest`` struct of the predicted language ``number``, ``cosine`` and ``size_class``."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))
    schema = StructType(list(documents.drop("text").schema)).add(
        NEAREST_COLUMN, StructType.fromDDL(_NEAREST_SCHEMA)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(**broadcast_model.value)
        for batch in batches:
            yield batch.append_column(
                NEAREST_COLUMN, _find_nearest_language(local_model, batch["text"])
            ).select(schema.names)

    return documents.withColumn("text", col("text").cast("string")).mapInArrow(
        score_batches, schema
    )


def calibrate_model(model: LanguageModel, scored_df: DataFrame) -> LanguageModel:
    """Return the model with ``typical_cosines`` computed from the ``nearest`` and ``lang`` of its training rows.

    Each value is the mean over correctly classified texts. Size classes with no such texts are interpolated.
    """
    correct_df = scored_df.filter(
        _language_name(model, col(NEAREST_COLUMN)["number"]) == col("lang")
    ).select(f"{NEAREST_COLUMN}.*")
    curves = [{0: 0.0} for _ in model.languages]
    for language_index, size_class, cosine in sorted(
        correct_df.groupBy("number", "size_class").avg("cosine").collect()
    ):
        curves[language_index][size_class] = cosine
    interpolated = [
        np.interp(range(_N_SIZE_CLASSES), list(curve), list(curve.values()))
        for curve in curves
    ]
    return replace(
        model, typical_cosines=np.reshape(interpolated, (-1, _N_SIZE_CLASSES))
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_closeness: float = 0.5,
    *,
    nearest: Column | None = None,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity to the nearest centroid) and ``rejected``, using only ``text``.

    A text is rejected if its score is below ``min_closeness`` times the typical score, but is still assigned the
    nearest language. Ties are broken by language name. If the text is null or has no letters, or the model has no
    languages, the result is ``und`` with score 0 and rejected. Existing columns with these names are overwritten. For
    documents already scored by ``score_texts``, pass their ``nearest`` column in place of the text.
    """
    return documents.withColumns(
        _prediction_columns(documents, model, min_closeness, nearest)
    )


def drop_rejected(
    documents: DataFrame, model: LanguageModel, min_closeness: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, leaving the other rows unchanged."""
    return documents.filter(
        ~_prediction_columns(documents, model, min_closeness)["rejected"]
    )


def _prediction_columns(
    documents: DataFrame,
    model: LanguageModel,
    min_closeness: float,
    nearest: Column | None = None,
) -> dict[str, Column]:
    if model.typical_cosines is None:
        raise ValueError(
            "the model has no typical cosines yet; pass it through calibrated() first"
        )
    if nearest is None:
        broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))
        score_udf = arrow_udf(
            lambda texts: _find_nearest_language(
                LanguageModel(**broadcast_model.value), texts
            ),
            _NEAREST_SCHEMA,
        )
        nearest = score_udf(col("text").cast("string"))
    language_index = nearest["number"]
    cosine = nearest["cosine"]
    thresholds = from_json(
        lit(json.dumps((min_closeness * model.typical_cosines).tolist())),
        "array<array<double>>",
    )
    rejected = (language_index < 0) | (
        cosine < get(get(thresholds, language_index), nearest["size_class"])
    )
    return {
        "lang_pred": coalesce(_language_name(model, language_index), lit(UNDETERMINED)),
        "score": cosine,
        "rejected": rejected,
    }


def _language_name(model: LanguageModel, language_index: Column) -> Column:
    return get(string_array(model.languages), language_index)


def _find_nearest_language(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    batches = slice_text_batches([pa.record_batch({"text": texts})])
    language_indices, cosines, size_classes = map(
        np.concatenate, zip(*(model.nearest(batch["text"]) for batch in batches))
    )
    columns = {
        "number": language_indices.astype(np.int32),
        "cosine": cosines,
        "size_class": size_classes,
    }
    return pa.record_batch(columns).to_struct_array()


def _sum_document_frequencies(train_df: DataFrame, longest_ngram: int) -> np.ndarray:
    """Return each feature's relative document frequency within each language, summed over all languages."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(N_FEATURES)
        for batch in slice_text_batches(batches):
            vectors = count_ngrams(decode_texts(batch["text"]), longest_ngram)
            np.add.at(
                frequencies,
                vectors.features,
                np.repeat(batch["share"].to_numpy(), vectors.sizes),
            )
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(frequencies),
                "share": frequencies[frequencies > 0],
            }
        )

    partial_sums = train_df.select("text", "share").mapInArrow(
        sum_partition, "feature long, share double"
    )
    totals = (
        partial_sums.groupBy("feature").agg(F.sum("share").alias("share")).toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["share"].to_numpy(), N_FEATURES
    )


def select_smallest_keys(keyed_df: DataFrame, n_keys: int) -> DataFrame:
    """Return the ``n_keys`` smallest distinct ``key`` hashes per language ``number``, with their rank as ``draw``.

    Keys are first counted in ranges that double in width. Only the ranges needed for the result are ranked, so a task
    processes at most about ``2 * n_keys`` keys per language, regardless of the language's size.
    """
    key_offset = shiftright("key", 11) + (1 << 52) + 1
    language_window = Window.partitionBy("number")
    preceding_count = F.sum("count").over(language_window.orderBy("range")) - col(
        "count"
    )
    with CheckpointScope() as checkpoints:
        keys = checkpoints.store(
            keyed_df.select("number", "key").distinct()
        ).withColumn("range", ceil(log2(key_offset)))
        required_ranges = (
            keys.groupBy("number", "range")
            .count()
            .withColumn("below", preceding_count)
            .filter(col("below") < n_keys)
        )
        # Safe to broadcast: at most 54 ranges per language, and the number of languages is bounded.
        candidate_keys = keys.join(
            broadcast(required_ranges), ["number", "range"], "left_semi"
        )
        ranked_keys = candidate_keys.select(
            "number",
            "key",
            row_number().over(language_window.orderBy("key")).alias("draw"),
        )
        return materialize(ranked_keys.filter(col("draw") <= n_keys))


def _fit_centroids(
    train_df: DataFrame,
    sampled_keys: DataFrame,
    idf: np.ndarray,
    k: int,
    longest_ngram: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids and their language indices. Sampling uses hashes, so only sampled texts are shuffled."""
    keyed_df = train_df.select("number", "text", text_key().alias("key"))
    # Safe to broadcast: at most sample_rows keys per language, and the number of languages is bounded.
    sample_df = keyed_df.join(broadcast(sampled_keys), ["number", "key"])

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            offsets, features, values = count_ngrams(
                decode_texts(batch["text"]), longest_ngram
            ).weighted(idf)
            list_columns = {
                "features": to_list_array(offsets, features.astype(np.int32)),
                "values": to_list_array(offsets, values),
            }
            yield pa.record_batch(
                {"number": batch["number"], "draw": batch["draw"]} | list_columns
            )

    def cluster_language(samples: pa.Table) -> pa.Table:
        samples = samples.sort_by("draw")
        vectors = SparseVectors(
            counts_to_offsets(list_sizes(samples["features"])),
            flatten_lists(samples["features"]),
            flatten_lists(samples["values"]),
        )
        centroids = spherical_k_means(vectors, k).T.ravel()
        return pa.table({"number": samples["number"][:1], "centroids": [centroids]})

    vectors_df = sample_df.mapInArrow(
        vectorise, "number long, draw int, features array<int>, values array<float>"
    )
    by_language = vectors_df.dropDuplicates(["number", "draw"]).groupBy("number")
    centroid_table = (
        by_language.applyInArrow(
            cluster_language, "number long, centroids array<float>"
        )
        .toArrow()
        .sort_by("number")
    )
    language_indices = np.repeat(
        centroid_table["number"].to_numpy(),
        list_sizes(centroid_table["centroids"]) // N_FEATURES,
    )
    return (
        np.ascontiguousarray(
            flatten_lists(centroid_table["centroids"]).reshape(-1, N_FEATURES).T
        ),
        language_indices,
    )
