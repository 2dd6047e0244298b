"""Information-theoretic sanitisation of personal data (Sanchez and Batet, "C-sanitized", 2016).

Redacting an identifier is not enough if it can be inferred from its context. An entity ``c`` carries ``-log p(c)``
bits, and a term ``t`` reveals ``log p(c | t) / p(c)`` of them; their ratio is the term's *disclosure*. Probabilities
are relative document frequencies. A term whose disclosure reaches the threshold is replaced everywhere, even in
documents without the entity: by a broader term if that term is measured to be safe, and otherwise by a placeholder.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    inline,
    lit,
    log,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txscore.frames import broadcast_if_small, repartition_small_scan
from txscore.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    decode_texts,
    mix64,
    owners,
    concat_ranges,
    find_run_bounds,
    slice_text_batches,
)
from txscore.llm.corpus import (
    CheckpointScope,
    hint_hash_join,
    select_texts_with_ids,
    text_key,
    unique_column_names,
)
from txscore.llm.identifiers import (
    IDENTIFIER_KINDS,
    normalise_identifier,
    find_identifiers,
)
from txscore.llm.key_filter import BloomFilter
from txscore.llm.words import WordBatch
from txscore.sources.scratch import materialize

SPAN_KINDS = (*IDENTIFIER_KINDS, "protected", "term")
_SPAN_FIELDS = "kind:string,start:long,end:long,replacement:string"
_TERMS_PER_BATCH = 1 << 21
_PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings that define the protected entities and when a term discloses one.

    Entities are the direct identifiers and the phrases in ``protected``. A term co-occurs with an entity if both appear
    in the same document. They must co-occur in ``min_support`` distinct contexts (the ``window`` words on either side
    of the entity), so that neither chance nor duplicate texts can flag a term. ``broader`` maps words to more general
    terms; any other word is generalised to its first ``stem_length`` characters, as is common for postcodes.
    """

    threshold: float = 0.9
    window: int = 10
    min_support: int = 3
    protected: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    stem_length: int = 3


def find_personal_data(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the ``spans`` to redact for each distinct ``doc_id`` and text (as ``text_key``).

    A span has a ``kind`` from ``SPAN_KINDS``, a ``start`` and an exclusive ``end`` in code points, and a
    ``replacement``. Spans are ordered by start and then by kind. Entities of different kinds may overlap; terms never
    overlap another span. An entity present in every document carries no information, so no term discloses it.
    """
    texts = repartition_small_scan(select_texts_with_ids(documents))
    with CheckpointScope() as checkpoints:
        disclosing_terms = checkpoints.store(
            _find_disclosing_terms(texts, policy, checkpoints)
        )
        candidates = checkpoints.store(
            _find_candidate_spans(texts, BloomFilter(disclosing_terms), policy)
        )
        lookup = broadcast_if_small(disclosing_terms)
        term_spans = (
            candidates.select("doc_id", "text_key", inline("suspects"))
            .join(lookup, "term", "left_semi")
            .join(
                lookup.select(
                    col("term").alias("broader"), lit("[term]").alias("mark")
                ),
                "broader",
                "left",
            )
            .withColumn("replacement", coalesce("mark", "replacement"))
            .select(
                "doc_id",
                "text_key",
                struct("kind", "start", "end", "replacement").alias("span"),
            )
        )
        spans = candidates.select(
            "doc_id", "text_key", explode_outer("entities").alias("span")
        ).union(term_spans)
        return materialize(
            spans.groupBy("doc_id", "text_key").agg(
                _sort_spans(collect_set("span")).alias("spans")
            )
        )


def sanitise(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Redact personal data in the ``text`` column. Overlapping spans are merged and nulls are preserved."""

    def redact_texts(texts, spans):
        return pa.array(
            map(_replace_spans, decode_texts(texts), spans.to_pylist()), pa.string()
        )

    temp_cols = doc_id_col, key_col, spans_col = unique_column_names(
        documents, "doc_id", "text_key", "spans"
    )
    keyed_df = documents.withColumns({doc_id_col: col("doc_id"), key_col: text_key()})
    keyed_df = keyed_df.join(
        hint_hash_join(find_personal_data(documents, policy).toDF(*temp_cols)),
        [doc_id_col, key_col],
    )
    redacted_text = when(
        col("text").isNotNull(), arrow_udf(redact_texts, "string")("text", spans_col)
    )
    return keyed_df.withColumn("text", redacted_text).drop(*temp_cols)


class _TextAnalyser:
    """Extracts entities, words and broader terms from texts according to a policy."""

    def __init__(self, policy: SanitisationPolicy) -> None:
        phrases = "|".join(
            map(
                re.escape, sorted(filter(None, policy.protected), key=len, reverse=True)
            )
        )
        self._protected = (
            re.compile(rf"(?<!\w)(?:{phrases})(?!\w)", re.IGNORECASE)
            if phrases
            else None
        )
        self._stem_length = policy.stem_length
        self._window = policy.window
        source_words = WordBatch(list(policy.broader))
        if (source_words.counts != 1).any():
            raise ValueError("only single words can be given a broader term")
        self._broader = dict(zip(source_words.hashes.tolist(), policy.broader.values()))

    def entities(self, text: str) -> list[tuple[str, int, int]]:
        matches = self._protected.finditer(text) if self._protected else ()
        return find_identifiers(text) + [
            ("protected", *match.span()) for match in matches
        ]

    def broader_terms(self, words: WordBatch) -> np.ndarray:
        terms = mix64(words.stems(self._stem_length)).view(np.int64)
        mapped_indices = np.flatnonzero(
            np.isin(words.hashes, np.fromiter(self._broader, np.int64))
        )
        terms[mapped_indices] = [
            _hash64(self._broader[word].encode())
            for word in words.hashes[mapped_indices].tolist()
        ]
        return terms

    def mentions(self, texts: list[str]) -> Iterator[tuple[dict[int, int], np.ndarray]]:
        """For each text with entities, yield a context hash per entity and all terms outside the entity spans."""
        texts_with_entities = [
            (text, entities) for text in texts if (entities := self.entities(text))
        ]
        if not texts_with_entities:
            return
        words = WordBatch([text for text, _ in texts_with_entities])
        (starts, ends), terms = words.places(), np.column_stack(
            (words.hashes, self.broader_terms(words))
        )
        for text_index, (text, entities) in enumerate(texts_with_entities):
            word_slice = words.of_text(text_index)
            is_outside = _outside_entities_mask(
                starts[word_slice], ends[word_slice], entities
            )
            outside_terms, outside_starts, windows = (
                terms[word_slice][is_outside],
                starts[word_slice][is_outside],
                {},
            )
            for kind, start, end in entities:
                position = np.searchsorted(outside_starts, start)
                window = outside_terms[
                    max(position - self._window, 0) : position + self._window
                ]
                windows.setdefault(
                    _hash64(normalise_identifier(kind, text[start:end]).encode()), []
                ).append(window)
            yield {
                entity: _hash64(np.unique(np.concatenate(parts)))
                for entity, parts in windows.items()
            }, outside_terms

    def generalised(self, word: str, term: int) -> str:
        return self._broader.get(term) or (
            f"{word[: self._stem_length]}*" if word[self._stem_length :] else "[term]"
        )


def _find_disclosing_terms(
    texts: DataFrame, policy: SanitisationPolicy, checkpoints: CheckpointScope
) -> DataFrame:
    """Return each ``term`` (a word or a broader term) whose disclosure of any entity reaches the threshold."""
    mentions = checkpoints.store(_extract_mentions(texts, policy))
    support = count_distinct("wording").alias("support")
    entities = mentions.groupBy("entity").agg(count("*").alias("n_entity"), support)
    entities = checkpoints.store(
        entities.where(col("support") >= policy.min_support).drop("support")
    )
    pairs = checkpoints.store(
        _count_co_occurrences(texts, BloomFilter(entities.select("entity")), policy)
        .groupBy("entity", "term")
        .agg(F.sum("n").alias("n_both"), support)
        .where(col("support") >= policy.min_support)
    )
    frequencies = checkpoints.store(
        _count_document_frequencies(texts, BloomFilter(pairs.select("term")), policy)
    )
    information = -log(col("n_entity") / max(texts.count(), 1))
    disclosure = try_divide(
        log(col("n_both") / col("n_term")) + information, information
    )
    pair_stats = pairs.join(broadcast_if_small(entities), "entity").join(
        frequencies, "term"
    )
    return pair_stats.where(disclosure >= policy.threshold).select("term").distinct()


def _extract_mentions(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return one row per document and ``entity``, with the entity's context hash in ``wording``."""
    analyser = _TextAnalyser(policy)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            if mentions := [
                pair
                for contexts, _ in analyser.mentions(decode_texts(batch["text"]))
                for pair in contexts.items()
            ]:
                yield pa.record_batch(
                    list(np.array(mentions, np.int64).T), ["entity", "wording"]
                )

    return texts.select("text").mapInArrow(scan_partition, "entity long, wording long")


def _count_co_occurrences(
    texts: DataFrame, entity_filter: BloomFilter, policy: SanitisationPolicy
) -> DataFrame:
    """Return partial counts ``n`` of the documents containing both a ``term`` and an ``entity`` that passes the filter.

    Each output batch puts a pair's entire count on the pair's first row. It includes at most ``min_support`` contexts
    per pair, which is enough to check the support threshold.
    """
    analyser = _TextAnalyser(policy)

    def aggregate_counts(buffer: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        entities, contexts, term_arrays = zip(*buffer)
        sizes = list(map(len, term_arrays))
        columns = np.stack(
            (
                np.repeat(entities, sizes),
                np.concatenate(term_arrays),
                np.repeat(contexts, sizes),
            )
        )
        columns = columns[:, np.lexsort(columns[::-1])]
        pair_counts = np.diff(find_run_bounds(*columns[:2]))
        columns = columns[:, find_run_bounds(*columns)[:-1]]
        n_contexts = np.diff(find_run_bounds(*columns[:2]))
        context_ranks = concat_ranges(0, n_contexts)
        columns = np.vstack(
            (columns, np.repeat(pair_counts, n_contexts) * (context_ranks == 0))
        )
        capped_columns = columns[:, context_ranks < max(policy.min_support, 1)]
        return pa.record_batch(list(capped_columns), ["entity", "term", "wording", "n"])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in slice_text_batches(batches):
            for contexts, terms in analyser.mentions(decode_texts(batch["text"])):
                entities = np.fromiter(contexts, np.int64)
                matched_entities = entities[entity_filter.accepts(entities)].tolist()
                if not matched_entities or not terms.size:
                    continue
                distinct_terms = np.unique(terms)
                for entity in matched_entities:
                    buffer.append((entity, contexts[entity], distinct_terms))
                    n_buffered += len(distinct_terms)
                    if n_buffered >= _PAIRS_PER_BATCH:
                        yield aggregate_counts(buffer)
                        buffer, n_buffered = [], 0
        if buffer:
            yield aggregate_counts(buffer)

    return texts.select("text").mapInArrow(
        scan_partition, "entity long, term long, wording long, n long"
    )


def _count_document_frequencies(
    texts: DataFrame, term_filter: BloomFilter, policy: SanitisationPolicy
) -> DataFrame:
    """Return the document frequency of each term that passes the filter."""
    analyser = _TextAnalyser(policy)

    def aggregate_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(buffer), return_counts=True)), ["term", "n"]
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_text_batches(batches):
            words = WordBatch(decode_texts(batch["text"]))
            terms = np.column_stack(
                (words.hashes, analyser.broader_terms(words))
            ).ravel()
            matched_indices = np.flatnonzero(term_filter.accepts(terms))
            terms_by_text = np.split(
                terms[matched_indices],
                np.searchsorted(matched_indices, 2 * words.bounds[1:-1]),
            )
            buffer.append(
                np.concatenate([np.unique(text_terms) for text_terms in terms_by_text])
            )
            if sum(map(len, buffer)) >= _TERMS_PER_BATCH:
                yield aggregate_counts(buffer)
                buffer = []
        if buffer:
            yield aggregate_counts(buffer)

    return (
        texts.select("text")
        .mapInArrow(scan_partition, "term long, n long")
        .groupBy("term")
        .agg(F.sum("n").alias("n_term"))
    )


def _find_candidate_spans(
    texts: DataFrame, term_filter: BloomFilter, policy: SanitisationPolicy
) -> DataFrame:
    """Return each document's entity spans (``entities``) and candidate disclosing term spans (``suspects``)."""
    analyser = _TextAnalyser(policy)
    schema = StructType.fromDDL(
        f"doc_id long, text_key long, entities array<struct<{_SPAN_FIELDS}>>, "
        f"suspects array<struct<{_SPAN_FIELDS},term:long,broader:long>>"
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            strings = decode_texts(batch["text"])
            words, entities = WordBatch(strings), [
                analyser.entities(text) for text in strings
            ]
            is_candidate = term_filter.accepts(words.hashes)
            columns = np.stack(
                (*words.places(), words.hashes, analyser.broader_terms(words))
            )
            candidate_spans = [[] for _ in strings]
            for text_index in np.unique(owners(words.counts)[is_candidate]):
                matches = columns[:, words.of_text(text_index)][
                    :, is_candidate[words.of_text(text_index)]
                ]
                candidate_spans[text_index] = [
                    (
                        "term",
                        start,
                        end,
                        analyser.generalised(strings[text_index][start:end], term),
                        term,
                        broader,
                    )
                    for start, end, term, broader in matches.T[
                        _outside_entities_mask(
                            matches[0], matches[1], entities[text_index]
                        )
                    ].tolist()
                ]
            entity_spans = [
                [(kind, start, end, f"[{kind}]") for kind, start, end in spans]
                for spans in entities
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["text_key"], entity_spans, candidate_spans],
                to_arrow_schema(schema),
            )

    return texts.withColumn("text_key", text_key()).mapInArrow(scan_partition, schema)


def _outside_entities_mask(
    starts: np.ndarray, ends: np.ndarray, entities: list[tuple[str, int, int]]
) -> np.ndarray:
    """Flag words that overlap no entity, i.e. every entity starting before the word's end has ended by its start."""
    entity_starts, entity_ends = (
        sorted(entity[field_index] for entity in entities) for field_index in (1, 2)
    )
    return np.searchsorted(entity_starts, ends) == np.searchsorted(
        entity_ends, starts, "right"
    )


def _hash64(content: bytes | np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), signed=True)


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            array_position(lit(list(SPAN_KINDS)), span["kind"]),
            span.alias("span"),
        )

    return array_sort(transform(spans, with_sort_key))["span"]


def _replace_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], span["replacement"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
