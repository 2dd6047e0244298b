"""Tokenization of documents into pieces of token ids that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from txscore.frames import repartition_small_scan
from txscore.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    flatten_lists,
    list_sizes,
    owners,
    chunk_by_size,
    concat_ranges,
    slice_text_batches,
)
from txscore.llm.corpus import select_texts_with_ids
from txscore.llm.plain_words import (
    PLAIN_WORD_PATTERN,
    PlainWordEncoder,
    supports_plain_word_encoding,
)

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Words are deduplicated within batches of this many bytes, so each is encoded once per batch.
_VOCABULARY_BYTES = 32 << 20
_UNITS_PER_BATCH = 1 << 17
_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into pieces of ``max_length`` plus any remainder.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that the driver can read; executors do not need a copy.
    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and the ``ids`` as
    little-endian 32-bit integers. An empty text yields only the end id, and duplicate rows yield duplicate pieces.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_json = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    use_fast_path = supports_plain_word_encoding(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(broadcast_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _splits_on_whitespace(tokenizer):
            encoded = _tokenize_by_word(
                tokenizer,
                PlainWordEncoder(tokenizer) if use_fast_path else None,
                batches,
            )
        else:
            encoded = _tokenize_by_document(tokenizer, batches)
        for doc_ids, token_ids in encoded:
            yield _chunk_token_ids(doc_ids, token_ids, max_length, end_id)

    texts = select_texts_with_ids(documents).withColumn("text", make_valid_utf8("text"))
    return repartition_small_scan(texts).mapInArrow(tokenize_partition, PIECES_SCHEMA)


def _splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer treats whitespace only as a delimiter, so texts can be encoded word by word."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    probe = f" It's 12 \t{_SEPARATOR} words,\n\nor\r\v\fso . "
    return len(encode(_SEPARATOR)) == 1 and encode(probe) == [
        token_id for word in probe.split() for token_id in encode(word)
    ]


def _tokenize_by_document(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, pa.Array]]:
    for batch in slice_text_batches(batches):
        yield batch["doc_id"], _encode_texts(tokenizer, batch["text"].to_pylist())


def _tokenize_by_word(
    tokenizer: Tokenizer,
    plain_encoder: PlainWordEncoder | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.Array]]:
    for batch in slice_text_batches(batches, _VOCABULARY_BYTES):
        word_indices, vocabulary = _dictionary_encode_words(batch["text"])
        token_ids_by_word = _encode_vocabulary(tokenizer, plain_encoder, vocabulary)
        for start, end in chunk_by_size(list_sizes(word_indices) + 1, _UNITS_PER_BATCH):
            chunk = word_indices[start:end]
            token_ids = token_ids_by_word.take(chunk.flatten())
            offsets = counts_to_offsets(list_sizes(token_ids))[
                counts_to_offsets(list_sizes(chunk))
            ]
            yield batch["doc_id"][start:end], to_list_array(
                offsets, token_ids.flatten()
            )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
    words = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(words.flatten())
    return (
        to_list_array(counts_to_offsets(list_sizes(words)), encoded.indices),
        encoded.dictionary,
    )


def _encode_vocabulary(
    tokenizer: Tokenizer, plain_encoder: PlainWordEncoder | None, words: pa.Array
) -> pa.ListArray:
    if plain_encoder is None:
        batches = (
            words.slice(start, _WORDS_PER_CALL).to_pylist()
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        return pa.chunked_array(
            [_encode_words(tokenizer, batch) for batch in batches], _TOKEN_IDS_TYPE
        ).combine_chunks()
    is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    encoded = [
        plain_encoder.encode(words.filter(is_plain)),
        _encode_vocabulary(tokenizer, None, words.filter(~is_plain)),
    ]
    positions = (
        np.where(is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain))
        - 1
    )
    return pa.concat_arrays(encoded).take(positions)


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Return each word's token ids, using a single tokenizer call for speed unless a word contains the separator."""
    joined = "".join(f"{word} {_SEPARATOR} " for word in words)
    token_ids = np.array(
        tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids,
        np.uint32,
    )
    ends = np.flatnonzero(token_ids == token_ids[-1])
    if len(ends) != len(words):
        return _encode_texts(tokenizer, words)
    return to_list_array(
        counts_to_offsets(np.diff(ends, prepend=-1) - 1), np.delete(token_ids, ends)
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    return pa.array(
        [tokenizer.encode(text, add_special_tokens=False).ids for text in texts],
        _TOKEN_IDS_TYPE,
    )


def _chunk_token_ids(
    doc_ids: pa.Array, token_ids: pa.ListArray, max_length: int, end_id: int
) -> pa.RecordBatch:
    terminated_ids = np.insert(
        flatten_lists(token_ids), counts_to_offsets(list_sizes(token_ids))[1:], end_id
    ).astype("<u4")
    doc_lengths = list_sizes(token_ids).astype(np.int64) + 1
    n_pieces = -(-doc_lengths // max_length)
    doc_indices = owners(n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_length, max_length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": piece_lengths,
            "ids": [
                terminated_ids[start:end].tobytes()
                for start, end in pairwise(counts_to_offsets(piece_lengths))
            ],
        }
    )
