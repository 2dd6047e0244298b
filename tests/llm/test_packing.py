import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    make_corpus,
    to_sorted_tuples,
    make_random_text,
    stored,
    table,
    collect_sorted_tuples,
)
from txscore.llm import bin_genetics as genetics
from txscore.llm.packing import (
    IslandConfig,
    assemble_sequences,
    evolve_packing,
    pack_pieces,
)
from txscore.llm.plain_words import supports_plain_word_encoding
from txscore.llm.queries import TOKENIZER_FILE, packed_documents
from txscore.llm.tokens import tokenize_into_pieces


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force_token_pieces(rows, path, max_length):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), max_length)):
            piece_tokens = ids[start : start + max_length]
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def count_gapless_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_sorted_tuples(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def assert_valid_packing(packing, items, capacity):
    assert (
        Counter(length for lengths in packing.elements() for length in lengths) == items
    )
    assert all(
        0 < sum(lengths) <= capacity and count > 0 for lengths, count in packing.items()
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 20)), st.integers(0, 99))
def test_genetic_operators_keep_every_item_exactly_once(counts, seed):
    items = Counter(counts)
    rng = np.random.default_rng(seed)
    population = [
        genetics.best_fit(Counter(), items, 30),
        genetics.exact_fit(items, 30, rng),
    ]
    for _ in range(3):
        population.append(genetics.crossover(population[-2], population[-1], 30, rng))
        population.append(genetics.mutate(population[-1], 30, rng))
    for packing in population:
        assert_valid_packing(packing, items, 30)


def test_evolution_improves_on_initial_population(spark):
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, 60)
    second = rng.integers(250, 300, 60)
    items = Counter(np.concatenate((first, second, 1000 - first - second)).tolist())
    initial, evolved = (
        evolve_packing(spark, items, 1000, IslandConfig(children=n)) for n in (0, 30)
    )
    assert_valid_packing(evolved, items, 1000)
    assert (
        genetics.packing_cost(evolved)
        < genetics.packing_cost(initial)
        < genetics.packing_cost(genetics.best_fit(Counter(), items, 1000))
    )
    assert evolved.total() <= 61


def test_search_scales_to_large_piece_counts(spark):
    items = Counter({length: 10**10 + length for length in range(1, 129)})
    assert (
        evolve_packing(spark, items, 128).total()
        < genetics.bin_count_lower_bound(items, 128) * 1.0001
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    texts = [
        None,
        "",
        " \n ",
        "~ a~b ~~ It's ΟΔΟΣ é ́x y\x1cz\x85!",
        "a<|endoftext|> 12 😀\0",
    ]
    rows = [
        *enumerate(texts),
        (8, make_random_text(1, 9000)),
        (3, texts[3]),
        (9, "a " * 63),
        (10, "a " * 64),
    ]
    pieces_df = tokenize_into_pieces(
        make_corpus(spark, [*rows, (None, "no id")]), get_tokenizer_path(name), 64
    )
    assert collect_sorted_tuples(pieces_df) == to_sorted_tuples(
        brute_force_token_pieces(rows, get_tokenizer_path(name), 64)
    )


def test_plain_word_encoding_matches_full_tokenizer(spark):
    characters = map(chr, range(0x500))
    rows = [
        (ord(char), f"{char} Ab{char} {char}{char}c, É{char}?! a.{char} word,{char}")
        for char in characters
    ]
    pieces_df = tokenize_into_pieces(make_corpus(spark, rows), get_tokenizer_path(), 64)
    assert collect_sorted_tuples(pieces_df) == to_sorted_tuples(
        brute_force_token_pieces(rows, get_tokenizer_path(), 64)
    )


def test_fast_path_is_enabled_only_for_compatible_tokenizers():
    tokenizer_json = Path(get_tokenizer_path()).read_text(encoding="utf-8")
    assert supports_plain_word_encoding(tokenizer_json)
    assert not supports_plain_word_encoding(tokenizer_json.replace('"NFC"', '"NFD"'))
    assert not supports_plain_word_encoding(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )


def test_sequences_contain_each_piece_at_its_offset(spark, many_partitions):
    rows = [
        (doc_id, make_random_text(doc_id, doc_id % 40)) for doc_id in range(120)
    ] + [(500, "same")] * 60
    packed_df = pack_pieces(
        tokenize_into_pieces(make_corpus(spark, rows), get_tokenizer_path(), 64), 64
    )
    sequences = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert count_gapless_sequences(packed_df, 64) == len(sequences)
    unpacked = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert to_sorted_tuples(unpacked) == to_sorted_tuples(
        brute_force_token_pieces(rows, get_tokenizer_path(), 64)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            table(
                spark,
                [(1, 0, 5), (2, 0, length)],
                "doc_id long, piece int, length long",
            ),
            10,
        )


def test_empty_table(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(make_corpus(spark, []), get_tokenizer_path())
        ).collect()
        == []
    )


def test_query_packs_all_pieces_near_optimally(spark, tables):
    packed_df = packed_documents(spark, tables)
    pieces = list(
        brute_force_token_pieces(
            stored(tables, "documents", "doc_id", "text"), get_tokenizer_path(), 2048
        )
    )
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert collect_sorted_tuples(
        packed_df.drop("sequence_id", "offset")
    ) == to_sorted_tuples(expected)
    items = Counter(piece[3] for piece in pieces)
    assert (
        count_gapless_sequences(packed_df, 2048)
        <= genetics.bin_count_lower_bound(items, 2048) + 1
    )
