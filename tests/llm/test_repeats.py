import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    make_corpus,
    apply_random_edits,
    to_sorted_tuples,
    make_random_text,
    stored,
    collect_sorted_tuples,
)
from txscore.llm.queries import repeated_passages
from txscore.llm.repeats import remove_repeated_passages
from txscore.llm.suffixes import longest_previous_factors


def brute_force_remove_repeats(rows, min_length):
    texts = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    first_doc_by_window = {}
    for doc_id, data in texts:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + min_length], doc_id)
                < doc_id
            ):
                removed_mask[start : start + min_length] = b"\1" * min_length
        span_bounds = np.flatnonzero(np.diff([0, *removed_mask, 0])).tolist()
        kept_bytes = bytes(
            itertools.compress(data, (not is_removed for is_removed in removed_mask))
        )
        yield doc_id, len(data), list(
            zip(span_bounds[::2], span_bounds[1::2])
        ), kept_bytes


def assert_matches_brute_force(spark, rows, min_length, **options):
    actual = remove_repeated_passages(
        make_corpus(spark, rows), min_length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    ]
    assert sorted(actual) == sorted(brute_force_remove_repeats(rows, min_length))


@given(
    st.binary(min_size=1, max_size=40).map(
        lambda data: bytes(byte % 3 + 1 for byte in data)
    )
)
def test_longest_previous_factors_match_brute_force(text):
    suffixes = [text[start:].ljust(len(text), b"\0") for start in range(len(text))]
    matrix = np.frombuffer(b"".join(suffixes), np.uint8).reshape(len(text), -1)
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, earlier]))
                for earlier in suffixes[:start]
            ),
            default=0,
        )
        for start, suffix in enumerate(suffixes)
    ]
    assert longest_previous_factors(matrix, np.arange(len(text))).tolist() == expected


@pytest.mark.parametrize(
    "shard_bytes", [8 << 20, 12_000], ids=["no crowds", "crowded anchors"]
)
def test_edge_cases_match_brute_force(spark, shard_bytes):
    passage = make_random_text(1, 40)
    long_text = make_random_text(2, 12_000)
    rows = [
        (-5, f"{passage} é {passage}"),
        (1, passage[:49]),
        (2, passage[:50]),
        (3, None),
        (4, ""),
        (None, make_random_text(3, 30)),
        (5, make_random_text(3, 30)),
        (5, make_random_text(3, 30)),
        (6, "ß" * 3000),
        (7, f"x{'ß' * 700}y{'ß' * 24}z{'ab' * 300}"),
        (8, "\0" * 120),
        (9, "\0" * 60 + make_random_text(4, 20) * 3),
        (10, make_random_text(5, 10)[:30]),
        (11, make_random_text(5, 10)[30:]),
        (12, make_random_text(5, 10)),
        (13, long_text),
        (2**62, apply_random_edits(long_text, 1, 900)),
        *(
            (
                100 + i,
                f"{make_random_text(i + 50, 9)} {passage[:70]} {make_random_text(i % 7, 12)}",
            )
            for i in range(60)
        ),
    ]
    assert_matches_brute_force(spark, rows, 50, shard_bytes=shard_bytes)


@pytest.mark.parametrize("length", [1, 11])
def test_random_binary_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [
        (rng.randrange(60), "".join(rng.choices("ab", k=rng.randrange(150))))
        for _ in range(80)
    ]
    assert_matches_brute_force(spark, rows, length, shard_bytes=30_000)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no bytes"]
)
def test_empty_corpus(spark, rows):
    assert_matches_brute_force(spark, rows, 50)


def test_texts_are_shuffled_once(spark, tables):
    result = repeated_passages(spark, tables)
    result.collect()
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
        == 2
    )


def test_query_matches_brute_force(spark, tables):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_remove_repeats(
            stored(tables, "documents", "doc_id", "text"), 50
        )
    ]
    assert collect_sorted_tuples(repeated_passages(spark, tables)) == to_sorted_tuples(
        expected
    )
