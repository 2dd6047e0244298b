import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    CLASHING_NAMES,
    make_corpus,
    make_random_text,
    stored,
    table,
    collect_sorted_tuples,
    words_of,
)
from txscore.llm import decontamination
from txscore.llm.alignment import EDIT, MATCH, local_alignment
from txscore.llm.decontamination import drop_contaminated, find_leaks
from txscore.llm.queries import benchmark_leaks


def brute_force_alignment_score(item, passage):
    matrix = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, item_word in enumerate(item):
        for column, passage_word in enumerate(passage):
            diagonal_score = matrix[row, column] + (
                MATCH if item_word == passage_word else -EDIT
            )
            gap_score = max(matrix[row, column + 1], matrix[row + 1, column]) - EDIT
            matrix[row + 1, column + 1] = max(0, diagonal_score, gap_score)
    return matrix.max()


def items(spark, rows):
    return table(spark, rows, "item_id long, text string")


@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_local_alignment_matches_brute_force(item, passage):
    score, start, end = local_alignment(np.array(item), np.array(passage))
    assert (
        score
        == brute_force_alignment_score(item, passage)
        == brute_force_alignment_score(item, passage[start:end])
    )


def test_finds_exact_and_edited_copies_without_false_positives(spark):
    item = make_random_text(1, 40)
    common_phrase = "which of the following"
    words = item.split()
    copies = [
        item,
        item.upper().replace(" ", ",\n"),
        " ".join("changed" if i % 4 == 3 else word for i, word in enumerate(words)),
        " ".join(
            f"{word} added" if i % 5 == 4 else word for i, word in enumerate(words)
        ),
        " ".join(word for i, word in enumerate(words) if i % 6),
        " ".join(words[10:25]),
    ]
    rows = [
        (n, f"😀 {make_random_text(n + 10, 30)} {copy} {make_random_text(n + 20, 30)}")
        for n, copy in enumerate(copies)
    ]
    clean = [" ".join(words[:6]), " ".join(reversed(words)), None, ""]
    clean += [f"{make_random_text(n, 3)} {common_phrase} x{n}" for n in range(50, 99)]
    benchmark = [
        (7, item),
        (7, item),
        (8, f"{common_phrase} {make_random_text(2, 20)}"),
        (9, None),
        (10, "too short"),
        (None, item),
    ]
    leaks_df = find_leaks(
        make_corpus(spark, [*rows, rows[0], (None, item), *enumerate(clean, 100)]),
        items(spark, benchmark),
    )
    expected = [
        (doc_id, 7, brute_force_alignment_score(words, words_of(text)) / 80)
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id", "score") == expected
    exact_match = leaks_df.filter("doc_id = 0").first()
    assert rows[0][1][exact_match.start : exact_match.end] == item


def test_drops_edited_copies_in_skewed_corpus_and_long_text(spark, many_partitions):
    item = make_random_text(1, 40)
    copy = " ".join(
        "changed" if i % 4 == 3 else word for i, word in enumerate(item.split())
    )
    rows = [
        (
            n,
            f"{make_random_text(n + 10, 9)} {'' if n % 3 else copy} {make_random_text(n + 900, 9)}",
        )
        for n in range(300)
    ]
    rows.append((300, f"{make_random_text(2, 80_000)} {copy}"))
    clean_df = drop_contaminated(
        make_corpus(spark, rows), items(spark, [(1, item), (2, item)])
    )
    assert clean_df.columns == ["doc_id", "text", *CLASHING_NAMES]
    assert sorted(collect_sorted_tuples(clean_df, "doc_id", "text")) == [
        row for row in rows if row[0] % 3
    ]


def test_finds_hundreds_of_distinct_edited_copies_and_excerpts(spark):
    # Synthetic edits: each copy replaces every fourth word with one unique to that copy.
    copy_source = make_random_text(1, 40).split()
    excerpt_source = make_random_text(2, 60).split()
    texts = [
        " ".join(
            f"x{n}y{i}" if i % 4 == 3 else word for i, word in enumerate(copy_source)
        )
        for n in range(300)
    ]
    excerpts = [
        [
            f"x{n}y{i}" if i % 5 == 4 else word
            for i, word in enumerate(excerpt_source[20:39])
        ]
        for n in range(300)
    ]
    texts += [
        " ".join([make_random_text(n + 10, 5), *excerpt, make_random_text(n + 900, 5)])
        for n, excerpt in enumerate(excerpts)
    ]
    leaks_df = find_leaks(
        make_corpus(spark, enumerate(texts)),
        items(spark, enumerate(map(" ".join, (copy_source, excerpt_source)))),
    )
    expected = {(n, 0, 51 / 80) for n in range(300)} | {
        (n, 1, 29 / 120) for n in range(300, 600)
    }
    assert (
        set(collect_sorted_tuples(leaks_df, "doc_id", "item_id", "score")) == expected
    )


def test_chunked_search_matches_brute_force_for_items_with_common_phrase(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "WORDS_PER_PART", 100)
    rng = np.random.default_rng(0)
    common_phrase = "which of the following".split()
    samples = [
        common_phrase + [f"w{word}" for word in rng.integers(0, 3 + n % 9, 16)]
        for n in range(72)
    ]
    benchmark, texts = samples[:12], samples[12:]
    scores = {
        (n, k): brute_force_alignment_score(benchmark[k], texts[n])
        for n in range(60)
        for k in range(12)
    }
    expected = {(*pair, score / 40) for pair, score in scores.items() if score >= 20}
    documents = make_corpus(spark, enumerate(map(" ".join, texts)))
    leaks_df = find_leaks(documents, items(spark, enumerate(map(" ".join, benchmark))))
    assert (
        expected
        and set(collect_sorted_tuples(leaks_df, "doc_id", "item_id", "score"))
        == expected
    )


@pytest.mark.parametrize("n_documents, n_items", [(0, 1), (1, 0)])
def test_empty_tables(spark, n_documents, n_items):
    rows = [(1, make_random_text(1, 30))]
    assert (
        find_leaks(
            make_corpus(spark, rows[:n_documents]), items(spark, rows[:n_items])
        ).collect()
        == []
    )


def test_query_finds_documents_with_13_gram_overlap(spark, tables):
    def extract_ngrams(text):
        return set(zip(*(words_of(text)[offset:] for offset in range(13))))

    benchmark = [
        (item_id, extract_ngrams(text))
        for item_id, text in stored(tables, "benchmark", "item_id", "text")
    ]
    documents = [
        (doc_id, extract_ngrams(text))
        for doc_id, text in stored(tables, "documents", "doc_id", "text")
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, doc_ngrams in documents
        for item_id, item_ngrams in benchmark
        if doc_ngrams & item_ngrams
    }
    assert (
        expected
        and set(
            collect_sorted_tuples(benchmark_leaks(spark, tables), "doc_id", "item_id")
        )
        == expected
    )
