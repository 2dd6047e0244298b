import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    make_corpus,
    make_random_text,
    stored,
    table,
    collect_sorted_tuples,
)
from txscore.llm.language import (
    LanguageModel,
    drop_rejected,
    fit_languages,
    identify_languages,
    select_smallest_keys,
)
from txscore.llm.ngram_vectors import count_ngrams
from txscore.llm.queries import document_languages

# Synthetic languages. The last one uses two scripts.
ALPHABETS = [
    ("aa", "aeklmnt"),
    ("bb", "aourstvz"),
    ("cc", "бгдежзи"),
    ("cc", "ijpqwxy"),
]


def make_labelled_df(spark, rows):
    return table(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def training():
    rows = [
        (make_random_text(seed, 3 + seed**2 % 400, letters), lang)
        for lang, letters in ALPHABETS
        for seed in range(60)
    ]
    return [
        *rows,
        *[rows[5]] * 120,
        (None, "aa"),
        ("123", "digits"),
        (make_random_text(1, 50), None),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_languages(make_labelled_df(spark, training), sample_rows=50)


def test_ngram_counts_match_brute_force_on_padded_words():
    texts = ["Banana, banana! ÉA é", "", "12", "b"]
    offsets, _, counts = count_ngrams(texts, 3)
    for index, words in enumerate([["banana", "banana", "éa", "é"], [], [], ["b"]]):
        padded = [f" {word} " for word in words]
        ngrams = Counter(
            word[i : i + n]
            for word in padded
            for n in (1, 2, 3)
            for i in range(len(word) + 1 - n)
        )
        del ngrams[" "]
        assert sorted(counts[offsets[index] : offsets[index + 1]]) == sorted(
            ngrams.values()
        )


@pytest.mark.parametrize("longest", [1, 2, 3, 6])
def test_ngram_counts_are_independent_of_other_texts_in_batch(longest):
    texts = ["", "a", "a", "1", "", "a\0a", "İ漢😀é  b", " a.", "?"]
    offsets, features, counts = count_ngrams(texts, longest)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        expected = count_ngrams([text], longest)
        assert np.array_equal(
            features[start:end], expected.features
        ) and np.array_equal(counts[start:end], expected.values)
        assert (end > start) == any(map(str.isalpha, text))


def test_count_ngrams_has_bounded_peak_memory():
    text = make_random_text(1, 50_000)
    tracemalloc.start()
    count_ngrams([text], 3)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 40 * len(text)


def test_identifies_and_accepts_unseen_texts_of_any_length(spark, model):
    cases = [
        (lang, make_random_text(1000 + n, n, letters))
        for lang, letters in ALPHABETS
        for n in (3, 40, 60_000)
    ]
    predictions = (
        identify_languages(
            make_corpus(spark, enumerate(text for _, text in cases)), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in cases]
    assert all(0 < row.score <= 1 and not row.rejected for row in predictions)
    assert (
        min(row.score for row in predictions[2::3]) > 0.9
    ), "each script has a centroid of its own"


def test_rejects_unknown_languages_and_texts_without_letters(spark, model):
    rows = [
        (1, make_random_text(1, 200, "αβγδεζηθ")),
        (2, "aaaa " * 99 + make_random_text(2, 99, "bcdfgh")),
    ]
    rows += [(3, None), (4, ""), (None, "12 ?")]
    predictions = {
        row.doc_id: row
        for row in identify_languages(make_corpus(spark, rows), model).collect()
    }
    assert all(row.rejected for row in predictions.values())
    assert predictions[1].lang_pred in model.languages == ("aa", "bb", "cc")
    assert {
        (predictions[doc_id].lang_pred, predictions[doc_id].score)
        for doc_id in (3, 4, None)
    } == {("und", 0)}


def test_long_texts_are_not_truncated(spark, model):
    text = f"{make_random_text(1, 20_000, ALPHABETS[0][1])} {make_random_text(2, 60_000, ALPHABETS[1][1])}"
    assert (
        identify_languages(make_corpus(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def test_partitioning_does_not_change_the_model(spark, training, model):
    refit_model = fit_languages(
        make_labelled_df(spark, training[::-1]).repartition(11), sample_rows=50
    )
    np.testing.assert_allclose(refit_model.centroids, model.centroids, atol=1e-6)


def test_fit_scans_input_four_times(spark, training):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    df = make_labelled_df(spark, training).select("text", "lang")
    df = df.repartition(spark.sparkContext.defaultParallelism).checkpoint()
    fit_languages(df.mapInArrow(count_rows, df.schema), sample_rows=50)
    assert n_read.value == 4 * len(training)


def test_empty_tables(spark, model):
    predictions_df = identify_languages(
        make_corpus(spark, [(1, "text")]), fit_languages(make_labelled_df(spark, []))
    )
    assert collect_sorted_tuples(predictions_df, "lang_pred", "rejected") == [
        ("und", True)
    ]
    assert identify_languages(make_corpus(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, tables):
    labels = dict(stored(tables, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, tables).collect()
    held_out = [
        row for row in predictions if zlib.crc32(str(row.doc_id).encode()) % 4 == 2
    ]
    assert len(predictions) == len(labels) and held_out == [
        row for row in predictions if row.held_out
    ]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97
    assert np.mean([row.rejected for row in predictions]) < 0.01


def test_query_scores_each_text_once_and_matches_direct_fit_on_edge_cases(
    spark, training, tmp_path, monkeypatch
):
    edge_cases = [
        ("", "bb"),
        ("42", "und"),
        ("abc", "und"),
        (None, None),
        (make_random_text(1, 99, "αβγ"), None),
        (make_random_text(2, 99), "aa"),
    ]
    rows = [
        (index % 300 or None, *row) for index, row in enumerate(training + edge_cases)
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    documents = documents.selectExpr("*", "crc32(string(doc_id)) % 4 = 2 AS held_out")
    expected_df = identify_languages(
        documents, fit_languages(documents.filter("NOT held_out"))
    ).drop("text", "lang")
    expected = collect_sorted_tuples(expected_df)
    n_scored = spark.sparkContext.accumulator(0)
    original_nearest = LanguageModel.nearest

    def nearest_spy(model, texts):
        n_scored.add(len(texts))
        return original_nearest(model, texts)

    monkeypatch.setattr(LanguageModel, "nearest", nearest_spy)
    assert collect_sorted_tuples(document_languages(spark, str(tmp_path))) == expected
    assert n_scored.value == len(rows)


def test_query_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert document_languages(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("judge", [identify_languages, drop_rejected])
def test_prediction_plan_has_one_python_udf_call(spark, model, judge, capsys):
    judge(make_corpus(spark, [(1, "text")]), model).explain()
    assert capsys.readouterr().out.count("<lambda>(") == 1


def test_samples_smallest_distinct_keys_per_language(spark):
    uniform_keys = np.random.default_rng(0).integers(-(2**63), 2**63, 3000).tolist()
    keys_by_lang = [
        uniform_keys + [min(uniform_keys)] * 1000,
        [2**63 - 1, 0, -(2**63)],
        list(range(200)),
    ]
    rows = [(lang_id, key) for lang_id, keys in enumerate(keys_by_lang) for key in keys]
    expected = [
        (lang_id, key, rank)
        for lang_id, keys in enumerate(keys_by_lang)
        for rank, key in enumerate(sorted(set(keys))[:50], 1)
    ]
    keys_df = spark.createDataFrame(rows, "number long, key long")
    assert sorted(collect_sorted_tuples(select_smallest_keys(keys_df, 50))) == expected
