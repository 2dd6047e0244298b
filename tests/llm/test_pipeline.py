import pytest

import corpus_pipeline
from tests.llm.samples import (
    apply_random_edits,
    make_random_text,
    table,
    collect_sorted_tuples,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = make_random_text(9000, 30)


def write_tables(spark, tables_dir, texts):
    rows = [
        (doc_id, text, "xx" if text and text.isascii() else None, None, len(text or ""))
        for doc_id, text in texts
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )


def test_each_stage_drops_expected_documents(spark, tmp_path):
    footer = "\n".join(make_random_text(seed, 6) for seed in (901, 902, 903))
    clean = {
        doc_id: make_random_text(doc_id, 20 + 10 * doc_id) for doc_id in range(30)
    } | {30: footer, 31: make_random_text(31, 20_000)}
    dirty = {
        40: make_random_text(40, 150, "αβγδεζηθ"),
        41: None,
        42: "",
        43: footer,
        44: f"{make_random_text(44, 50)}\n{footer}",
        45: apply_random_edits(clean[20], 1, 1),
        46: f"{make_random_text(46, 90)} {BENCHMARK_ITEM}",
    }
    write_tables(
        spark,
        tmp_path,
        [*(clean | dirty).items(), (3, clean[3]), (None, make_random_text(99, 40))],
    )
    docs, dropped_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert output_df.schema == docs.schema
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in set(collect_sorted_tuples(docs, "doc_id"))
                - set(collect_sorted_tuples(output_df, "doc_id"))
            }
        )
        docs = output_df
    assert dropped_ids == [{40, 41, 42}, {43, None}, {45}, {46}]
    expected = sorted(
        (doc_id, text, len(text))
        for doc_id, text in (clean | {44: make_random_text(44, 50)}).items()
    )
    assert sorted(collect_sorted_tuples(docs, "doc_id", "text", "n_chars")) == expected
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_tuples(corpus_pipeline.pack_sequences(spark, docs, ""))


@pytest.mark.parametrize("texts", [[], [(1, None)]], ids=["no rows", "no text"])
def test_empty_corpus_produces_no_sequences(spark, tmp_path, texts):
    write_tables(spark, tmp_path, texts)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
