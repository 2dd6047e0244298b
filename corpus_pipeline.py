"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the table directory. All stages except the last
preserve the input columns. Rows with a null id are dropped by the first stage that requires one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from txscore.frames import repartition_small_scan
from txscore.llm.corpus import CheckpointScope
from txscore.llm.decontamination import drop_contaminated
from txscore.llm.language import drop_rejected, fit_languages
from txscore.llm.line_dedup import remove_repeated_lines
from txscore.llm.near_duplicates import drop_near_duplicates
from txscore.llm.queries import read_corpus_table, build_sequence_plan
from txscore.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts that match no language or have no letters."""
    return drop_rejected(repartition_small_scan(docs), fit_languages(docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents that become blank."""
    deduped_df = remove_repeated_lines(docs).filter(
        (col("n_removed") == 0) | col("text").rlike(r"\S")
    )
    result = deduped_df.drop(*set(deduped_df.columns) - set(docs.columns))
    if "n_chars" in docs.columns:
        result = result.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return result


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to an offset in a 2048-token sequence."""
    return build_sequence_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with CheckpointScope() as checkpoints:
        for _, stage in STAGES[:-1]:
            docs = checkpoints.store(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
