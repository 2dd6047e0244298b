"""Queries that run each corpus operator, with its production settings, on a directory of Parquet tables."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    sha2,
    size,
    transform,
    when,
)

from txscore.frames import repartition_small_scan
from txscore.llm.decontamination import find_leaks
from txscore.llm.identifiers import IDENTIFIER_KINDS
from txscore.llm.language import (
    NEAREST_COLUMN,
    calibrate_model,
    fit_languages,
    identify_languages,
    score_texts,
    training_label,
)
from txscore.llm.licences import label_licences
from txscore.llm.line_dedup import remove_repeated_lines
from txscore.llm.near_duplicates import cluster_near_duplicates
from txscore.llm.neighbours import top_inner_products
from txscore.llm.packing import pack_pieces
from txscore.llm.repeats import remove_repeated_passages
from txscore.llm.sanitisation import find_personal_data
from txscore.llm.tokens import tokenize_into_pieces
from txscore.llm.warc import (
    build_page_chunks,
    read_archives,
    resolve_payloads,
    write_archives,
)
from txscore.sources.scratch import materialize, new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 inner products for every 100th embedding, with components quantised to units of 1/1024."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * 1024
        # Spark orders NaN above every number, so NaN components also become null, which excludes their vector.
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantise).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's sequence id and offset."""
    return build_sequence_plan(read_corpus_table(spark, tables_dir, "documents"))


def build_sequence_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise and pack documents, checksumming each piece's ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(documents, tokenizer_path, SEQUENCE_LENGTH)
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(
        checksummed, SEQUENCE_LENGTH, order=("doc_id", "piece", "ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and return each document's remaining text and removed line ranges."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn(
        "removed", _format_spans(col("removed"), "start", "end")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a weighted Jaccard similarity threshold of 0.8."""
    return cluster_near_duplicates(read_corpus_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find all exact or edited copies of benchmark items in the documents."""
    return find_leaks(
        read_corpus_table(spark, tables_dir, "documents"),
        read_corpus_table(spark, tables_dir, "benchmark"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip all pages through WARC, with revisit records for duplicate payloads, and return record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        build_page_chunks(
            read_corpus_table(spark, tables_dir, "pages"), datetime.now(UTC)
        ),
        archive_dir,
    )
    return resolve_payloads(read_archives(spark, archive_dir)).select(
        col("source_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_source_id").cast("long").alias("refers_to"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training and calibration."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    documents = documents.withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 4 == 2
    )
    model = fit_languages(documents.filter(~col("held_out")), calibrate=False)
    # Calibration and prediction use the same cosine similarities, so score each text only once.
    texts = repartition_small_scan(
        documents.select("doc_id", "held_out", "text", training_label().alias("lang"))
    )
    scored = materialize(score_texts(texts, model))
    model = calibrate_model(model, scored.filter(~col("held_out")))
    return identify_languages(scored, model, nearest=col(NEAREST_COLUMN)).drop(
        "lang", NEAREST_COLUMN
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the licences named in each document's notices as a comma-separated string."""
    labelled = label_licences(read_corpus_table(spark, tables_dir, "documents"))
    return labelled.withColumn("licences", array_join("licences", ","))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return counts and a hash of each document's direct identifier spans, plus all spans including sensitive terms."""
    identifier_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*IDENTIFIER_KINDS)
    )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_corpus_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *map(count_spans, IDENTIFIER_KINDS),
        sha2(_format_spans(identifier_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes found in earlier documents; return removal counts and a hash of the kept bytes."""
    return remove_repeated_passages(
        read_corpus_table(spark, tables_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
