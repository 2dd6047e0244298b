"""Restore deliveries from archive tables to a landing directory so that file-based jobs can reprocess them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    pmod,
    regexp_replace,
    row_number,
    translate,
    when,
    xxhash64,
)

from txscore.frames import broadcast_if_small, run_in_parallel
from txscore.functions.csv_text import is_blank
from txscore.sources.deliveries import CATALOG, BLANK_LINE_PATTERN

MAX_LINES_PER_PART = 500_000


def restore_deliveries(
    files_df: DataFrame, lines_df: DataFrame, landing_dir: str
) -> str:
    """Write each delivery as CSV with a header under the new directory ``landing_dir``, and return that path.

    Large deliveries are split into several part files, each with its own header, so tasks can write them in parallel.
    """
    # Add a placeholder row per delivery so that empty deliveries still produce a file.
    padded_lines_df = lines_df.filter(~is_blank(col("line_text"))).unionByName(
        files_df.select("file_id"), allowMissingColumns=True
    )
    is_first_in_part = (
        row_number().over(Window.partitionBy("file_id", "part").orderBy("line_no")) == 1
    )
    text = concat_ws(
        "\n", when(is_first_in_part, _escaped_header_line()), _escape_line("line_text")
    )
    parts_df = (
        padded_lines_df.join(
            broadcast_if_small(_headers_and_part_counts(files_df, lines_df)), "file_id"
        )
        .withColumn("part", pmod(xxhash64("line_no"), "n_parts"))
        .withColumn("text", text)
        .sortWithinPartitions("file_id", "part", "line_no")
        .select("file_id", "part", "text")
    )
    partition_dir = concat(lit("file_id="), col("file_id").cast("string"))
    catalog_df = files_df.select(
        "file_id",
        partition_dir.alias("entry"),
        "file_name",
        "model_name",
        "delivered_at",
    )
    run_in_parallel(
        files_df.sparkSession,
        lambda: parts_df.write.mode("append")
        .partitionBy("file_id", "part")
        .text(landing_dir),
        lambda: catalog_df.write.parquet(f"{landing_dir}/{CATALOG}"),
    )
    return landing_dir


def _headers_and_part_counts(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each delivery's header and part count, sizing parts by lines per core up to ``MAX_LINES_PER_PART``."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    lines_per_part = min(MAX_LINES_PER_PART, 1 + lines_df.count() // parallelism)
    n_parts = greatest(ceil(col("count") / lines_per_part), lit(1))
    return files_df.join(lines_df.groupBy("file_id").count(), "file_id", "left").select(
        "file_id",
        coalesce("header_line", lit("")).alias("header_line"),
        n_parts.alias("n_parts"),
    )


def _escape_line(column_name: str) -> Column:
    """Escape a CSV line so that it parses to the same fields when read back from a file.

    Significant lines that the reader would skip as blank (an empty header, a single tab) are quoted. A trailing
    carriage return is doubled, since one is consumed as part of the line terminator. Embedded line feeds would
    split the line, so they are replaced with the Unicode line feed symbol.
    """
    line = translate(column_name, "\n", "\N{SYMBOL FOR LINE FEED}")
    return (
        when(line.rlike(BLANK_LINE_PATTERN), concat(lit('"'), line, lit('"')))
        .when(line.endswith("\r"), concat(line, lit("\r")))
        .otherwise(line)
    )


def _escaped_header_line() -> Column:
    """Escape the header line, doubling any leading byte-order mark because the reader strips the first one."""
    bom = "\N{BYTE ORDER MARK}"
    return regexp_replace(_escape_line("header_line"), f"^{bom}", 2 * bom)
