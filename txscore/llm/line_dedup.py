"""Corpus-wide deduplication of repeated line sequences, using only built-in Spark functions.

By default, every three consecutive lines form a sliding window. One aggregation finds the first occurrence of each
distinct window, and these are joined back to their documents; all other windows are duplicates. The window hash is
never a join key, so a window that occurs in most documents costs only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from txscore.frames import with_column_once
from txscore.llm.corpus import (
    hint_hash_join,
    select_texts_with_ids,
    text_key,
    unique_column_names,
)


def remove_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove every line that is part of a duplicate window of ``window_size`` consecutive lines.

    The earliest occurrence in the smallest ``doc_id`` is treated as the original. Lines are split on line feeds and
    compared after trimming spaces, tabs and carriage returns. Blank lines don't count towards the window size, and are
    removed only if they fall inside a duplicate window.

    Returns the input rows with the deduplicated ``text``, ``n_lines`` (before removal), ``n_removed`` and ``removed``,
    the merged line ranges (zero-based, end exclusive). Existing columns with these names are overwritten. A null text
    stays null and has no lines. Duplicate rows get identical results; different texts with one id are ordered by hash.
    """
    if window_size < 1:
        raise ValueError("a window holds at least one line")
    temp_cols = (
        doc_id_col,
        key_col,
        first_windows_col,
        lines_col,
        non_blank_col,
        removed_col,
    ) = unique_column_names(
        documents, "doc_id", "text_key", "firsts", "lines", "filled", "covered"
    )
    df = documents.filter(col("doc_id").isNotNull()).withColumns(
        {doc_id_col: col("doc_id"), key_col: text_key()}
    )
    df = df.join(
        hint_hash_join(
            _find_first_occurrences(documents, window_size).toDF(
                doc_id_col, key_col, first_windows_col
            )
        ),
        [doc_id_col, key_col],
        "left",
    )

    def get_line_indices(start: Column) -> Column:
        return sequence(
            col(non_blank_col)[start], col(non_blank_col)[start + window_size - 1]
        )

    duplicate_windows = array_except(
        _index_range(size(non_blank_col) - window_size + 1),
        coalesce(first_windows_col, array()),
    )
    duplicate_line_indices = array_distinct(
        flatten(transform(duplicate_windows, get_line_indices))
    )
    df = with_column_once(
        _with_lines(df, lines_col, non_blank_col), removed_col, duplicate_line_indices
    )
    remaining_lines = transform(
        array_except(_index_range(size(lines_col)), removed_col),
        lambda index: col(lines_col)[index],
    )
    output_columns = {
        "text": when(size(lines_col) > 0, array_join(remaining_lines, "\n")),
        "n_lines": size(lines_col),
        "n_removed": size(removed_col),
        "removed": _positions_to_ranges(col(removed_col)),
    }
    return df.withColumns(output_columns).drop(*temp_cols)


def _find_first_occurrences(documents: DataFrame, window_size: int) -> DataFrame:
    """Return, for each document, the indices of its windows that are first occurrences in the corpus."""
    df = _with_lines(
        select_texts_with_ids(documents).withColumn("text_key", text_key()),
        "lines",
        "filled",
    )

    def hash_window(start: Column) -> Column:
        # Use two hashes, because a single 64-bit hash would have collisions over a trillion windows.
        lines = [
            _trim_line(col("lines")[col("filled")[start + offset]])
            for offset in range(window_size)
        ]
        return struct(
            xxhash64(*lines).alias("high"), xxhash64(lit(1), *lines).alias("low")
        )

    fingerprints = transform(
        _index_range(size("filled") - window_size + 1), hash_window
    )
    return (
        df.select(
            "doc_id", "text_key", posexplode(fingerprints).alias("start", "fingerprint")
        )
        .groupBy("fingerprint.high", "fingerprint.low")
        .agg(F.min(struct("doc_id", "text_key", "start")).alias("first"))
        .select("first.*")
        .groupBy("doc_id", "text_key")
        .agg(collect_list("start").alias("firsts"))
    )


def _with_lines(df: DataFrame, lines_col: str, non_blank_col: str) -> DataFrame:
    """Add columns with each text's lines and the indices of its non-blank lines."""
    df = with_column_once(df, lines_col, coalesce(split("text", "\n"), array()))
    indices = transform(
        lines_col, lambda line, index: when(_trim_line(line) != "", index)
    )
    return with_column_once(df, non_blank_col, array_compact(indices))


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _index_range(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _positions_to_ranges(positions: Column) -> Column:
    """Merge distinct, ascending positions into maximal contiguous ranges (end exclusive)."""
    next_positions = transform(positions, lambda position: position + 1)
    starts = array_except(positions, next_positions)
    ends = array_except(next_positions, positions)
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
