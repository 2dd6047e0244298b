"""Licence notice detection by the Dice coefficient of word bigrams, using only built-in Spark functions.

A notice is rarely a whole document, so every sentence, line and paragraph is also compared. Dice can reach ``t`` only
if the two set sizes are within a factor of ``(2 - t) / t``. Passages are therefore joined to templates on a size
class, and a passage with no similarly sized template is never compared. No text is shuffled.

The intersection size of two such sets is also within that factor of either set's size, which prunes most of the work
without false negatives: a document is split into passages only if it contains one of a template's prefix bigrams
(prefix filtering), and a passage is compared only if enough of its bigrams occur in some template.

A notice may also be part of a longer sentence or span several lines. Each template is therefore also compared with
every sliding window of the same word count that has enough of its bigrams, ignoring sentence and line boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_sort,
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    element_at,
    exists,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    lower,
    min_by,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from txscore.frames import create_local_df, repartition_small_scan, with_column_once
from txscore.llm.corpus import select_texts_with_ids, text_key
from txscore.llm.licence_templates import standard_templates

# The templates are broadcast. This limit is several times the combined length of all SPDX licence texts.
MAX_TEMPLATE_CHARACTERS = 16 << 20

_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK_PATTERN = r"[.!?] +(?=\p{Lu})"
_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Floating-point tolerance, so that an overlap exactly at the minimum ratio is not rejected.
_EPSILON = 1e-9


def find_licences(
    documents: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per ``doc_id`` and detected ``licence``, with the best ``dice`` score and its ``passage``.

    ``templates`` holds (licence name, text) pairs. A passage matches its most similar template if their Dice
    coefficient is at least ``threshold``, with ties broken by licence name. Case, punctuation, comment markers and the
    spelling of "licence" are ignored, and texts with fewer than two words never match. Rows that share an id are
    treated as one document.

    A sliding-window match is dropped if it overlaps a better one. It is reported as its normalised words, and only if
    it scores higher for the licence than any whole sentence, line or paragraph.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and be at most 1")
    templates_df = _build_template_bigrams(
        documents.sparkSession, standard_templates() if templates is None else templates
    )
    min_overlap_ratio = threshold / (2 - threshold) * (1 - _EPSILON)
    size = F.size("bigrams")
    template_rows = templates_df.collect()
    bigram_lists = [row.template for row in template_rows]
    prefix_bigrams = chain.from_iterable(
        _select_prefix_bigrams(bigrams, min_overlap_ratio) for bigrams in bigram_lists
    )
    candidates = _with_bigrams(
        repartition_small_scan(select_texts_with_ids(documents)), "text"
    ).filter(_count_matching_bigrams(prefix_bigrams) > 0)
    passages = _with_bigrams(_split_passages(candidates), "passage")
    passages = passages.filter(
        _count_matching_bigrams(chain.from_iterable(bigram_lists))
        >= min_overlap_ratio * size
    )
    dice = (
        2 * F.size(array_intersect("bigrams", "template")) / (size + F.size("template"))
    )
    matches = (
        passages.withColumn("size_class", _size_class(size))
        .join(
            broadcast(_explode_size_classes(templates_df, min_overlap_ratio)),
            "size_class",
        )
        .filter(size.between(col("fewest"), col("most")))
        .select("doc_id", "passage", "licence", dice.alias("dice"))
        .filter(col("dice") >= threshold)
    )
    passage_matches = _select_best_matches(matches, "passage", "licence").withColumn(
        "is_window", lit(False)
    )
    window_matches = _match_windows(
        _find_candidate_windows(candidates, template_rows, min_overlap_ratio),
        templates_df,
        threshold,
    )
    window_matches = _suppress_overlapping_windows(
        window_matches, max((row.width for row in template_rows), default=1)
    ).withColumn("is_window", lit(True))
    all_matches = passage_matches.unionByName(window_matches).withColumn(
        "source", struct("is_window", "passage")
    )
    return _select_best_matches(all_matches, "licence", "source").select(
        "doc_id", "licence", "dice", "source.passage"
    )


def label_licences(documents: DataFrame, **options) -> DataFrame:
    """Return one row per ``doc_id`` with its best ``licence`` and ``dice`` (null if none) and all its ``licences``."""
    matches = find_licences(documents, **options).drop("passage")
    all_documents = (
        select_texts_with_ids(documents)
        .select("doc_id")
        .unionByName(matches, allowMissingColumns=True)
    )
    return all_documents.groupBy("doc_id").agg(
        min_by(
            "licence", when(col("dice").isNotNull(), struct(-col("dice"), "licence"))
        ).alias("licence"),
        F.max("dice").alias("dice"),
        array_sort(collect_set("licence")).alias("licences"),
    )


def _split_passages(texts: DataFrame) -> DataFrame:
    """Explode each text into its distinct passages: sentences, lines, paragraphs and the full text."""
    sentences = split("text", f"\n|{_SENTENCE_BREAK_PATTERN}")
    passages = concat(
        array("text"),
        split("text", _PARAGRAPH_BREAK_PATTERN),
        split("text", "\n"),
        sentences,
    )
    return texts.select("doc_id", explode(array_distinct(passages)).alias("passage"))


def _find_candidate_windows(
    texts: DataFrame, templates: list[Row], min_overlap_ratio: float
) -> DataFrame:
    """Find windows that share enough bigrams with templates of the same width. ``start`` and ``width`` are in bigrams."""
    templates_by_width: dict[int, list[list[int]]] = {}
    for row in templates:
        templates_by_width.setdefault(row.width, []).append(row.template)
    records = (
        {
            "width": width,
            "wanted": sorted(set(chain(*bigram_lists))),
            "needed": math.ceil(min_overlap_ratio * min(map(len, bigram_lists))),
        }
        for width, bigram_lists in templates_by_width.items()
    )
    width_lookup = create_local_df(
        texts.sparkSession, records, "width int, wanted array<long>, needed int"
    )
    width, min_matches, match_positions, bigram_sequence = map(
        col, ("width", "needed", "own", "sequence")
    )

    def get_window_starts(position: Column, index: Column) -> Column:
        """Return the starts of the candidate windows whose first matching bigram is at ``position``."""
        first = greatest(
            get(match_positions, index - 1) + 1,
            match_positions[index + min_matches - 1] - width + 1,
            lit(1),
        )
        last = least(position, F.size(bigram_sequence) - width + 1)
        return when(first <= last, sequence(first, last)).otherwise(array())

    template_bigrams_sql = _to_sql_list(
        chain.from_iterable(row.template for row in templates)
    )
    df = texts.select("doc_id", text_key().alias("text_key"), "words")
    df = with_column_once(df, "sequence", _map_adjacent_words(col("words"), xxhash64))
    positions = expr(
        f"filter(sequence(1, size(sequence)), place -> sequence[place - 1] in ({template_bigrams_sql}))"
    )
    df = with_column_once(df, "places", positions)
    df = df.withColumn(
        "width", explode(lit(sorted(templates_by_width)).cast("array<int>"))
    )
    df = df.join(broadcast(width_lookup), "width").filter(
        F.size("places") >= min_matches
    )
    df = with_column_once(
        df,
        "own",
        F.filter(
            "places",
            lambda position: array_contains("wanted", bigram_sequence[position - 1]),
        ),
    )
    leading_positions = F.slice(
        match_positions, 1, greatest(F.size(match_positions) - min_matches + 1, lit(0))
    )
    df = with_column_once(
        df, "starts", flatten(transform(leading_positions, get_window_starts))
    )
    return df.select(
        "doc_id",
        "text_key",
        "words",
        "sequence",
        "width",
        explode("starts").alias("start"),
    )


def _match_windows(
    windows: DataFrame, templates: DataFrame, threshold: float
) -> DataFrame:
    """Return matching window-template pairs, with the positions of their ``first`` and ``last`` shared bigrams.

    A window may cut off the word that distinguishes two licences, so ``rank`` breaks ties on the surrounding context.
    """
    start = col("start")
    width = col("width")
    shared_bigrams = array_intersect("run", "template")
    dice = (
        2
        * F.size(shared_bigrams)
        / (F.size(array_distinct("run")) + F.size("template"))
    )
    margin = ceil(width / 2).cast("int")
    sliced_windows = windows.withColumns(
        {
            "run": F.slice("sequence", start, width),
            "around": F.slice(
                "sequence", greatest(start - margin, lit(1)), width + 2 * margin
            ),
            "passage": array_join(F.slice("words", start, width + 1), " "),
        }
    ).drop("words", "sequence")
    first, last = (
        start + array_position("run", element_at(shared_bigrams, index)) - 1
        for index in (1, -1)
    )
    rank = struct(-dice, -F.size(array_intersect("around", "template")), "licence")
    return (
        sliced_windows.join(broadcast(templates), "width")
        .filter(dice >= threshold)
        .withColumns({"dice": dice, "first": first, "last": last, "rank": rank})
        .select(
            "doc_id", "text_key", "passage", "licence", "dice", "first", "last", "rank"
        )
    )


def _suppress_overlapping_windows(windows: DataFrame, max_width: int) -> DataFrame:
    """Drop windows that overlap a better-ranked one. Only windows in the same or adjacent position bins are compared."""

    def is_better_overlapping_match(other: Column) -> Column:
        return (
            (other["rank"] < col("rank"))
            & (other["first"] <= col("last"))
            & (other["last"] >= col("first"))
        )

    position_bin = floor(col("first") / max_width)
    neighbours = collect_set(struct("rank", "first", "last")).over(
        Window.partitionBy("doc_id", "text_key", "stretch")
    )
    return (
        windows.withColumn(
            "stretch", explode(sequence(position_bin - 1, position_bin + 1))
        )
        .withColumn("rivals", neighbours)
        .filter(
            (col("stretch") == position_bin)
            & ~exists("rivals", is_better_overlapping_match)
        )
        .select("doc_id", "passage", "licence", "dice")
    )


def _with_bigrams(df: DataFrame, text_col: str) -> DataFrame:
    """Add the normalised ``words`` and their distinct hashed ``bigrams``, dropping rows with fewer than two words."""
    normalised_text = replace(lower(text_col), lit("licenc"), lit("licens"))
    df = with_column_once(
        df, "words", regexp_extract_all(normalised_text, lit(_WORD_PATTERN), 0)
    ).filter(F.size("words") > 1)
    return with_column_once(
        df, "bigrams", array_distinct(_map_adjacent_words(col("words"), xxhash64))
    )


def _map_adjacent_words(
    words: Column, func: Callable[[Column, Column], Column]
) -> Column:
    return transform(
        F.slice(words, 2, F.size(words)),
        lambda word, prev_index: func(words[prev_index], word),
    )


def _build_template_bigrams(
    spark: SparkSession, templates: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return each template's ``licence``, distinct bigrams (``template``, longest first) and bigram count (``width``)."""
    records = [
        {"licence": name, "text": text}
        for name, text in templates
        if name is not None and text
    ]
    if sum(len(record["text"]) for record in records) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(f"the templates exceed {MAX_TEMPLATE_CHARACTERS} characters")

    def build_bigram_struct(left: Column, right: Column) -> Column:
        return struct(
            length(concat(left, right)).alias("length"),
            xxhash64(left, right).alias("bigram"),
        )

    by_length = sort_array(
        array_distinct(_map_adjacent_words(col("words"), build_bigram_struct)),
        asc=False,
    )
    texts = create_local_df(spark, records, "licence string, text string")
    width = F.size("words") - 1
    return _with_bigrams(texts, "text").select(
        "licence", by_length["bigram"].alias("template"), width.alias("width")
    )


def _select_prefix_bigrams(
    sorted_bigrams: list[int], min_overlap_ratio: float
) -> list[int]:
    """Return a prefix of a template's bigrams that is one longer than the number a match may be missing.

    The input is sorted longest first, because long bigrams tend to be rare.
    """
    return sorted_bigrams[
        : len(sorted_bigrams) - math.ceil(min_overlap_ratio * len(sorted_bigrams)) + 1
    ]


def _count_matching_bigrams(target_bigrams: Iterable[int]) -> Column:
    """Count how many of a row's ``bigrams`` are in ``target_bigrams``."""
    return expr(
        f"size(filter(bigrams, bigram -> bigram in ({_to_sql_list(target_bigrams)})))"
    )


def _to_sql_list(bigrams: Iterable[int]) -> str:
    """Format bigram hashes as SQL literals, so that a long list is sent to the JVM in a single call."""
    return ", ".join(f"{bigram}L" for bigram in sorted(set(bigrams))) or "null"


def _explode_size_classes(templates: DataFrame, min_overlap_ratio: float) -> DataFrame:
    """Explode each template into one row per size class in which a passage could match it."""
    size = F.size("template")
    min_size = ceil(size * min_overlap_ratio)
    max_size = floor(size / min_overlap_ratio)
    return templates.select(
        "licence",
        "template",
        min_size.alias("fewest"),
        max_size.alias("most"),
        explode(sequence(_size_class(min_size), _size_class(max_size))).alias(
            "size_class"
        ),
    )


def _size_class(size: Column) -> Column:
    return floor(log2(size))


def _select_best_matches(
    matches: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Return the ``value_col`` with the highest Dice score for each document and ``group_col``."""
    best_value = min_by(value_col, struct(-col("dice"), value_col))
    return matches.groupBy("doc_id", group_col).agg(
        F.max("dice").alias("dice"), best_value.alias(value_col)
    )
