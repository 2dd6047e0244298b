"""Read CSV deliveries with different column layouts into a single typed table.

Spark's CSV reader applies a schema by position, so it would silently swap the columns of a file that orders
them differently. Instead, all deliveries are scanned together as raw lines. Lines from files and from tables are
split into cells by the same logic, and each row's columns are resolved against its own delivery's header.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    get,
    left,
    length,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    transform,
    url_decode,
    when,
)

from txscore.frames import (
    broadcast_if_small,
    create_local_df,
    repartition_small_scan,
    with_column_once,
)
from txscore.functions.arrays import let, string_array
from txscore.functions.csv_text import (
    cell_integer,
    cell_label,
    cell_numbers,
    is_blank,
    split_cells,
)
from txscore.functions.numeric import null_to_false, is_binary
from txscore.schema import (
    CANONICAL_FIELDS,
    FEATURE_FIELDS,
    FEATURES,
    ID,
    LABEL,
    LABEL_FIELD,
)
from txscore.sources import files
from txscore.sources.scratch import checkpoint, materialize

CATALOG = "_catalog"
CATALOG_SCHEMA = "file_id bigint, entry string, file_name string, model_name string, delivered_at timestamp"

# Spark's CSV reader skips lines that contain only spaces and control characters.
BLANK_LINE_PATTERN = r"\A[\x00-\x20]*+\z"


@dataclass(frozen=True)
class Deliveries:
    """File metadata and parsed rows for a set of deliveries.

    ``files`` has one row per delivery: file_id, file_name, model_name, delivered_at and ``header`` (its list
    of column names). ``rows`` has one row per non-blank line: file_id, id, ``features`` (v1..v28, amount),
    class_label and ``extras`` (the cells of all other columns). A value is null if its column or cell is
    missing or not numeric. ``refused_label`` holds the raw label cell when it is neither 0 nor 1.
    """

    files: DataFrame
    rows: DataFrame

    def parsed_once(self) -> Deliveries:
        """Return a copy with materialized rows, for jobs that read them more than once."""
        return replace(self, rows=materialize(self.rows))


def read_deliveries(
    spark: SparkSession, locations: Sequence[str], catalog: DataFrame | None = None
) -> Deliveries:
    """Read the first existing location, either a single CSV file with a header or a landing folder.

    Each entry in a landing folder is a delivery: a CSV file, or a folder of part files with the same header. A
    catalog, passed in or stored in the folder as ``_catalog``, lists the entries to read and their models; a
    missing listed entry raises an error. Without a catalog, all entries are read and numbered in name order.
    """
    location = files.qualify_path(spark, files.find_first_existing(spark, locations))
    if not files.is_folder(spark, location):
        location, _, file_name = location.rpartition("/")
        catalog = _build_default_catalog(spark, [file_name])
    elif catalog is None and files.exists(spark, f"{location}/{CATALOG}"):
        catalog = read_catalog(spark, location)
    elif catalog is None:
        catalog = _build_default_catalog(spark, files.list_entries(spark, location))
    # Spark needs a list of paths to plan the scan. Only entry names are collected to the driver, never file contents.
    paths = [
        files.literal(f"{location}/{entry}")
        for entry in catalog.select("entry").toArrow()["entry"].unique()
    ]
    if not paths:
        empty_lines = create_local_df(spark, [], "file_id bigint, line_text string")
        return from_lines(catalog.withColumn("header_line", lit("")), empty_lines)

    entry_col = _landing_entry_name(files.depth(spark, location)).alias("entry")
    deliveries = checkpoint(
        with_header(
            catalog.join(_read_header_lines(spark, paths, entry_col), "entry", "left")
        )
    )
    lines = _read_data_lines(spark, paths, entry_col)
    lines = lines.join(
        broadcast_if_small(deliveries.select("entry", "file_id")), "entry"
    ).drop("entry")
    return Deliveries(
        deliveries.drop("entry"), parse_lines(lines, deliveries).drop("line_text")
    )


def read_catalog(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read a landing folder's catalog: one row per delivery, where ``entry`` is its name in that folder."""
    catalog_path = f"{landing_path}/{CATALOG}"
    part_paths = (
        files.literal(f"{catalog_path}/{name}")
        for name in files.list_entries(spark, catalog_path)
    )
    return spark.read.schema(CATALOG_SCHEMA).parquet(*part_paths)


def landing_fingerprint(spark: SparkSession, locations: Sequence[str]) -> str:
    """Return a fingerprint that changes whenever the input deliveries or their catalog change."""
    location = files.find_first_existing(spark, locations)
    return " ".join(
        [
            files.fingerprint(spark, location),
            *files.list_entries(spark, f"{location}/{CATALOG}"),
        ]
    )


def from_lines(csv_files: DataFrame, csv_lines: DataFrame) -> Deliveries:
    """Build deliveries from the archive tables of header lines and data lines."""
    deliveries = with_header(csv_files)
    return Deliveries(
        deliveries, parse_lines(repartition_small_scan(csv_lines), deliveries)
    )


def with_header(csv_files: DataFrame) -> DataFrame:
    """Replace ``header_line`` with ``header``, an array of the column names exactly as written."""
    column_names = coalesce(split_cells(col("header_line")), string_array([]))
    return with_column_once(csv_files, "header", column_names).drop("header_line")


def parse_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed columns, dropping blank lines and lines from unlisted files."""
    line_text = col("line_text")
    return _parse_cells(
        lines.filter(~is_blank(line_text)).withColumn("cells", split_cells(line_text)),
        deliveries,
    )


def preview_deliveries(
    csv_files: DataFrame, csv_lines: DataFrame, n_rows: int = 3
) -> DataFrame:
    """Return the first ``n_rows`` of each archived delivery. Each task applies the limit before any parsing."""
    row_number = F.row_number().over(Window.partitionBy("file_id").orderBy("line_no"))
    ranked_df = csv_lines.filter(~is_blank(col("line_text"))).withColumn(
        "place", row_number
    )
    return parse_lines(
        ranked_df.filter(col("place") <= n_rows).drop("place"), with_header(csv_files)
    )


def as_transactions(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten delivery rows to one column per value, in canonical order after ``passthrough_cols``."""
    feature_exprs = (
        f"features[{index}] AS {name}" for index, name in enumerate(FEATURES)
    )
    return df.selectExpr(*passthrough_cols, ID, *feature_exprs, LABEL)


def _build_default_catalog(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    records = (
        {"file_id": file_id, "entry": name, "file_name": name}
        for file_id, name in enumerate(names, 1)
    )
    return create_local_df(spark, records, CATALOG_SCHEMA)


def _landing_entry_name(landing_depth: int) -> Column:
    """Extract the name of the top-level landing folder entry from a scanned file's path."""
    entry_pattern = rf"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{landing_depth}}}/([^/]++)"
    encoded_name = regexp_extract("_metadata.file_path", entry_pattern, 1)
    return url_decode(F.replace(encoded_name, lit("+"), lit("%2B")))


def _read_header_lines(
    spark: SparkSession, paths: Sequence[str], entry_col: Column
) -> DataFrame:
    """Read each entry's ``header_line``: the first non-blank line of the first file that has one."""

    def take_first_row_per_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch["file_path"]), batch["file_path"])
            )

    try:
        df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        path = error.getMessageParameters()["path"]
        raise FileNotFoundError(
            f"{path} does not exist; deliver it or take it off the catalog"
        ) from error
    head_df = df.filter(
        (col("_metadata.file_block_start") == 0)
        & ~col("value").rlike(BLANK_LINE_PATTERN)
    ).select(
        entry_col,
        "_metadata.file_path",
        monotonically_increasing_id().alias("position"),
        "value",
    )
    headers = head_df.mapInArrow(take_first_row_per_file, head_df.schema)
    return headers.groupBy("entry").agg(
        min_by(_line_text(), struct("file_path", "position")).alias("header_line")
    )


def _read_data_lines(
    spark: SparkSession, paths: Sequence[str], entry_col: Column
) -> DataFrame:
    """Read raw data lines. Only the CSV reader can skip each file's header; a random separator keeps lines unsplit."""
    csv_options = {
        "header": True,
        "sep": uuid.uuid4().hex,
        "quote": "",
        "lineSep": "\n",
    }
    df = spark.read.csv(paths, "value string", recursiveFileLookup=True, **csv_options)
    return df.select(entry_col, _line_text().alias("line_text"))


def _line_text() -> Column:
    """Strip the trailing carriage return from a scanned line with a CRLF ending."""
    line = col("value")
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _parse_cells(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Parse ``cells`` into typed values. Column indexes are resolved once per delivery, not once per row."""

    def get_column_index(name: Column | str) -> Column:
        return (array_position("header", name) - 1).cast("int")

    def get_cell(index: Column | str) -> Column:
        return get("cells", index)

    extra_names = array_except("header", string_array(CANONICAL_FIELDS))
    layout = {
        "id_at": get_column_index(ID),
        "features_at": transform(string_array(FEATURE_FIELDS), get_column_index),
        "label_at": get_column_index(LABEL_FIELD),
        "extra_names": extra_names,
        "extras_at": transform(extra_names, get_column_index),
    }
    typed_values = struct(
        cell_integer(get_cell("id_at")).alias(ID),
        let(transform("features_at", get_cell), cell_numbers).alias("features"),
        cell_label(get_cell("label_at")).alias(LABEL),
    )
    extra_cells = transform(
        "extras_at", lambda index: when(get_cell(index) != "", get_cell(index))
    )
    joined_df = lines.join(
        broadcast_if_small(deliveries.withColumns(layout).select("file_id", *layout)),
        "file_id",
    )
    has_invalid_label = (col("label_at") >= 0) & ~null_to_false(
        is_binary(cell_label(get_cell("label_at")))
    )
    return with_column_once(joined_df, "values", typed_values).select(
        *lines.drop("cells").columns,
        "values.*",
        map_from_arrays("extra_names", extra_cells).alias("extras"),
        when(has_invalid_label, coalesce(get_cell("label_at"), lit(""))).alias(
            "refused_label"
        ),
    )
