"""Read and write web archives (WARC) as a table with one row per payload chunk.

A row is keyed by ``record_id`` and ``chunk_no`` and repeats its record's headers. The writer and reader both stream
chunk by chunk, so a task's memory use is independent of payload size. Tasks open the archives
through ``pyarrow.fs``, which supports local, HDFS, S3, GCS and Azure paths.
"""

from __future__ import annotations

import gzip
import io
import itertools
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    floor,
    format_string,
    greatest,
    length,
    lit,
    lpad,
    md5,
    nullif,
    posexplode,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txscore.frames import with_column_once
from txscore.llm.corpus import hint_hash_join, estimate_task_count
from txscore.llm.warc_format import HEADER_FIELDS, decode_records, encode_record
from txscore.sources import files
from txscore.sources.scratch import materialize

_RECORD_SCHEMA = ", ".join(f"{column} string" for column in HEADER_FIELDS)
CHUNK_SCHEMA = f"{_RECORD_SCHEMA}, media_type string, http_head binary, declared_bytes long, chunk_no long, data binary"
READ_CHUNK_SCHEMA = f"archive string, {CHUNK_SCHEMA}, is_last boolean, bytes_so_far long, digest_so_far string, error string"

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BATCH_BYTES = 4 << 20


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = 1 << 20,
) -> DataFrame:
    """Build a chunk table with one WARC record per ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response and
    the others become revisits without a payload. A null html is treated as empty and a null url as ``about:blank``.
    Duplicate rows produce duplicate chunks of the same record, which are written only once.
    """
    records = pages.where(col("page_id").isNotNull()).select(
        "page_id",
        coalesce(nullif("url", lit("")), lit("about:blank")).alias("target_uri"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    # Detect duplicates with SHA-256, because SHA-1 collisions can be crafted.
    records = with_column_once(records, "content", unhex(sha2("payload", 256)))
    records = records.withColumn(
        "record_id", _record_id(col("page_id"), col("target_uri"), F.hex("content"))
    )
    size = length("payload").cast("long")
    is_revisit = col("refers_to").isNotNull()
    revisits = _find_revisits(records.where(size >= min_revisit_bytes))
    last_chunk = when(is_revisit, 0).otherwise(
        floor(greatest(size - 1, lit(0)) / chunk_bytes)
    )
    payload_chunks = transform(
        sequence(lit(0), last_chunk),
        lambda chunk_no: when(
            ~is_revisit, substring("payload", chunk_no * chunk_bytes + 1, chunk_bytes)
        ),
    )
    joined = records.drop("content").join(hint_hash_join(revisits), "record_id", "left")
    return (
        with_column_once(joined, "sha1", sha1("payload"))
        .select(
            "record_id",
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
            "target_uri",
            "refers_to",
            col("page_id").cast("string").alias("source_id"),
            concat(lit("sha1:"), _base32("sha1")).alias("declared_digest"),
            lit("application/http; msgtype=response").alias("media_type"),
            format_string(_HTTP_HEAD, size).cast("binary").alias("http_head"),
            when(is_revisit, 0).otherwise(size).alias("declared_bytes"),
            payload_chunks.alias("parts"),
        )
        .select("*", posexplode("parts").alias("chunk_no", "data"))
        .drop("parts")
    )


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    n_archives: int | None = None,
    compression_level: int = 3,
) -> int:
    """Write a chunk table as ``.warc.gz`` files to a new or empty directory and return the number of records.

    Writes at most ``n_archives`` archives, defaulting to the shuffle partition count. Each is moved to its final name
    only when complete, and task retries are idempotent, so losing an executor cannot drop or duplicate records.
    """
    spark = chunks.sparkSession
    if files.list_entries(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    files.make_folder(spark, output_dir)
    location = files.qualify_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        rows = itertools.chain.from_iterable(
            batch_slice.to_pylist() for batch_slice in slices
        )
        if (first_row := next(rows, None)) is None:
            return
        filesystem, path = _resolve_filesystem(location)
        name = f"archive-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
        n_records = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for _, record_chunks in itertools.groupby(
                itertools.chain([first_row], rows), lambda row: row["record_id"]
            ):
                archive.writelines(encode_record(record_chunks, compression_level))
                n_records += 1
        filesystem.move(temp_path, f"{path}/{name}")
        yield pa.record_batch({"n_records": [n_records]})

    valid_chunks = chunks.where(col("record_id").isNotNull()).select(
        StructType.fromDDL(CHUNK_SCHEMA).names
    )
    partitioned = valid_chunks.repartition(
        n_archives or int(spark.conf.get("spark.sql.shuffle.partitions")), "record_id"
    )
    counts = partitioned.sortWithinPartitions("record_id", "chunk_no").mapInArrow(
        write_partition, "n_records long"
    )
    return counts.agg(F.sum("n_records")).first()[0] or 0


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = 1 << 20, strict: bool = True
) -> DataFrame:
    """Read the plain or gzipped archives at or under a path into a chunk table. Every record has at least one chunk.

    ``bytes_so_far`` and ``digest_so_far`` (Base32 SHA-1) are cumulative and include the current chunk, so the
    ``is_last`` row describes the full payload. HTTP headers are returned separately from the payload. A corrupt archive
    raises an error or, if ``strict`` is false, ends with a row that has only ``archive`` and ``error`` set.
    """
    schema = to_arrow_schema(StructType.fromDDL(READ_CHUNK_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for archive_path in (
            name for batch in batches for name in batch["path"].to_pylist()
        ):
            for chunk in _read_archive_chunks(archive_path, chunk_bytes, strict):
                buffer.append(chunk | {"archive": archive_path})
                n_bytes += (
                    len(chunk.get("data", b""))
                    + len(chunk.get("http_head") or b"")
                    + 1024
                )
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    listing = spark.read.load(
        files.literal(path), "binaryFile", recursiveFileLookup=True
    ).select("path")
    return listing.repartition(
        estimate_task_count(spark, listing.count(), 1)
    ).mapInArrow(read_partition, READ_CHUNK_SCHEMA)


def resolve_payloads(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with the ``payload_bytes`` and ``payload_digest`` of its full payload.

    A revisit inherits both from the referenced record, whose ``source_id`` becomes ``original_source_id``; all three
    are null if that record is not in ``chunks``. ``digest_ok`` compares the digest with the declared SHA-1, if any.
    """
    payload_cols = col("bytes_so_far").alias("payload_bytes"), col(
        "digest_so_far"
    ).alias("payload_digest")
    records = materialize(chunks.where("is_last").select(*HEADER_FIELDS, *payload_cols))
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        records.where(~is_revisit)
        .selectExpr(
            "record_id AS refers_to",
            "source_id AS original_source_id",
            "payload_bytes",
            "payload_digest",
        )
        .dropDuplicates(["refers_to"])
    )
    revisits = (
        records.where(is_revisit)
        .select(*HEADER_FIELDS)
        .join(materialize(originals), "refers_to", "left")
    )
    declared = upper("declared_digest")
    digest_ok = when(
        declared.startswith("SHA1:"), declared == concat(lit("SHA1:"), "payload_digest")
    )
    return (
        records.where(~is_revisit)
        .unionByName(revisits, allowMissingColumns=True)
        .withColumn("digest_ok", digest_ok)
    )


def _find_revisits(records: DataFrame) -> DataFrame:
    """Map each duplicate's ``record_id`` to the record with the same content and lowest page id (``refers_to``)."""
    keys = materialize(records.select("page_id", "record_id", "content"))
    first_record = F.min(struct("page_id", "record_id"))
    groups = keys.groupBy("content").agg(
        first_record.alias("first"), count("*").alias("n")
    )
    originals = materialize(
        groups.where(col("n") > 1).select(
            "content", col("first.record_id").alias("refers_to")
        )
    )
    duplicates = keys.join(originals, "content").where(
        col("record_id") != col("refers_to")
    )
    return duplicates.groupBy("record_id").agg(F.min("refers_to").alias("refers_to"))


def _record_id(*parts: Column) -> Column:
    """Build a name-based UUID, so that a page has the same record id in every run."""
    hex_digest = md5(concat_ws(" ", *parts))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(hex_col: str) -> Column:
    """Convert 40 hex digits to RFC 4648 Base32, mapping each group of 10 digits to 8 characters."""
    groups = (
        lpad(conv(substring(hex_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(
        concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_DIGITS
    )


def _resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the file system and path for a Hadoop-style location, which is not percent-encoded."""
    scheme, _, rest = location.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _read_archive_chunks(
    archive_path: str, chunk_bytes: int, strict: bool
) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(archive_path)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), 1 << 20
    ) as stream:
        try:
            is_gzipped = stream.peek(2).startswith(b"\x1f\x8b")
            yield from decode_records(
                gzip.GzipFile(fileobj=stream) if is_gzipped else stream, chunk_bytes
            )
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            if strict:
                raise ValueError(f"{archive_path} is damaged: {error}") from error
            yield {"error": str(error)}
