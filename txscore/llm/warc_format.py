"""Streaming conversion between WARC 1.1 records (ISO 28500) and chunk rows."""

from __future__ import annotations

import base64
import hashlib
import itertools
import string
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

# Maps chunk table columns to WARC header names.
HEADER_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "source_id": "Source-ID",
    "declared_digest": "WARC-Payload-Digest",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_HEADER_BYTES = 16 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def encode_record(chunks: Iterable[dict], compression_level: int) -> Iterator[bytes]:
    """Encode a record's ordered chunks as one gzip member, taking the headers from the first chunk."""
    first_chunk = next(chunks := iter(chunks))
    length = first_chunk["declared_bytes"]
    media_type = _replace_newlines(
        first_chunk["media_type"] or "application/octet-stream"
    )
    fields = {name: first_chunk[column] for column, name in HEADER_FIELDS.items()}
    fields["WARC-Target-URI"] = first_chunk["target_uri"] and quote(
        first_chunk["target_uri"], string.punctuation
    )
    fields["WARC-Profile"] = (
        REVISIT_PROFILE if first_chunk["record_type"] == "revisit" else None
    )
    http_head = first_chunk["http_head"] or b""
    fields |= {
        "Content-Type": media_type,
        "Content-Length": str(len(http_head) + length),
    }
    header = "".join(
        f"{name}: {_replace_newlines(value)}\r\n"
        for name, value in fields.items()
        if value is not None
    )

    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    bytes_written = 0
    yield compressor.compress(f"WARC/1.1\r\n{header}\r\n".encode() + http_head)
    for _, duplicates in itertools.groupby(
        itertools.chain([first_chunk], chunks), lambda chunk: chunk["chunk_no"]
    ):
        data = next(duplicates)["data"] or b""
        bytes_written += len(data)
        yield compressor.compress(data)
    if bytes_written != length:
        raise ValueError(
            f"the chunks of {first_chunk['record_id']} hold {bytes_written} bytes instead of {length}"
        )
    yield compressor.compress(b"\r\n\r\n") + compressor.flush()


def decode_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunk rows of an uncompressed archive, keeping at most one payload chunk in memory."""
    while line := stream.readline(MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {line[:20]!r}")
        fields = _parse_header_fields(_read_header_block(stream, MAX_HEADER_BYTES))
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        length, media_type, http_head = (
            int(fields["content-length"]),
            fields.get("content-type"),
            None,
        )
        if (media_type or "").lower().startswith("application/http"):
            http_head = _read_header_block(stream, min(length, MAX_HEADER_BYTES))
            length -= len(http_head)
        record = {
            column: fields.get(name.lower()) for column, name in HEADER_FIELDS.items()
        }
        record |= {
            "media_type": media_type,
            "http_head": http_head,
            "declared_bytes": length,
        }
        yield from (
            record | chunk for chunk in _read_chunks(stream, length, chunk_bytes)
        )


def _read_chunks(stream: BinaryIO, length: int, chunk_bytes: int) -> Iterator[dict]:
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, length)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise EOFError("the archive ends inside a record")
        digest.update(data)
        cumulative_fields = {
            "bytes_so_far": end,
            "digest_so_far": base64.b32encode(digest.digest()).decode(),
        }
        yield {
            "chunk_no": chunk_no,
            "data": data,
            "is_last": end == length,
        } | cumulative_fields


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, consuming at most ``max_bytes``."""
    header = bytearray()
    while len(header) < max_bytes:
        line = stream.readline(max_bytes - len(header))
        header += line
        if not line.strip(b"\r\n"):
            break
    return bytes(header)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.strip().lower(): value.strip() for name, colon, value in pairs if colon
    }


def _replace_newlines(value: str) -> str:
    return value.replace("\r", " ").replace("\n", " ")
