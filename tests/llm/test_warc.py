import base64
import gzip
import hashlib
import tracemalloc
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tests.llm.samples import (
    to_sorted_tuples,
    make_random_text,
    stored,
    table,
    collect_sorted_tuples,
)
from txscore.llm.queries import archived_pages
from txscore.llm.warc import (
    build_page_chunks,
    read_archives,
    resolve_payloads,
    write_archives,
)
from txscore.llm.warc_format import decode_records

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
# Synthetic record that mimics the output of a third-party WARC writer.
EXTERNAL_WARC_RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_expected_records(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        dedup_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), digest(payload), *dedup_fields


def test_archived_pages_round_trips_all_pages(spark, tables, tmp_path):
    edge_cases = [
        None,
        "",
        "\r\n\r\n",
        EXTERNAL_WARC_RECORD.decode(),
        "é\0" * 500_000,
        "é\0" * 500_000,
        *["<p>hot</p>"] * 150,
    ]
    pages = stored(tables, "pages", "page_id", "url", "html")
    urls = [None, "http://a.example/ ü\r\nWARC-Type: x"]
    pages += [(-i, urls[i % 2], html) for i, html in enumerate(edge_cases, 1)]
    table(
        spark, [*pages, pages[0], pages[-3], (None, "u", "h")], PAGES_SCHEMA
    ).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_sorted_tuples(
        archived_pages(spark, str(tmp_path))
    ) == to_sorted_tuples(build_expected_records(pages))


def test_chunks_have_running_digests_and_can_be_rewritten(spark, tmp_path):
    html = make_random_text(1, 100)
    original_dir = str(tmp_path / "a b%20[1]")
    rewritten_dir = str(tmp_path / "again")
    pages_df = table(
        spark,
        [(1, "u", html), (2, "u", html), (3, "u", "tiny"), (4, "u", "tiny")],
        PAGES_SCHEMA,
    )
    assert (
        write_archives(
            build_page_chunks(pages_df, NOON, min_revisit_bytes=5, chunk_bytes=37),
            original_dir,
        )
        == 4
    )
    assert (
        write_archives(
            read_archives(spark, original_dir, chunk_bytes=50),
            rewritten_dir,
            n_archives=1,
        )
        == 4
    )

    chunks_df = read_archives(spark, rewritten_dir, chunk_bytes=100)
    payload = b""
    for chunk in chunks_df.filter("source_id = 1").orderBy("chunk_no").collect():
        payload += chunk.data
        assert len(chunk.data) <= 100
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload),
            digest(payload),
        )
        assert chunk.is_last == (payload == html.encode())
    resolved = collect_sorted_tuples(
        resolve_payloads(chunks_df), "source_id", "original_source_id", "digest_ok"
    )
    assert resolved == [
        ("1", None, True),
        ("2", "1", True),
        ("3", None, True),
        ("4", None, True),
    ]
    with pytest.raises(FileExistsError):
        write_archives(chunks_df, original_dir)


def test_record_conforms_to_warc_spec(spark, tmp_path):
    write_archives(
        build_page_chunks(
            table(spark, [(1, "http://a.example/", "<p>é</p>")], PAGES_SCHEMA), NOON
        ),
        str(tmp_path),
    )
    (archive,) = tmp_path.iterdir()
    header, _, body = gzip.decompress(archive.read_bytes()).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert (version, fields["WARC-Type"], fields["WARC-Date"]) == (
        "WARC/1.1",
        "response",
        "2025-03-01T12:00:00Z",
    )
    assert fields["WARC-Payload-Digest"] == f"sha1:{digest('<p>é</p>'.encode())}"
    assert (
        body.startswith(b"HTTP/1.1 200 OK\r\n")
        and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    )


def test_large_payload_is_decoded_with_bounded_memory(tmp_path):
    with gzip.open(tmp_path / "huge.gz", "wb", 1) as archive:
        archive.write(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % (64 << 20))
        archive.writelines([bytes(1 << 20)] * 64)
    tracemalloc.start()
    with gzip.open(tmp_path / "huge.gz") as archive:
        assert (
            sum(len(chunk["data"]) for chunk in decode_records(archive, 1 << 18))
            == 64 << 20
        )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 4 << 20


def test_corrupt_archives_raise_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    # The second archive is intentionally truncated.
    (tmp_path / "plain.warc").write_bytes(EXTERNAL_WARC_RECORD)
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(EXTERNAL_WARC_RECORD) + gzip.compress(EXTERNAL_WARC_RECORD)[:40]
    )
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        read_archives(spark, str(tmp_path)).collect()
    chunks_df = read_archives(spark, str(tmp_path), strict=False).selectExpr(
        "record_id", "data", "error IS NULL"
    )
    assert collect_sorted_tuples(chunks_df) == [("<urn:x>", b"hello", True)] * 2 + [
        (None, None, False)
    ]


def test_empty_table(spark, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).collect() == []
