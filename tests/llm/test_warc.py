"""WARC archives round-trip and corrupt records are reported. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from studiolake.llm import warc_records
from studiolake.llm.queries import archived_pages
from studiolake.llm.warc import list_archives, read_archives, write_archives
from studiolake.llm.warc_records import encode_record, read_records
from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, SCHEMAS, generate_text, write_corpus

RESOURCE_HEADERS = {"WARC-Type": "resource"}
HTML_SAMPLES = [
    *EDGE_CASE_TEXTS,
    "é" * 50,
    "x" * 99,
    "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 9,
]


def test_archived_pages_returns_record_metadata(spark, tmp_path):
    htmls = [*HTML_SAMPLES, generate_text(random.Random(14), 300_000)] * 3
    pages = [(50 - i, "https://example.org/", html) for i, html in enumerate(htmls)]
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(key for key, _, other_html in pages if other_html == html)
        is_revisit = len(payload) >= 100 and original_id != page_id
        type_fields = ("revisit", original_id) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_fields,
                "ok",
            )
        )
    assert_same_rows(
        archived_pages(spark, write_corpus(tmp_path, pages=pages)), expected
    )


def test_edge_case_pages_round_trip_across_multiple_archives(spark, table, tmp_path):
    rows = [
        (key, "http://example.org/é x\r\nForged: 1", html)
        for key, html in enumerate(HTML_SAMPLES)
    ]
    rows += [(None, None, HTML_SAMPLES[-1]), rows[-1]]
    pages_df = table(rows, SCHEMAS["pages"]).withColumns(
        {"digest": lit(1), "payload": lit(2)}
    )
    archive_dir = tmp_path / "with blank"
    archives = write_archives(pages_df, str(archive_dir), archive_bytes=1000).collect()
    assert len(archives) > 3 and sum(row.records for row in archives) == len(rows)
    decompressed = [
        gzip.decompress(file.read_bytes()) for file in Path(archive_dir).iterdir()
    ]
    assert len(decompressed) == len(archives) and all(
        data.startswith(b"WARC/1.1\r\n") for data in decompressed
    )

    records_df = read_archives(list_archives(spark, str(archive_dir)))
    escaped_url = "http://example.org/%C3%A9%20x%0D%0AForged:%201"
    assert_same_rows(
        records_df.select("status", col("headers")["warc-target-uri"], "payload"),
        [
            ("ok", escaped_url if url else "about:blank", (html or "").encode())
            for _, url, html in rows
        ],
    )


def corrupt_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


VALID_RECORD = encode_record(RESOURCE_HEADERS, b"hello world")
# Deliberately corrupted gzip members.
CORRUPT_RECORDS = {
    "digest_mismatch": corrupt_gzip_member(VALID_RECORD, b"hello", b"jello"),
    "malformed": corrupt_gzip_member(
        VALID_RECORD, b"Content-Length: 11", b"Content-Length: 12"
    ),
    "corrupt": VALID_RECORD[:40] + bytes(20) + VALID_RECORD[60:],
    "oversized": encode_record(RESOURCE_HEADERS, bytes(5000)),
}


@pytest.mark.parametrize("chunk_bytes", [1, 7, 2**14])
@pytest.mark.parametrize("status", CORRUPT_RECORDS)
def test_reader_recovers_after_corrupt_record(monkeypatch, status, chunk_bytes):
    monkeypatch.setattr(warc_records, "CHUNK_BYTES", chunk_bytes)
    archive = io.BytesIO(
        VALID_RECORD + CORRUPT_RECORDS[status] + VALID_RECORD + VALID_RECORD[:-9]
    )
    third_offset = len(VALID_RECORD) + len(CORRUPT_RECORDS[status])
    assert [record[:2] for record in read_records(archive, max_record_bytes=4000)] == [
        (0, "ok"),
        (len(VALID_RECORD), status),
        (third_offset, "ok"),
        (third_offset + len(VALID_RECORD), "truncated"),
    ]


def test_reads_third_party_records_with_base32_digests_and_folded_headers():
    def build_gzip_member(body: bytes) -> bytes:
        block = b"HTTP/1.1 200 OK\r\n\r\n" + body
        digest = base64.b32encode(hashlib.sha1(b"page").digest())
        return gzip.compress(
            b"WARC/1.0\r\nwarc-type: response\r\nNote: two\r\n lines\r\n"
            b"Content-Type: application/http\r\nWARC-Payload-Digest: sha1:%s\r\n"
            b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (digest, len(block), block)
        )

    valid, invalid = read_records(
        io.BytesIO(build_gzip_member(b"page") + build_gzip_member(b"cage"))
    )
    assert (valid.status, valid.payload, valid.headers["note"]) == (
        "ok",
        b"page",
        "two lines",
    )
    assert invalid.status == "digest_mismatch"


def test_reader_consumes_input_lazily():
    archive = io.BytesIO(VALID_RECORD * 10_000)
    assert next(read_records(archive)).payload == b"hello world"
    assert archive.tell() <= warc_records.CHUNK_BYTES
