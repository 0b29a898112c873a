"""Write web pages to WARC archives and read them back, using one stream per task.

Tasks access the archives through ``pyarrow.fs``: shared local paths, HDFS, S3 and GCS.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha2,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studiolake.llm.expressions import broadcast_if_small
from studiolake.llm.warc_records import MAX_RECORD_BYTES, encode_record, read_records
from studiolake.session import get_parallelism
from studiolake.sources.folders import Folder, checkpoint

PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 2**23
_RECORD_SCHEMA = "path string, offset long, status string, headers map<string,string>, payload binary"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**30,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row and return a manifest of the archives.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is stored as a ``response``,
    and the others as ``revisit`` records that reference it. Duplicate rows are all written, and a
    row with a null id is always a response. A null URL becomes ``about:blank``, and other columns
    are ignored. Archives roll over after ``archive_bytes``. ``captured_at`` defaults to now.

    The manifest has one (path, records, bytes) row per archive. Use it instead of listing the
    folder, since retried tasks may leave orphaned files.
    """
    folder = Folder(pages.sparkSession, folder).path
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    url = make_valid_utf8("url").alias("url")
    pages = pages.select(
        "page_id", url, payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    originals = checkpoint(
        pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(row, 64)
            for batch in batches
            for row in range(0, len(batch), 64)
        )
        members = (
            _encode_page_record(page, date)
            for rows in slices
            for page in rows.to_pylist()
        )
        for first_member in members:
            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            num_records, size = _write_archive(
                path, chain([first_member], members), archive_bytes
            )
            yield pa.record_batch(
                {"path": [path], "records": [num_records], "bytes": [size]}
            )

    joined = pages.join(broadcast_if_small(originals), "digest", "left")
    return checkpoint(
        joined.mapInArrow(write_partition, "path string, records long, bytes long")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``.warc.gz`` files in a folder as (path, bytes) rows."""
    reader = spark.read.format("binaryFile")
    files = reader.load(folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return files.select("path", col("length").alias("bytes"))


def read_archives(
    archives: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the listed archives into one (path, offset, status, headers, payload) row per record.

    Archives are decompressed incrementally, so memory use depends on the largest record rather
    than the file size. Lengths and digests are verified. Corrupt data is never skipped silently:
    it produces a row whose ``status`` is not ``ok``. ``payload`` is the record's content without
    HTTP headers. Null paths are ignored, and duplicate paths are read once.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            filesystem, fs_path = _resolve_filesystem(path)
            with filesystem.open_input_file(fs_path) as stream:
                for record in read_records(stream, max_record_bytes):
                    rows.append(record._asdict() | {"path": path})
                    buffered_bytes += len(record.payload or b"") + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("path").dropna().distinct()
    return paths.repartition(get_parallelism(archives.sparkSession)).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and a path within it."""
    scheme, colon, rest = path.partition(":")
    if scheme == "file" or not colon:
        return fs.LocalFileSystem(), "/" + rest.lstrip("/") if colon else path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def _write_archive(
    path: str, members: Iterator[bytes], max_bytes: int
) -> tuple[int, int]:
    """Write gzip members to a temporary file until ``max_bytes``, then rename it on completion."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    num_records = size = 0
    with filesystem.open_output_stream(
        f"{fs_path}.open", None, buffer_size=2**20
    ) as archive:
        for member in members:
            archive.write(member)
            num_records, size = num_records + 1, size + len(member)
            if size >= max_bytes:
                break
    filesystem.move(f"{fs_path}.open", fs_path)
    return num_records, size


def _encode_page_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: object) -> str:
        name = f"{page_id}/{page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    page_id = page["page_id"]
    original_id = page["original"]
    is_revisit = None not in (page_id, original_id) and page_id != original_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[PAGE_ID_HEADER] = quote(str(page_id))
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original_id),
        }
    http_headers = _HTTP_HEAD % len(page["payload"])
    return encode_record(
        headers, http_headers if is_revisit else http_headers + page["payload"]
    )
