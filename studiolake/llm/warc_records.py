"""Read and write WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

CHUNK_BYTES = 2**14
MAX_RECORD_BYTES = 2**30

_GZIP, _GZIP_START = 31, b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcRecord(NamedTuple):
    """The result of parsing the record at a byte offset in an archive.

    ``status`` is ``ok`` or an error code: ``digest_mismatch``, ``malformed`` (not a single WARC
    record of the declared length), ``corrupt`` (invalid gzip), ``truncated`` or ``oversized``.
    Header names are lowercased.
    """

    offset: int
    status: str
    headers: dict[str, str]
    payload: bytes | None


def compute_digest(content: bytes) -> str:
    """Return the SHA-256 digest of ``content``, formatted as a WARC digest header value."""
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def encode_record(headers: dict[str, str], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding the content length and block digest headers."""
    headers = headers | {
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": str(len(block)),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP
    )


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[WarcRecord]:
    """Read an archive sequentially, keeping one record in memory at a time.

    Invalid data yields a record with an error status, and reading resumes at the next gzip member.
    """
    offset, pending = 0, b""
    while pending or (pending := stream.read(CHUNK_BYTES)):
        start = offset
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        size = 0
        error_status = "truncated"
        try:
            while not decompressor.eof and (
                pending or (pending := stream.read(CHUNK_BYTES))
            ):
                chunk = decompressor.decompress(pending)
                size += len(chunk)
                if size <= max_record_bytes:
                    chunks.append(chunk)
                offset += len(pending) - len(decompressor.unused_data)
                pending = decompressor.unused_data
        except zlib.error:
            error_status = "corrupt"
        if not decompressor.eof:
            yield WarcRecord(start, error_status, {}, None)
            offset, pending = _find_next_gzip_member(stream, start + 1)
        elif size > max_record_bytes:
            yield WarcRecord(start, "oversized", {}, None)
        else:
            yield _parse_record(start, b"".join(chunks))


def _find_next_gzip_member(stream: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Return the offset of the next gzip header and the bytes already read from that offset."""
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(CHUNK_BYTES):
        buffer += chunk
        if (header_index := buffer.find(_GZIP_START)) >= 0:
            return offset + header_index, buffer[header_index:]
        consumed = max(len(buffer) - len(_GZIP_START), 0)
        offset = offset + consumed
        buffer = buffer[consumed:]
    return offset, b""


def _parse_record(offset: int, content: bytes) -> WarcRecord:
    header_bytes, _, body = content.partition(_BLANK_LINE)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if not version.startswith("WARC/"):
        return WarcRecord(offset, "malformed", {}, None)
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if not (
        length.isdecimal() and len(length) < 20 and body[int(length) :] == _BLANK_LINE
    ):
        return WarcRecord(offset, "malformed", headers, None)

    block = body[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # The payload digest of a revisit or truncated record refers to content stored elsewhere.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    digests_match = _verify_digest(block, headers.get("warc-block-digest", "")) and (
        not has_full_payload
        or _verify_digest(payload, headers.get("warc-payload-digest", ""))
    )
    return WarcRecord(
        offset, "ok" if digests_match else "digest_mismatch", headers, payload
    )


def _verify_digest(content: bytes, expected_digest: str) -> bool:
    """Verify a hex or base32 digest. Missing digests and unknown algorithms are accepted."""
    algorithm, _, value = expected_digest.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in _ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
