"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import gzip
import io
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"

_HTTP_HEADERS = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


def record_id(name: str) -> str:
    """Return a deterministic id for ``name``, so that a retried task writes the same records."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def serialize_record(fields: Mapping[str, object], block: bytes = b"") -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def segment_record(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a record, followed by continuation records if its block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield serialize_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield serialize_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        end = start + segment_bytes
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id}/{number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
        }
        yield serialize_record(continuation, block[start:end])


def iter_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record of a plain or gzip archive, lowercasing field names."""
    stream: BinaryIO = io.BytesIO(archive)
    if archive.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while version := stream.readline():
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its version")
        fields = _read_header_fields(stream)
        yield fields, _read_exactly(stream, int(fields.get("content-length", "")))


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so that a corrupt length cannot over-allocate."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise ValueError("a block is not as long as its record says")
    return b"".join(chunks)


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes))
    return (
        _HTTP_HEADERS
        + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the dechunked body of an HTTP message, or None if its framing is malformed.

    Chunk extensions and trailers are skipped. Content encoding is part of the payload and is kept.
    """
    if not (separator := _END_OF_HEADERS.search(message)):
        return None
    if not _IS_CHUNKED.search(message, 0, separator.start()):
        return message[separator.end() :]
    chunks = []
    while separator and (chunk_header := _CHUNK_HEADER.match(message, separator.end())):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        chunks.append(message[chunk_header.end() : end])
        separator = _LINE_END.match(message, end)
    return None
