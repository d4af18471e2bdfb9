"""Serialize and parse WARC 1.1 records (ISO 28500) and their HTTP responses (RFC 9112)."""

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

Fields = Mapping[str, object]

_CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class Record(NamedTuple):
    fields: Fields
    block: bytes


class FormatError(ValueError):
    """Raised when WARC, gzip or HTTP data is malformed."""


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, as used in WARC headers."""
    return base32(hashlib.sha1(data).digest())


def base32(data: bytes) -> str:
    return base64.b32encode(data).decode()


def record_id(name: str) -> str:
    """Derive a deterministic record id from a name, so ids are stable across reruns."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build a chunked HTTP response, or only its headers if ``payload`` is None."""
    if payload is None:
        return _HTTP_HEAD
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return _HTTP_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP message body, stripping chunk sizes, chunk extensions and trailers."""
    header_end = _HEADER_END_PATTERN.search(message)
    if not header_end:
        raise FormatError("The HTTP head does not end.")
    offset, chunks = header_end.end(), []
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, header_end.start()):
        return message[offset:]
    while size_match := _CHUNK_SIZE_PATTERN.match(message, offset):
        size = int(size_match[1], 16)
        if size == 0:
            return b"".join(chunks)
        offset = size_match.end() + size + len(_CRLF)
        if offset > len(message) or not message.endswith(_CRLF, 0, offset):
            break
        chunks.append(message[size_match.end() : size_match.end() + size])
    raise FormatError("The chunked framing is broken.")


def segments(record: Record, max_bytes: int) -> Iterator[Record]:
    """Split a record whose block exceeds ``max_bytes`` into a first segment and continuations."""
    fields, block = record
    if len(block) <= max_bytes:
        yield record
        return
    yield Record({**fields, "WARC-Segment-Number": 1}, block[:max_bytes])
    for number, offset in enumerate(range(max_bytes, len(block), max_bytes), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{fields['WARC-Record-ID']}/{number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if offset + max_bytes >= len(block) else None
            ),
        }
        yield Record(continuation, block[offset : offset + max_bytes])


def serialize(record: Record) -> bytes:
    """Serialize a record to bytes, omitting fields whose value is None."""
    fields = {**record.fields, "Content-Length": len(record.block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), record.block)


def parse(archive: pa.Buffer) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive, with lowercased field names."""
    stream = pa.BufferReader(archive)
    if archive[: len(_GZIP_MAGIC)].to_pybytes() == _GZIP_MAGIC:
        stream = pa.CompressedInputStream(stream, "gzip")
    reader = io.BufferedReader(stream)
    try:
        for line in filter(bytes.strip, reader):
            if not line.startswith(b"WARC/"):
                raise FormatError("A record does not begin with its version.")
            yield _parse_record(reader)
    except OSError as error:
        raise FormatError("The compressed data is damaged.") from error


def _parse_record(reader: io.BufferedReader) -> Record:
    fields, name = {}, None
    while line := reader.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    length = fields.get("content-length", "")
    if not length.isdecimal():
        raise FormatError("A record has no length.")
    chunks, remaining = [], int(length)
    # A corrupt Content-Length may be huge, so read in chunks instead of allocating it up front.
    while remaining and (chunk := reader.read(min(remaining, 1 << 24))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise FormatError("A record is cut short.")
    return Record(fields, b"".join(chunks))
