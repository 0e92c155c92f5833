"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_LINE_END, _BLANK_LINE = b"\r\n", b"\r\n\r\n"
_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"^transfer-encoding:[^\r\n]*\bchunked\s*$", re.I | re.M)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A WARC record's header fields and content block. Field names are lowercased on read."""

    fields: Mapping[str, object]
    block: bytes

    def to_bytes(self) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = [
            f"{name}: {value}" for name, value in fields.items() if value is not None
        ]
        return (
            "\r\n".join(["WARC/1.1", *lines]).encode()
            + _BLANK_LINE
            + self.block
            + _BLANK_LINE
        )


class Capture(NamedTuple):
    """A page to archive. If ``refers_to`` is set, the referenced record holds the payload."""

    record_id: str
    page_id: str | None
    url: str | None
    payload: bytes | None
    payload_sha1: bytes
    refers_to: str | None


def _record_id_to_urn(record_id: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_id).urn}>"


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def build_records(
    capture: Capture, date: str, segment_bytes: int, chunk_bytes: int
) -> list[Record]:
    """Build a revisit record, or a response record followed by any continuation records."""
    url = capture.url and _UNSAFE_IN_URI.sub(
        lambda match: f"%{ord(match[0]):02X}", capture.url
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": url}
    first_fields = {
        "WARC-Type": "revisit" if capture.refers_to else "response",
        "WARC-Record-ID": _record_id_to_urn(capture.record_id),
        **common_fields,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(capture.payload_sha1).decode(),
        "Page-ID": capture.page_id,
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
    }
    if capture.refers_to:
        first_fields |= {
            "WARC-Refers-To": _record_id_to_urn(capture.refers_to),
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        }
        return [Record(first_fields, _HTTP_RESPONSE_HEADER + _BLANK_LINE)]

    if len(capture.payload) > chunk_bytes:
        framing_header = b"Transfer-Encoding: chunked"
        body = encode_chunked(capture.payload, chunk_bytes)
    else:
        framing_header = b"Content-Length: %d" % len(capture.payload)
        body = capture.payload
    block = _HTTP_RESPONSE_HEADER + _LINE_END + framing_header + _BLANK_LINE + body
    if len(block) <= segment_bytes:
        return [Record(first_fields, block)]

    records = [Record(first_fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])]
    for segment_number, offset in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id_to_urn(
                f"{capture.record_id}/{segment_number}"
            ),
            **common_fields,
            "WARC-Segment-Origin-ID": first_fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if offset + segment_bytes >= len(block) else None
            ),
        }
        records.append(Record(fields, block[offset : offset + segment_bytes]))
    return records


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while (line := stream.readline()).strip(b"\r\n"):
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += " " + text.strip(" \t\r\n")
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip(" \t\r\n")
    return fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a block in bounded chunks, since a corrupt length could cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    if length or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise ValueError("a block does not end where its Content-Length says")
    return b"".join(chunks)


def read_records(archive: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive. Raises ``ValueError`` on corrupt data."""
    stream: BinaryIO = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while version := stream.readline():
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError("a record does not start with a WARC version")
            fields = _read_header_fields(stream)
            if not fields.get("content-length", "").isdecimal():
                raise ValueError("a record has no Content-Length")
            yield Record(fields, _read_block(stream, int(fields["content-length"])))
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError("the compressed data is damaged") from error


def extract_http_payload(block: bytes) -> bytes:
    """Return the HTTP response body, de-chunked if needed. Raises ``ValueError`` if malformed."""
    header_end = _HEADER_TERMINATOR.search(block)
    if not header_end:
        raise ValueError("the HTTP header does not end")
    if not _CHUNKED.search(block, 0, header_end.start()):
        return block[header_end.end() :]
    chunks, offset = [], header_end.end()
    while size_line := _CHUNK_SIZE.match(block, offset):
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        offset = size_line.end() + size + len(_LINE_END)
        if block[offset - len(_LINE_END) : offset] != _LINE_END:
            break
        chunks.append(block[size_line.end() : size_line.end() + size])
    raise ValueError("the chunked framing is broken")


def is_digest_mismatch(declared_digest: str | None, sha1: bytes) -> bool:
    """Return whether a declared SHA-1 digest (base32 or hex) differs from ``sha1``.

    Digests that use other algorithms are not checked.
    """
    algorithm, _, value = (declared_digest or "").upper().partition(":")
    encoded_digests = base64.b32encode(sha1).decode(), sha1.hex().upper()
    return algorithm == "SHA1" and value not in encoded_digests
