"""Read and write WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

READ_CHUNK_BYTES = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_HEADER_TERMINATOR = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7F]")


class Page(NamedTuple):
    """The ID and URL of the page that a record captures."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A parsed WARC record.

    A revisit record has no `payload` but carries the size and digest of the original payload.
    """

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_digest: str | None
    payload_bytes: int | None
    payload: bytes | None


def compute_payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_target_uri(page: Page) -> str:
    """Return the URL with spaces and control characters escaped, or `about:blank` if missing."""
    return _INVALID_URI_CHARS.sub(
        lambda match: quote(match[0]), page.url or "about:blank"
    )


def encode(
    page: Page, payload: bytes, digest: str, date: str, original: Page | None
) -> bytes:
    """Encode a gzipped response record, or a revisit without the payload if `original` is set."""
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page.page_id,
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _head("HTTP/1.1 200 OK", http_headers)
    if original:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": build_target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    else:
        block += payload
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _head("WARC/1.1", warc_headers) + block + _HEADER_TERMINATOR, wbits=_GZIP_WBITS
    )


def decode(member: bytes) -> Record:
    """Decompress and parse one record.

    Raises ValueError if the record is truncated, corrupt or fails digest verification.
    """
    try:
        return parse(zlib.decompress(member, _GZIP_WBITS))
    except zlib.error as error:
        raise ValueError(f"damaged WARC record: {error}") from error


def parse(data: bytes) -> Record:
    """Parse one uncompressed record."""
    warc_headers, body = _parse_headers(data)
    content_length = _parse_int(warc_headers.get("content-length"))
    if (
        not data.startswith(b"WARC/")
        or content_length is None
        or body[content_length:] != _HEADER_TERMINATOR
    ):
        raise ValueError(
            "damaged WARC record: a gzip member must hold exactly one whole record"
        )
    is_http = warc_headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _parse_headers(body[:content_length])
        if is_http
        else ({}, body[:content_length])
    )
    algorithm, _, expected_digest = warc_headers.get(
        "warc-payload-digest", ""
    ).partition(":")
    expected_digest = (
        expected_digest.upper()
        if algorithm.lower() == "sha1" and len(expected_digest) == 32
        else None
    )
    metadata = (
        _parse_int(warc_headers.get("warc-page-id")),
        warc_headers.get("warc-target-uri"),
        warc_headers.get("warc-type"),
        _parse_int(warc_headers.get("warc-refers-to-page-id")),
    )
    if warc_headers.get("warc-type") == "revisit":
        return Record(
            *metadata,
            expected_digest,
            _parse_int(http_headers.get("content-length")),
            None,
        )
    digest = compute_payload_digest(payload)
    if expected_digest not in (None, digest) and "warc-truncated" not in warc_headers:
        raise ValueError(
            f"damaged WARC record: the payload's digest is not {expected_digest}"
        )
    return Record(*metadata, digest, len(payload), payload)


def members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            chunk = buffer or stream.read(READ_CHUNK_BYTES)
            buffer = b""
            if not chunk:
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            parts.append(decompressor.decompress(chunk))
            length += len(chunk) - len(decompressor.unused_data)
        yield offset, length, b"".join(parts)
        offset = offset + length
        buffer = decompressor.unused_data


def _build_record_id(page: Page, digest: str, date: str) -> str:
    name = f"{build_target_uri(page)} {page.page_id} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _head(start_line: str, headers: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = data.partition(_HEADER_TERMINATOR)
    lines = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None
