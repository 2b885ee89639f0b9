"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import gzip
from collections.abc import Mapping
from string import punctuation
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised when a record is corrupt or does not match its index entry."""


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a compressed record, adding ``Content-Length`` and omitting headers set to ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    record = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    return gzip.compress(record, compresslevel=6, mtime=0)


def decode_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Decode one compressed record into its headers and content block."""
    header_bytes, _, rest = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers.get("Content-Length", 0))
    if version != _VERSION or rest[length:] != _BLANK_LINE:
        raise WarcError("not one whole WARC record")
    return headers, rest[:length]


def build_http_header(content_length: int) -> bytes:
    """Build the HTTP status line and headers for an HTML payload of ``content_length`` bytes."""
    header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return f"{header_prefix}{content_length}".encode() + _BLANK_LINE


def extract_http_payload(block: bytes) -> bytes:
    return block.partition(_BLANK_LINE)[2]


def encode_target_uri(url: str | None) -> str:
    """Make a URL header-safe by percent-encoding spaces, line breaks and non-ASCII characters."""
    return quote(url, safe=punctuation) if url else "about:blank"
