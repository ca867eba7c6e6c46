"""Serialize and parse individual WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping

CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_DIGITS = re.compile("-?[0-9]{1,19}")
_LINE_CONTINUATION = re.compile(r"\r?\n[ \t]+")


class WarcFormatError(ValueError):
    """Raised when an archive or record is malformed. The message is a short error code."""


def encode_base32(sha1: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(sha1).decode()


def digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return encode_base32(hashlib.sha1(payload).digest())


def parse_int64(value: str | None, signed: bool = False) -> int | None:
    """Parse a header value as a 64-bit integer, or return None if invalid. Negative values require ``signed``."""
    if (
        value
        and _DIGITS.fullmatch(value)
        and (-(2**63) if signed else 0) <= int(value) < 2**63
    ):
        return int(value)
    return None


def build_header(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a start line, header fields and the terminating blank line."""
    return "\r\n".join(
        [start_line, *(f"{name}: {value}" for name, value in headers.items()), "", ""]
    ).encode()


def _fields(raw_headers: bytes) -> dict[str, str]:
    split_lines = (
        line.partition(":")
        for line in _LINE_CONTINUATION.sub(
            " ", raw_headers.decode(errors="replace")
        ).split("\n")
    )
    return {
        name.strip().lower(): value.strip()
        for name, colon, value in split_lines
        if colon
    }


def build_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record from its headers and content block."""
    return (
        build_header("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + CRLF * 2
    )


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, content block) for each record in a plain or gzipped archive. Header names are lowercased."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for start_line in filter(bytes.strip, stream):
            header_lines = []
            while (line := stream.readline()).strip(CRLF):
                header_lines.append(line)
            headers = _fields(b"".join(header_lines))
            remaining_bytes = parse_int64(headers.get("content-length"))
            if not start_line.startswith(b"WARC/") or remaining_bytes is None:
                raise WarcFormatError("bad_header")
            # Read in chunks so that a corrupt Content-Length can't exhaust memory.
            chunks = []
            while remaining_bytes and (
                chunk := stream.read(min(remaining_bytes, 1 << 24))
            ):
                chunks.append(chunk)
                remaining_bytes -= len(chunk)
            if remaining_bytes:
                raise WarcFormatError("cut_off")
            yield headers, b"".join(chunks)
    except EOFError as error:
        raise WarcFormatError("cut_off") from error
    except (gzip.BadGzipFile, zlib.error) as error:
        raise WarcFormatError("bad_compression") from error


def encode_chunked(payload: bytes, chunk_size: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[offset : offset + chunk_size]
        for offset in range(0, len(payload), chunk_size)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailers."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        if not (chunk_size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunk_end = size_match.end() + chunk_size
        if chunk_end > len(body) or not (
            terminator := _LINE_END.match(body, chunk_end)
        ):
            break
        chunks.append(body[size_match.end() : chunk_end])
        offset = terminator.end()
    raise WarcFormatError("bad_chunks")


def parse_http_message(block: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP message into (headers, body). Header names are lowercased."""
    if not (separator := _HEADER_END.search(block)):
        raise WarcFormatError("bad_http")
    return (
        _fields(block[: separator.start()].partition(b"\n")[2]),
        block[separator.end() :],
    )
