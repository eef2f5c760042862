"""Encodes and parses WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 2**14


class Record(NamedTuple):
    """A parsed WARC record. ``error`` is ``None`` only if the framing and all digests are valid."""

    offset: int
    length: int
    headers: dict[str, str]
    """WARC headers, keyed by lowercase name."""
    http_headers: bytes
    payload: bytes
    error: str | None


def format_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value (``sha1:<base32>``)."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def encode_record(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Serialize and gzip a record, adding the content length and block digest headers."""
    framing = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in {**headers, **framing}.items()),
        ]
    )
    return zlib.compress(
        b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, holding one record in memory at a time.

    Each corrupt byte range yields one error record, and reading resumes at the next valid gzip member.
    """
    for offset, length, content in _iter_gzip_members(stream):
        if content is None:
            yield Record(
                offset, length, {}, b"", b"", "damaged or truncated gzip member"
            )
        else:
            yield Record(offset, length, *_parse_record(content))


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield ``(offset, length, content)`` for each gzip member, with ``None`` content for corrupt byte ranges."""
    buffer, offset, last_valid_end = bytearray(), 0, 0

    def fill_buffer() -> bool:
        data = stream.read(_READ_BYTES)
        buffer.extend(data)
        return bool(data)

    while buffer or fill_buffer():
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        output_chunks = []
        input_pos = 0
        try:
            while not decompressor.eof and (input_pos < len(buffer) or fill_buffer()):
                chunk = buffer[input_pos : input_pos + _READ_BYTES]
                input_pos += len(chunk)
                output_chunks.append(decompressor.decompress(chunk))
        except zlib.error:
            output_chunks.clear()
        if decompressor.eof:
            bytes_consumed = input_pos - len(decompressor.unused_data)
            if last_valid_end < offset:
                yield last_valid_end, offset - last_valid_end, None
            yield offset, bytes_consumed, b"".join(output_chunks)
            last_valid_end = offset + bytes_consumed
        else:
            next_magic_pos = buffer.find(_GZIP_MAGIC, 1)
            bytes_consumed = (
                next_magic_pos
                if next_magic_pos > 0
                else max(len(buffer) - len(_GZIP_MAGIC) + 1, 1)
            )
        del buffer[:bytes_consumed]
        offset += bytes_consumed
    if last_valid_end < offset:
        yield last_valid_end, offset - last_valid_end, None


def _parse_record(content: bytes) -> tuple[dict[str, str], bytes, bytes, str | None]:
    raw_headers, separator, body = content.partition(_BLANK_LINE)
    if not separator or not raw_headers.startswith(b"WARC/"):
        return {}, b"", b"", "not a WARC record"
    lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }

    # Only Content-Length can delimit the block, since it may contain blank lines or entire records.
    content_length = headers.get("content-length", "")
    if not (
        content_length.isdecimal()
        and len(content_length) < 20
        and body[int(content_length) :] == _BLANK_LINE
    ):
        return headers, b"", b"", "content length does not frame the record"
    block = body[: int(content_length)]
    http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)

    error = None
    if not _digest_matches(headers.get("warc-block-digest"), block):
        error = "block digest differs"
    # Revisit records omit the payload, so their payload digest cannot be verified here.
    elif headers.get("warc-type") != "revisit" and not _digest_matches(
        headers.get("warc-payload-digest"), payload
    ):
        error = "payload digest differs"
    return headers, http_headers, payload, error


def _digest_matches(expected_digest: str | None, content: bytes) -> bool:
    """Check ``content`` against a base32 or hex digest. A missing digest passes; an unknown algorithm fails."""
    if expected_digest is None:
        return True
    algorithm, _, value = expected_digest.lower().replace("sha-", "sha").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
