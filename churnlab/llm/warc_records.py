"""Encode and decode WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

READ_BYTES = 16 * 2**10
MAX_RECORD_BYTES = 2**30
COMPRESSION_LEVEL = 4

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is malformed, or fails digest verification."""


class GzipMember(NamedTuple):
    """A gzip member's file offset, compressed length and decompressed content."""

    offset: int
    length: int
    content: bytes


class WarcRecord(NamedTuple):
    """A verified record. Header names are lowercase; ``payload`` is None for revisit records."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None


def labelled_sha1(content: bytes) -> str:
    """Return the content's digest in the WARC header format ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def parse_digest(labelled_digest: str) -> tuple[str, bytes]:
    """Parse a base32 or hex digest header into its algorithm and raw bytes."""
    algorithm, _, value = labelled_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    try:
        if len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise CorruptArchiveError(f"unreadable digest {labelled_digest!r}") from error


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding the block's length and digest to the headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_sha1(block),
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([head.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, COMPRESSION_LEVEL, _GZIP_WBITS)


def iter_gzip_members(
    stream: BinaryIO, chunk_size: int = READ_BYTES, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[GzipMember]:
    """Decompress a stream incrementally, buffering at most one gzip member at a time."""
    offset, pending = 0, b""
    while pending := pending or stream.read(chunk_size):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        length = 0
        while not decompressor.eof:
            chunk = pending or stream.read(chunk_size)
            if not chunk:
                raise CorruptArchiveError("the file ends inside a gzip member")
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise CorruptArchiveError(f"broken gzip member: {error}") from error
            if len(content) > max_bytes:
                raise CorruptArchiveError(
                    f"a gzip member holds more than {max_bytes} bytes"
                )
            pending = decompressor.unused_data
            length += len(chunk) - len(pending)
        yield GzipMember(offset, length, bytes(content))
        offset += length


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its start line, headers and body."""
    head, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    start_line, *header_lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in header_lines)
    return (
        start_line,
        {name.strip().lower(): value.strip() for name, _, value in fields},
        body,
    )


def _verify_digest(
    headers: Mapping[str, str], header_name: str, content: bytes
) -> None:
    if header_name in headers:
        algorithm, expected = parse_digest(headers[header_name])
        if hashlib.new(algorithm, content).digest() != expected:
            raise CorruptArchiveError(f"{header_name} does not match")


def decode_record(content: bytes) -> WarcRecord:
    """Decode the record in a decompressed gzip member, verifying Content-Length and digests."""
    version, headers, body = _parse_message(content)
    content_length = headers.get("content-length", "")
    if not version.startswith("WARC/") or not content_length.isdecimal():
        raise CorruptArchiveError("no WARC header with a Content-Length")
    block = body[: int(content_length)]
    trailer = body[int(content_length) :]
    if trailer != _BLANK_LINE:
        raise CorruptArchiveError(
            "the gzip member does not end where Content-Length says"
        )
    _verify_digest(headers, "warc-block-digest", block)

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _parse_message(block)
    if headers.get("warc-type") == "revisit":
        return WarcRecord(headers, http_headers, None)
    _verify_digest(headers, "warc-payload-digest", payload)
    return WarcRecord(headers, http_headers, payload)
