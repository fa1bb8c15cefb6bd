"""Serialize and parse WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 16


class WarcRecord(NamedTuple):
    """A record with the byte offset and length of its gzip member. Field names are lowercase."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


def digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, adding its Content-Length header."""
    header_bytes = serialize_headers(
        "WARC/1.1", {**fields, "Content-Length": len(block)}
    )
    return zlib.compress(header_bytes + block + _BLANK_LINE, level, _GZIP_WBITS)


def unpack_records(file: BinaryIO, offset: int = 0) -> Iterator[WarcRecord]:
    """Yield an archive's records starting at ``offset``, raising on a truncated record."""
    file.seek(offset)
    buffer = file.read(_READ_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while buffer and not decompressor.eof:
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or file.read(_READ_BYTES)
        content = b"".join(chunks)
        fields, body = parse_headers(content)
        n_bytes = int(fields.get("content-length", -1))
        if not (
            decompressor.eof
            and content.startswith(b"WARC/")
            and body[n_bytes:] == _BLANK_LINE
        ):
            raise ValueError(
                f"the gzip member at byte {offset} is not one whole WARC record"
            )
        yield WarcRecord(offset, length, fields, body[:n_bytes])
        offset += length


def serialize_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize the start line and headers of a WARC record or an HTTP message."""
    lines = (start_line, *(f"{name}: {value}" for name, value in fields.items()))
    return "\r\n".join(lines).encode() + _BLANK_LINE


def parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse ``serialize_headers`` output into headers keyed by lowercase name, and the body."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body
