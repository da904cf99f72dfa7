"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Window bits that select the gzip wrapper. zlib leaves the timestamp at zero, so the output is deterministic.
_GZIP_WBITS = 31
_READ_BYTES = 1 << 16
_BLANK_LINE = b"\r\n\r\n"
# Punctuation allowed in a URI without percent-encoding.
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the format used by WARC tools."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def target_uri(url: str | None) -> str:
    return quote(url, safe=_URI_PUNCTUATION) if url else "about:blank"


def record_id(*key_parts: object) -> str:
    """Derive a deterministic record id from `key_parts`, so it is stable across rewrites."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and compress one record, adding its content length and block digest and omitting null fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP response into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_BLANK_LINE)
    pairs = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}, body


def decode_records(stream: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Yield each record's file offset, header fields and block. Raises on a truncated or corrupt record."""
    offset, pending = 0, stream.read(_READ_BYTES)
    while pending:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        consumed = 0
        while not decompressor.eof:
            if not pending:
                raise ValueError(f"The record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(pending))
            consumed += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data or stream.read(_READ_BYTES)
        fields, body = split_message(b"".join(chunks))
        block = body[: int(fields["content-length"])]
        if fields["warc-block-digest"] != f"sha1:{compute_digest(block)}":
            raise ValueError(f"The record at byte {offset} does not match its digest")
        yield offset, fields, block
        offset += consumed
