"""Decode the transfer, content and character encodings of an archived HTTP body."""

import codecs
import re
import zlib
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa
import zstandard

_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
# zlib wbits values to try per content encoding. Some servers send raw deflate without a header.
_ZLIB_WBITS = {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}
_GZIP_MAGIC = b"\x1f\x8b"
# Small reads limit each decompression step to a few megabytes of output.
_ZSTD_READ_BYTES = 256
_BROTLI_READ_BYTES = 4096
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w:-]+)""", re.IGNORECASE)
# Ignore UTF-16 and UTF-32 declarations: they must be wrong if the tag is readable as ASCII.
_META_CHARSET_PATTERN = re.compile(
    rb"""<meta\s[^<>]*?charset\s*=\s*["']?(?!utf-?(?:16|32))([\w:-]+)""", re.IGNORECASE
)
# The HTML standard prescans this many bytes for a charset declaration.
_META_PRESCAN_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# In practice, pages that declare these encodings use the corresponding Windows superset.
_ENCODING_OVERRIDES = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gbk",
}


class UnreadableBodyError(Exception):
    """Raised when a body cannot be converted. The argument is the failure reason."""


class Body(NamedTuple):
    """The recovered bytes and whether the encoded stream was complete rather than truncated."""

    data: bytes
    is_whole: bool = True


def decode_chunked(payload: bytes, transfer_encoding: str) -> Body:
    """Decode chunked transfer encoding. Some crawlers already dechunk but keep the header."""
    chunks, offset = [], 0
    while "chunked" in transfer_encoding.lower() and (
        size_match := _CHUNK_SIZE_PATTERN.match(payload, offset)
    ):
        if not (chunk_size := int(size_match[1], 16)):
            return Body(b"".join(chunks))
        offset = min(size_match.end() + chunk_size, len(payload))
        chunks.append(payload[size_match.end() : offset])
    return Body(b"".join(chunks), is_whole=False) if chunks else Body(payload)


def decode_content_encoding(body: Body, content_encoding: str, max_bytes: int) -> Body:
    """Decompress the body, applying the listed content encodings in reverse order.

    Raises :class:`UnreadableBodyError` with reason ``too_large`` or ``undecodable`` on failure.
    """
    for encoding in reversed(content_encoding.lower().replace(",", " ").split()):
        if encoding != "identity" and body.data:
            body = _decompress(body.data, encoding, max_bytes)
    return body


def _decompress(compressed: bytes, encoding: str, max_bytes: int) -> Body:
    if encoding == "br":
        return _decompress_brotli(compressed, max_bytes)
    if encoding == "zstd":
        with suppress(zstandard.ZstdError):
            return _decompress_zstd(compressed, max_bytes)
    for window in _ZLIB_WBITS.get(encoding, ()):
        with suppress(zlib.error):
            return _decompress_zlib(compressed, window, max_bytes)
    raise UnreadableBodyError("undecodable")


def _decompress_zlib(compressed: bytes, window: int, max_bytes: int) -> Body:
    """Decompress deflate or possibly multi-member gzip data, treating trailing bytes as padding."""
    data = bytearray()
    while True:
        decompressor = zlib.decompressobj(window)
        data += decompressor.decompress(compressed, max_bytes + 1 - len(data))
        if len(data) > max_bytes:
            raise UnreadableBodyError("too_large")
        compressed = decompressor.unused_data
        if not compressed.startswith(_GZIP_MAGIC):
            return Body(bytes(data), decompressor.eof)


def _decompress_zstd(compressed: bytes, max_bytes: int) -> Body:
    data, offset, decompressor = bytearray(), 0, None
    while offset < len(compressed):
        if not decompressor or decompressor.eof:
            decompressor = zstandard.ZstdDecompressor().decompressobj()
        data += decompressor.decompress(
            chunk := compressed[offset : offset + _ZSTD_READ_BYTES]
        )
        offset += len(chunk) - len(decompressor.unused_data)
        if len(data) > max_bytes:
            raise UnreadableBodyError("too_large")
    return Body(bytes(data), decompressor.eof)


def _decompress_brotli(compressed: bytes, max_bytes: int) -> Body:
    """Decompress Brotli data.

    A failed read returns no partial output, so the tail of a truncated body is reread byte by byte.
    """
    data, is_complete = bytearray(), False
    for read_size in (_BROTLI_READ_BYTES, 1):
        with suppress(OSError), pa.input_stream(
            pa.py_buffer(compressed), "brotli"
        ) as stream:
            stream.read(len(data))
            while chunk := stream.read(read_size):
                data += chunk
                if len(data) > max_bytes:
                    raise UnreadableBodyError("too_large")
            is_complete = True
            break
    # Brotli has no magic number, and many single bytes are valid empty streams.
    if not data and len(compressed) > 1:
        raise UnreadableBodyError("undecodable")
    return Body(bytes(data), is_complete)


def decoded(data: bytes, content_type: str, is_html: bool) -> tuple[str, bool]:
    """Return the decoded text and whether it decoded without needing replacement characters."""
    encoding = _detect_charset(data, content_type, is_html)
    try:
        return data.decode(encoding), True
    except UnicodeError:
        return data.decode(encoding, errors="replace"), False


def _detect_charset(data: bytes, content_type: str, is_html: bool) -> str:
    """Detect the charset from the BOM, then the header, then a ``meta`` tag, defaulting to UTF-8.

    A tag beyond the prescan limit may be quoted content, so it is used only if the page is not
    valid UTF-8.
    """
    for bom, encoding in _BYTE_ORDER_MARKS.items():
        if data.startswith(bom):
            return encoding
    is_utf8 = data.isascii() or len(data.decode(errors="ignore").encode()) == len(data)
    meta_match = is_html and _META_CHARSET_PATTERN.search(
        data, 0, _META_PRESCAN_BYTES if is_utf8 else len(data)
    )
    for charset_match in filter(
        None, (_CHARSET_PATTERN.search(content_type.encode()), meta_match)
    ):
        with suppress(LookupError, UnicodeError):
            encoding = codecs.lookup(charset_match[1].decode()).name
            b"\xff".decode(encoding, errors="replace")
            return _ENCODING_OVERRIDES.get(encoding, encoding)
    return "utf-8"
