"""Read and write WARC files (ISO 28500) as DataFrames with one row per record.

Each record is a single binary value: the headers, the content block and two trailing line breaks.
"""

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pagemill.llm.documents import pieces
from pagemill.sources.files import export_files

Headers = list[tuple[str, str]]

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_NON_WHITESPACE = re.compile(rb"(?=\S)")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*([0-9]{1,10})\s*$")
_RECORD_TERMINATOR = re.compile(rb"\r?\n\r?\n|\s*WARC/")
_NEXT_RECORD = re.compile(rb"\n\r?\n(?=WARC/[01]\.[0-9]+\r?\n)")
_BATCH_BYTES = 16 << 20
_READ_BYTES, _LONGEST_MATCH = 1 << 16, 32
_GZIP_MAGIC = b"\x1f\x8b\x08"
_PADDING = re.compile(rb"\x00*")


def split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or HTTP message into its start line, ordered headers and body."""
    header_block, *body = _HEADER_END.split(message, maxsplit=1)
    start_line, *lines = _FOLDED_LINE.sub(
        " ", header_block.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    headers = [(name.strip(), value.strip()) for name, colon, value in fields if colon]
    return start_line.strip(), headers, b"".join(body)


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers with a null or empty value."""
    header_lines = "".join([f"{name}: {value}\r\n" for name, value in headers if value])
    header_block = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n"
    return header_block.encode() + block + b"\r\n\r\n"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into ``file`` and ``record`` columns.

    A task loads one raw file into memory, up to Spark's 2 GB limit, and decompresses it record by
    record. A truncated or corrupt record produces a partial or empty row, and reading resumes at the
    next record or gzip member. A record with an incorrect length ends where the next one begins.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for records in _batch_records(_iter_records(content.as_py())):
                    yield pa.record_batch(
                        {"file": [file_path] * len(records), "record": records}
                    )

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(extract_records, "file STRING, record BINARY")


def write_warc(
    records_df: DataFrame, output_dir: str, *, file_bytes: int = 64 << 20
) -> None:
    """Write the non-null ``record`` values to ``.warc.gz`` files, with one gzip member per record.

    Each file holds up to ``file_bytes`` of records and is named by its content hash, so task retries
    are idempotent and do not create duplicate files.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, file_bytes, "record"):
            members = (
                gzip.compress(record.as_py(), 6, mtime=0) for record in batch["record"]
            )
            content = b"".join(members)
            file_name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.gz"
            yield pa.record_batch({"path": [file_name], "content": [content]})

    files_df = (
        records_df.select("record")
        .dropna()
        .mapInArrow(compress_batches, "path STRING, content BINARY")
    )
    if failed_count := export_files(files_df, output_dir).count():
        raise OSError(f"{failed_count} files could not be written to {output_dir}.")


class _GzipMemberReader(io.RawIOBase):
    """Stream a single gzip member. Once it is fully read, ``at`` is the member's end offset."""

    def __init__(self, content: bytes, offset: int):
        self._content, self.at = content, offset
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, data = self._inflater, b""
        while not (data or inflater.eof):
            compressed = self._content[self.at : self.at + io.DEFAULT_BUFFER_SIZE]
            if not compressed:
                raise EOFError
            data = inflater.decompress(compressed, len(buffer))
            unconsumed = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            self.at += len(compressed) - len(unconsumed)
        buffer[: len(data)] = data
        return len(data)


def _iter_records(content: bytes) -> Iterator[bytes]:
    if not content.startswith(_GZIP_MAGIC):
        yield from _split_records(io.BytesIO(content))
        return
    offset = 0
    while 0 <= offset < len(content):
        member = _GzipMemberReader(content, offset)
        try:
            yield from _split_records(io.BufferedReader(member))
            offset = _PADDING.match(content, member.at).end()
        except (EOFError, zlib.error):
            yield b""
            offset = content.find(_GZIP_MAGIC, offset + 1)


def _split_records(stream: io.BufferedIOBase) -> Iterator[bytes]:
    buffer = bytearray()

    def find_match_end(pattern: re.Pattern, start: int) -> int:
        while not (match := pattern.search(buffer, start)):
            start = max(start, len(buffer) - _LONGEST_MATCH)
            buffer.extend(chunk := stream.read1(_READ_BYTES))
            if not chunk:
                return len(buffer)
        return match.end()

    while (start := find_match_end(_NON_WHITESPACE, 0)) < len(buffer):
        del buffer[:start]
        header_end = find_match_end(_HEADER_END, 0)
        length_match = _CONTENT_LENGTH.search(bytes(buffer[:header_end]))
        end = header_end + (int(length_match[1]) if length_match else 0)
        is_last = end <= find_match_end(_NON_WHITESPACE, end) == len(buffer)
        if length_match and (is_last or _RECORD_TERMINATOR.match(buffer, end)):
            yield bytes(buffer[:end]) + b"\r\n\r\n"
        else:
            yield bytes(
                buffer[: (end := find_match_end(_NEXT_RECORD, max(header_end - 3, 0)))]
            )
        del buffer[:end]


def _batch_records(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record)
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
