"""Split JSON documents like ``{"key": [[record, ...], ...]}`` into chunks that Spark can parse.

Spark reads such a document as a single value, which must fit in task memory and stay under 2 GB.
Here each task buffers only a window of the file and emits each inner list in small chunks.
"""

import io
import json
import re
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame

from pagemill.scratch import materialize
from pagemill.session import shuffle_partitions
from pagemill.sources.files import resolve_filesystem

WINDOW_CHARACTERS = 1 << 20

# ``turn`` numbers the occurrences of a duplicate key; only the last one is kept. A row with ``void``
# set is a tombstone that marks an occurrence's emitted chunks as ``repeated`` or ``unreadable``.
_CHUNK_SCHEMA = "file_name STRING, turn LONG, batch_no LONG, first_pos LONG, batch STRING, void STRING"
_CHUNK_ARROW_TYPES = ("string", "int64", "int64", "int64", "string", "string")
_WHITESPACE = re.compile(r"[ \t\r\n]*")
# A number, literal or escape sequence ending this close to the end of the buffer may be truncated.
_MAX_TOKEN_LENGTH = 16


def read_batches(
    files: DataFrame, folder: str, key: str
) -> tuple[DataFrame, DataFrame]:
    """Read the files listed in ``file_name``; return their chunks and the unreadable file names.

    Each chunk has the index of its inner list (``batch_no``), the offset of its first record in
    that list (``first_pos``) and its records as a JSON array (``batch``). A file yields no chunks
    if any of it is invalid UTF-8 or JSON, or if it has no list under ``key``.
    """
    filesystem, base_path = resolve_filesystem(files.sparkSession, folder)
    window = WINDOW_CHARACTERS

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            with filesystem.open_input_stream(
                f"{base_path}/{name}", compression=None
            ) as source:
                stream = io.TextIOWrapper(source, "utf-8-sig", newline="")
                for row in iter_chunks(stream, key, window):
                    arrays = [
                        pa.array([value], dtype)
                        for value, dtype in zip((name, *row), _CHUNK_ARROW_TYPES)
                    ]
                    yield pa.record_batch(arrays, _CHUNK_SCHEMA.split()[::2])

    file_names = files.select("file_name").repartition(
        shuffle_partitions(files.sparkSession)
    )
    rows = materialize(file_names.mapInArrow(split_files, _CHUNK_SCHEMA))
    tombstones = materialize(
        rows.where("void IS NOT NULL").select("file_name", "turn", "void")
    )
    chunks = rows.join(tombstones, ["file_name", "turn"], "anti").drop("turn", "void")
    return chunks, tombstones.where("void = 'unreadable'").select("file_name")


def iter_chunks(stream: io.TextIOBase, key: str, window: int) -> Iterator[tuple]:
    """Yield a document's rows, without ``file_name``, in chunks of about ``window`` characters."""
    scanner = _Scanner(stream, window)
    occurrence = 0
    has_list = False
    try:
        for _ in scanner.members("{}"):
            if scanner.key() != key or scanner.peek() != "[":
                scanner.skip()
                continue
            if has_list:
                yield occurrence, None, None, None, "repeated"
            occurrence, has_list = occurrence + 1, True
            for batch_no in scanner.members("[]"):
                for first_pos, records in _chunk_records(scanner, window):
                    yield occurrence, batch_no, first_pos, f"[{','.join(records)}]", None
        is_readable = has_list and not scanner.peek()
    except (ValueError, RecursionError):
        is_readable = False
    if not is_readable:
        yield occurrence, None, None, None, "unreadable"


def _chunk_records(scanner: "_Scanner", window: int) -> Iterator[tuple[int, list[str]]]:
    if scanner.peek() != "[":
        scanner.skip()
        return
    first_pos, records, size = 0, [], 0
    for pos in scanner.members("[]"):
        records.append(scanner.value())
        if (size := size + len(records[-1])) >= window or scanner.peek() == "]":
            yield first_pos, records
            first_pos, records, size = pos + 1, [], 0


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


class _Scanner:
    """Streaming JSON scanner that walks arrays and objects and delegates values to ``json``."""

    def __init__(self, source: io.TextIOBase, window: int):
        self._source = source
        self._window = window
        self._text = ""
        self._at = 0
        self._decode = json.JSONDecoder(
            parse_int=len, parse_constant=_reject_json_constant
        ).raw_decode

    def peek(self) -> str:
        """Return the next non-whitespace character, or an empty string at end of input."""
        while True:
            self._at = _WHITESPACE.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_on():
                return self._text[self._at : self._at + 1]

    def members(self, brackets: str) -> Iterator[int]:
        """Yield the index of each array or object member, which the caller must then consume."""
        self._take(brackets[0])
        if self.peek() == brackets[1]:
            self._take(brackets[1])
            return
        for index in count():
            yield index
            if self._take(",", brackets[1]) != ",":
                return

    def key(self) -> str:
        """Consume and return the next object key."""
        if self.peek() != '"':
            raise ValueError("Expected a name.")
        name = json.loads(self.value())
        self._take(":")
        return name

    def skip(self) -> None:
        """Validate and skip the next value without loading whole arrays or objects into memory."""
        brackets = {"[": "[]", "{": "{}"}.get(self.peek())
        if not brackets:
            self.value()
            return
        for _ in self.members(brackets):
            if brackets == "{}":
                self.key()
            self.skip()

    def value(self) -> str:
        """Consume the next value and return its raw JSON text, which must fit in memory."""
        self.peek()
        while True:
            try:
                length = self._decode(self._text, self._at)[1] - self._at
            except json.JSONDecodeError as error:
                may_be_truncated = error.msg.startswith(
                    "Unterminated"
                ) or self._is_near_end(error.pos)
                if may_be_truncated and self._read_on():
                    continue
                raise
            if not (self._is_near_end(self._at + length) and self._read_on()):
                self._at += length
                return self._text[self._at - length : self._at]

    def _take(self, *expected: str) -> str:
        if (char := self.peek()) not in expected:
            raise ValueError(f"Expected one of {expected}.")
        self._at += 1
        return char

    def _is_near_end(self, offset: int) -> bool:
        return offset + _MAX_TOKEN_LENGTH > len(self._text)

    def _read_on(self) -> bool:
        remaining = self._text[self._at :]
        self._text, self._at = (
            remaining + self._source.read(max(self._window, len(remaining))),
            0,
        )
        return len(self._text) > len(remaining)
