"""Derive metadata and plain-text records from WARC response records.

Each response produces a ``metadata`` record, which holds its WARC and HTTP headers, title and links
as JSON, and a ``conversion`` record with its visible text. Both reference the response in
``WARC-Refers-To`` and include its digests. Their IDs are derived deterministically from the
response ID, so reruns and task retries produce byte-identical output. Records are converted within
their input partition, without a shuffle.
"""

import base64
import hashlib
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagemill.llm.documents import other_columns, pieces
from pagemill.llm.http_bodies import (
    Body,
    UnreadableBodyError,
    decoded,
    decode_chunked,
    decode_content_encoding,
)
from pagemill.llm.warc_records import headers_to_dict, format_record, split_message
from pagemill.markup.tree import Element, parse

_DERIVED_SCHEMA = (
    "warc_type STRING, record_id STRING, refers_to STRING, target_uri STRING, "
    "source_block_digest STRING, source_payload_digest STRING, block_digest STRING, "
    "problem STRING, record BINARY"
)
MAX_PAYLOAD_BYTES = 256 << 20

_HTML_TYPES = ("text/html", "application/xhtml+xml", "")
# Elements whose text browsers do not render, followed by elements that start a new line.
_HIDDEN_TAGS = frozenset(
    "head iframe noembed noframes noscript script style template title".split()
)
_LINE_BREAK_TAGS = frozenset(
    "address article aside blockquote br caption dd details div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td "
    "th tr ul".split()
)


def derive_records(
    records_df: DataFrame, *, max_payload_bytes: int = MAX_PAYLOAD_BYTES
) -> DataFrame:
    """Convert each response ``record`` into a ``metadata`` row and a ``conversion`` row.

    Each output row contains the new ``record`` with its ``warc_type``, ``record_id`` and
    ``block_digest``, plus the response's ID (``refers_to``), ``target_uri`` and digests. Other input
    columns pass through unless they share a name with an output column. Non-response records are
    dropped.

    ``problem`` holds an error code, if any. A record that is null, has no ID or has an incorrect
    length produces a single row with only ``malformed`` set. A payload that is ``not_text``,
    ``undecodable``, or ``too_large`` after decompression produces only the metadata row. For
    ``digest_mismatch``, ``cut_off`` (truncated chunked or compressed data) and ``bad_characters``
    (invalid characters were replaced), both rows are built from the available data.

    An empty page produces an empty conversion record, and long pages are not truncated. Duplicate
    responses produce duplicate rows, and empty input produces empty output.
    """
    derived_schema = StructType.fromDDL(_DERIVED_SCHEMA)
    arrow_schema = to_arrow_schema(derived_schema)
    df = records_df.select(
        *other_columns(records_df, derived_schema.names), col("record").cast("binary")
    )
    output_columns = [*df.columns[:-1], *derived_schema.names]
    # Use temporary names because mapInArrow does not support column names that need quoting.
    df = df.toDF(*(f"carried_{i}" for i in range(len(df.columns) - 1)), "record")

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, column="record"):
            source_indices, derived_rows = [], []
            for index, record in enumerate(batch["record"].to_pylist()):
                for row in _derive_rows(record or b"", max_payload_bytes):
                    source_indices.append(index)
                    derived_rows.append(row)
            passthrough = batch.drop_columns("record").take(
                pa.array(source_indices, pa.int32())
            )
            columns = [
                *passthrough.columns,
                *pa.RecordBatch.from_pylist(derived_rows, arrow_schema).columns,
            ]
            yield pa.record_batch(
                columns, names=[*passthrough.schema.names, *arrow_schema.names]
            )

    return df.mapInArrow(
        derive_batches, StructType([*df.schema[:-1], *derived_schema])
    ).toDF(*output_columns)


def _derive_rows(record: bytes, max_payload_bytes: int) -> list[dict]:
    version, warc_headers, remainder = split_message(record)
    source_headers = headers_to_dict(warc_headers)
    length_match = re.fullmatch("[0-9]{1,10}", source_headers.get("content-length", ""))
    is_complete = (
        version.startswith("WARC/")
        and length_match
        and int(length_match[0]) <= len(remainder)
    )
    if (
        not (is_complete and source_headers.get("warc-record-id"))
        or remainder[int(length_match[0]) :].strip()
    ):
        return [{"problem": "malformed"}]
    if source_headers.get("warc-type") != "response":
        return []

    block = remainder[: int(length_match[0])]
    if block.startswith(b"HTTP/"):
        status, http_headers, payload = split_message(block)
    else:
        status, http_headers, payload = None, [], block
    content_headers = headers_to_dict(http_headers) if status else source_headers
    body = decode_chunked(payload, content_headers.get("transfer-encoding", ""))
    problem = (
        None
        if _is_intact(source_headers, block, payload, body.data)
        else "digest_mismatch"
    )
    metadata = {
        "warc_headers": warc_headers,
        "http_status": status,
        "http_headers": http_headers,
    }
    rows = []
    try:
        text, page_metadata, body_problem = _parse_body(
            content_headers, body, max_payload_bytes
        )
        rows.append(
            _row("conversion", source_headers, "text/plain; charset=utf-8", text)
        )
        metadata |= {**page_metadata, "conversion_record_id": rows[0]["record_id"]}
        problem = problem or body_problem
    except UnreadableBodyError as exc:
        problem = problem or str(exc)
    metadata_row = _row(
        "metadata",
        source_headers,
        "application/json",
        json.dumps(metadata, ensure_ascii=False),
    )
    return [{**row, "problem": problem} for row in (metadata_row, *rows)]


def _row(
    warc_type: str, source_headers: dict[str, str], content_type: str, content: str
) -> dict:
    block = content.encode(errors="replace")
    refers_to = source_headers["warc-record-id"]
    row = {
        "warc_type": warc_type,
        "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to}#{warc_type}').urn}>",
        "refers_to": refers_to,
        "target_uri": source_headers.get("warc-target-uri"),
        "source_block_digest": source_headers.get("warc-block-digest"),
        "source_payload_digest": source_headers.get("warc-payload-digest"),
        "block_digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
    }
    headers = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", row["record_id"]),
        ("WARC-Date", source_headers.get("warc-date")),
        ("WARC-Target-URI", row["target_uri"]),
        ("WARC-Refers-To", refers_to),
        ("WARC-Truncated", source_headers.get("warc-truncated")),
        ("WARC-Source-Block-Digest", row["source_block_digest"]),
        ("WARC-Source-Payload-Digest", row["source_payload_digest"]),
        ("WARC-Block-Digest", row["block_digest"]),
        ("Content-Type", content_type),
    ]
    return {**row, "record": format_record(headers, block)}


def _is_intact(source_headers: dict[str, str], block: bytes, *payloads: bytes) -> bool:
    """Verify the block digest, falling back to the payload digest if there is none.

    Crawlers hash the payload either before or after dechunking, so either form may match.
    """
    if block_digest := source_headers.get("warc-block-digest"):
        return _digest_matches(block_digest, block)
    return any(
        _digest_matches(source_headers.get("warc-payload-digest"), data)
        for data in payloads
    )


def _digest_matches(expected_digest: str | None, data: bytes) -> bool:
    """Check ``data`` against an ``algorithm:value`` digest encoded as hex or Base32.

    A missing digest or an unsupported algorithm counts as a match.
    """
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or (
        value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
    )


def _parse_body(
    headers: dict[str, str], body: Body, max_bytes: int
) -> tuple[str, dict, str | None]:
    """Return the body's plain text, its title and links if HTML, and an error code for any data loss."""
    content_type = headers.get("content-type", "").lower()
    media_type = content_type.partition(";")[0].strip()
    is_html = media_type in _HTML_TYPES
    if not (is_html or media_type.startswith("text/")):
        raise UnreadableBodyError("not_text")
    body = decode_content_encoding(body, headers.get("content-encoding", ""), max_bytes)
    content, is_lossless = decoded(body.data, content_type, is_html)
    text, page_metadata = _parse_html(parse(content)) if is_html else (content, {})
    return (
        text,
        page_metadata,
        "cut_off" if not body.is_whole else None if is_lossless else "bad_characters",
    )


def _parse_html(document: Element) -> tuple[str, dict]:
    # An integer on the stack marks a line break. Its value is the change in ``pre`` nesting depth.
    lines = []
    line = []
    stack = [0, document]
    pre_depth = 0
    while stack:
        node = stack.pop()
        if isinstance(node, int):
            lines.append(
                "".join(line).lstrip("\n").rstrip()
                if pre_depth
                else _collapse_whitespace(line)
            )
            line, pre_depth = [], pre_depth + node
        elif isinstance(node, str):
            line.append(node)
        elif node.tag in _LINE_BREAK_TAGS:
            depth_delta = int(node.tag == "pre")
            stack += [-depth_delta, *reversed(node.children), depth_delta]
        elif node.tag not in _HIDDEN_TAGS:
            stack += reversed(node.children)
    elements = document.descendants()
    titles = (
        _collapse_whitespace(element.text_nodes())
        for element in elements
        if element.tag == "title"
    )
    links = (
        element.attribute("href")
        for element in elements
        if element.tag in ("a", "area")
    )
    page_metadata = {
        "title": next(titles, None),
        "links": [link for link in links if link],
    }
    return "\n".join(filter(None, lines)), page_metadata


def _collapse_whitespace(fragments: list[str]) -> str:
    return " ".join("".join(fragments).split())
