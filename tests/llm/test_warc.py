"""Test deriving WARC records and reading and writing WARC files. All responses are synthetic."""

import base64
import gzip
import hashlib
import json
from html.parser import HTMLParser
from random import Random

import pyarrow as pa
import pytest
import zstandard

from pagemill.llm.warc_derivatives import derive_records
from pagemill.llm.warc_records import read_warc, write_warc
from tests.llm.corpora import (
    get_executed_plan,
    read_rows,
    table,
    with_conflicting_columns,
)

SAMPLE_HTML = (
    "<title>Caf&eacute;</title><script>hidden('<p>')</script>"
    '<h1>Big  <b>news</b></h1><p>Read <a href="/more">on</a><br>ещё<!-- no -->'
)
TEXT = "Big news\nRead on\nещё"


def digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def response(payload: bytes, *headers: str, kind: str = "response") -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{digest(block)}>\r\n"
        "WARC-Date: 2024-04-01T10:00:00Z\r\nWARC-Target-URI: https://site.example/\r\n"
        f"WARC-Payload-Digest: {digest(payload)}\r\nwarc-block-digest: {digest(block)}\r\n"
        f"X-Note: one\r\n two\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse_warc_record(record: bytes) -> tuple[dict, bytes]:
    warc_header, _, body = bytes(record).partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    assert body[int(headers["Content-Length"]) :] == b"\r\n\r\n"
    return headers, body[:-4]


def make_records_df(spark, records):
    return table(spark, enumerate(records), "n INT, record BINARY")


def collect_outcomes(spark, sources) -> list[tuple]:
    """Return a (problem, text) tuple per source, omitting values whose row was not emitted."""
    outcomes = [()] * len(sources)
    for row in derive_records(
        make_records_df(spark, sources), max_payload_bytes=1000
    ).collect():
        is_text = row.warc_type == "conversion"
        outcomes[row.n] += (
            parse_warc_record(row.record)[1].decode() if is_text else row.problem,
        )
    return outcomes


def test_metadata_and_conversion_records_refer_to_source_response(spark):
    source = response(
        SAMPLE_HTML.encode(), "Content-Type: text/html", "Link: a", "Link: b"
    )
    derived = derive_records(
        with_conflicting_columns(make_records_df(spark, [source] * 2), "problem")
    )
    assert "Exchange" not in get_executed_plan(derived)
    metadata, conversion, *duplicates = derived.collect()
    assert [row[1:] for row in duplicates] == [metadata[1:], conversion[1:]]
    assert metadata.record_id != conversion.record_id
    for row in (metadata, conversion):
        headers, block = parse_warc_record(row.record)
        assert (row.n, row["a.b`c"], row.problem) == (0, "theirs", None)
        assert (headers["WARC-Type"], headers["WARC-Record-ID"]) == (
            row.warc_type,
            row.record_id,
        )
        assert (
            headers["WARC-Refers-To"]
            == f"<urn:test:{headers['WARC-Source-Block-Digest']}>"
        )
        assert headers["WARC-Source-Payload-Digest"] == digest(SAMPLE_HTML.encode())
        assert headers["WARC-Block-Digest"] == row.block_digest == digest(block)
        assert headers["WARC-Date"] == "2024-04-01T10:00:00Z"
    metadata_fields = json.loads(parse_warc_record(metadata.record)[1])
    assert parse_warc_record(conversion.record)[1].decode() == TEXT
    assert (metadata_fields["title"], metadata_fields["links"]) == ("Café", ["/more"])
    assert metadata_fields["http_headers"][1:] == [["Link", "a"], ["Link", "b"]]
    assert ["X-Note", "one two"] in metadata_fields["warc_headers"]
    assert metadata_fields["conversion_record_id"] == conversion.record_id


def test_encodings_and_corrupt_records(spark):
    compressed = gzip.compress(SAMPLE_HTML.encode())
    chunked = b"5\r\n%b\r\n%x;x=1\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    cyrillic = "<p>ещё".encode("cp1251")
    expected = {
        response(chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"): (
            None,
            TEXT,
        ),
        response(cyrillic, "Content-Type: text/plain; charset=windows-1251"): (
            None,
            "<p>ещё",
        ),
        response(b"<meta charset=cp1251>" + cyrillic): (None, "ещё"),
        response(b"a\xff", "Content-Type: text/html; charset=hex"): (
            "bad_characters",
            "a\ufffd",
        ),
        response(b""): (None, ""),
        response(b"<div>" * 5000 + b"x " * 300_000): (None, " ".join("x" * 300_000)),
        response(b"old").replace(b"old", b"new"): ("digest_mismatch", "new"),
        response(b"\x89PNG", "Content-Type: image/png"): ("not_text",),
        response(b"??", "Content-Encoding: br"): ("undecodable",),
        response(gzip.compress(b"0" * 5000), "Content-Encoding: gzip"): ("too_large",),
        response(b"cut off here")[:-9]: ("malformed",),
        b"\xff\x00": ("malformed",),
        None: ("malformed",),
        response(b"GET /", kind="request"): (),
    }
    assert collect_outcomes(spark, expected) == list(expected.values())
    assert derive_records(make_records_df(spark, [])).collect() == []


def test_brotli_and_double_compressed_bodies(spark):
    def brotli_compress(data):
        return pa.compress(data, "brotli", asbytes=True)

    # This stream stores its text uncompressed, so truncating it leaves a known prefix.
    stored = b"\x8b\x05\x80first second\x03"
    br_header = "Content-Encoding: br"
    expected = {
        response(brotli_compress("<p>Grüße</p>".encode()), br_header): (None, "Grüße"),
        response(brotli_compress(b""), br_header): (None, ""),
        response(brotli_compress(b"0" * 5000), br_header): ("too_large",),
        response(stored, br_header): (None, "first second"),
        response(stored[: stored.index(b" second")], br_header): ("cut_off", "first"),
        response(b"<html>not packed</html>", br_header): ("undecodable",),
        response(
            brotli_compress(gzip.compress(b"twice")), "Content-Encoding: gzip, BR"
        ): (None, "twice"),
    }
    assert collect_outcomes(spark, expected) == list(expected.values())


def test_payload_data_is_not_silently_dropped(spark):
    gzip_header = "Content-Encoding: gzip"
    chunked_header = "Transfer-Encoding: chunked"
    stored = gzip.compress(b"first second", compresslevel=0)
    zstd_header = "Content-Encoding: zstd"
    expected = {
        response(gzip.compress(b"one ") + gzip.compress(b"two"), gzip_header): (
            None,
            "one two",
        ),
        response(gzip.compress(b"padded") + b"\r\n", gzip_header): (None, "padded"),
        response(gzip.compress(b"0" * 600) * 2, gzip_header): ("too_large",),
        response(stored[: stored.index(b" second")], gzip_header): ("cut_off", "first"),
        response(b"", gzip_header): (None, ""),
        response(
            zstandard.compress(b"one ") + zstandard.compress(b"two"), zstd_header
        ): (None, "one two"),
        response(zstandard.compress(b"0" * 5000), zstd_header): ("too_large",),
        response(zstandard.compress(b"first second")[:-7], zstd_header): (
            "cut_off",
            "first",
        ),
        response(b"a  b<pre>\nx:\n\n  <b>y</b>  1\n</pre>c"): (
            None,
            "a b\nx:\n\n  y  1\nc",
        ),
        response(b"Dear reader,\r\nwelcome", chunked_header): (
            None,
            "Dear reader, welcome",
        ),
        response(b"4\r\none \r\n9\r\ntwo", chunked_header): ("cut_off", "one two"),
    }
    assert collect_outcomes(spark, expected) == list(expected.values())


def test_charset_detection_matches_browser_behavior(spark):
    latin1_header = "Content-Type: text/html; charset=ISO-8859-1"
    plain_text = "ещё charset=koi8-r"
    expected = {
        response("ещё".encode("utf-8-sig"), latin1_header): "ещё",
        response("ещё".encode("utf-16")): "ещё",
        response("“5 €”".encode("cp1252"), latin1_header): "“5 €”",
        response("<script charset=koi8-r></script>ещё".encode()): "ещё",
        response("<meta charset=utf-16>ещё".encode()): "ещё",
        response(
            '<META content="text/html; charset=koi8-r">ещё'.encode("koi8-r")
        ): "ещё",
        response(
            f"<!--{' ' * 5000}--><meta charset=windows-1251>ещё".encode("cp1251")
        ): "ещё",
        response(f"<!--{' ' * 5000}<meta charset=windows-1251>-->ещё".encode()): "ещё",
        response(plain_text.encode(), "Content-Type: text/plain"): plain_text,
    }
    assert collect_outcomes(spark, expected) == [
        (None, text) for text in expected.values()
    ]


def test_falls_back_to_payload_digest_when_block_digest_is_missing(spark):
    source = response(b"old").replace(b"warc-block-digest", b"X-Other")
    tampered = source.replace(b"old", b"new")
    assert collect_outcomes(spark, [source, tampered]) == [
        (None, "old"),
        ("digest_mismatch", "new"),
    ]


def test_files_round_trip_and_writes_are_idempotent(spark, tmp_path):
    sources = [
        response(f"{SAMPLE_HTML}\r\n\r\nWARC/1.0\r\n{n}".encode()) for n in range(30)
    ]
    derived = derive_records(make_records_df(spark, [*sources, None]))
    for _ in range(2):
        write_warc(derived, str(tmp_path), file_bytes=4000)
    expected = sorted(row.record for row in derived.collect() if row.record)
    assert (
        sorted(row.record for row in read_warc(spark, str(tmp_path)).collect())
        == expected
    )


def test_reads_complete_records_from_truncated_file(spark, tmp_path):
    first = response(b"first")
    second = response(b"second")
    (tmp_path / "plain.warc").write_bytes(first + second[:-8])
    (tmp_path / "packed.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:-40]
    )
    derived = derive_records(read_warc(spark, str(tmp_path))).collect()
    kinds = [row.warc_type or row.problem for row in derived]
    assert kinds == ["metadata", "conversion", "malformed"] * 2


@pytest.mark.parametrize("place", [0, 40, -8], ids=["header", "data", "checksum"])
def test_reader_recovers_after_corrupt_gzip_member(spark, tmp_path, place):
    sources = [response(b"page %d" % n) for n in range(4)]
    members = [bytearray(gzip.compress(source, mtime=0)) for source in sources]
    members[1][place] ^= 0xFF
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(members))
    records = [row.record for row in read_warc(spark, str(tmp_path)).collect()]
    assert records == [sources[0], b"", *sources[2:]]


def test_reads_multiple_large_records_from_padded_gzip_member(spark, tmp_path):
    sources = [
        response(Random(1).randbytes(300_000)),
        response(b"a" * 3_000_000),
        response(b""),
    ]
    (tmp_path / "whole.warc.gz").write_bytes(
        (gzip.compress(b"".join(sources)) + bytes(99)) * 2
    )
    assert [
        row.record for row in read_warc(spark, str(tmp_path)).collect()
    ] == sources * 2


@pytest.mark.parametrize("wrong", [b"0", b"20", b"400", b"999999999", b"x"])
def test_invalid_content_length_does_not_affect_other_records(spark, tmp_path, wrong):
    sources = [response(b"page %02d" % n) for n in range(100)]
    sources[1] = sources[1].replace(b"Content-Length: 26", b"Content-Length: " + wrong)
    (tmp_path / "plain.warc").write_bytes(b"".join(sources))
    records_df = read_warc(spark, str(tmp_path))
    assert [row.record for row in records_df.collect()] == sources
    problem_counts = derive_records(records_df).groupBy("problem").count()
    assert dict(problem_counts.collect()) == {None: 2 * 99, "malformed": 1}


def test_conversion_text_matches_stdlib_html_parser(spark, samples):
    class VisibleTextParser(HTMLParser):
        text, hidden = "", None

        def handle_starttag(self, tag, _):
            self.hidden = self.hidden or (
                tag in ("script", "style", "title", "noscript") and tag
            )

        def handle_endtag(self, tag):
            self.hidden = self.hidden != tag and self.hidden

        def handle_data(self, data):
            self.text += "" if self.hidden else "".join(data.split())

    pages = [row["html"] for row in read_rows(samples / "sf0.01", "pages")]
    for html, (_, text) in zip(
        pages, collect_outcomes(spark, [response(p.encode()) for p in pages])
    ):
        (parser := VisibleTextParser()).feed(html)
        assert "".join(text.split()) == parser.text
