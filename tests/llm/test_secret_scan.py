"""Test the secret scan against Python regexes and brute-force entropy. All credentials are fake."""

import math
import re
from collections import Counter
from hashlib import sha256
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exists

from pagemill.llm.jobs import secret_report
from pagemill.llm.secret_scan import (
    ALLOWLIST,
    CHARACTER_CLASSES,
    find_high_entropy_span,
    scan_secrets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    read_rows,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_PATTERNS = {
    "assign": (f"(?ia){ASSIGNMENT_PATTERN}", 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
RANDOM_TOKEN = "q7Zk2PxV9mLw4RtY8bNc3HdJ6sGf"


def reference_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_report_matches_python_regexes(spark, samples, tmp_path):
    texts = [
        row["text"] for row in read_rows(samples / "sf0.01", "documents")
    ] + EDGE_CASE_TEXTS
    texts += [
        f'😀é "Api_Key": "{"0a" * 16}" 😀 AKIA{"B" * 12} AKIA{"B" * 11} {"f" * 31}',
        "token=token= 12345678 PASSWD : 1234567 ſecret=12345678 toKen=12345678",
        f"{'c' * 40}apikey=12345678",
        "secret=12345678 " * 1000,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = secret_report(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(report))
    for row, text in zip(sorted(report.collect()), texts, strict=True):
        spans = reference_spans(text)
        counts = Counter(span.partition(":")[0] for span in spans)
        assert row[1:4] == tuple(counts[kind] for kind in REFERENCE_PATTERNS)
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert re.findall(r"\b(?:assign|access|hex):[0-9:]+", row.spans) == spans


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng, window = Random(1), characters.window

    def random_text(alphabet_size: int, length: int = 0) -> str:
        length = length or rng.randrange(10, 50)
        return "".join(rng.choices(characters.alphabet[-alphabet_size:], k=length))

    texts = [
        random_text(2)
        + random_text(rng.choice([3, 99]))
        + random_text(rng.choice([2, 99]))
        for _ in range(60)
    ]
    # Long inputs: keys on either side of a chunk boundary, and chunks that can be skipped.
    texts += [
        random_text(1, offset) + random_text(99, 21) + random_text(2, 2000)
        for offset in range(1000, 1030)
    ]
    texts += [random_text(alphabet_size, 9000) for alphabet_size in (1, 2, 16, 99)]
    texts += [
        random_text(2, 2500)
        + random_text(99, 6000)
        + random_text(3, 2500)
        + random_text(99, 30)
        + random_text(2, 3500)
    ]
    texts += [random_text(16, 9000) + characters.alphabet + random_text(16, 9000)]
    span_col = find_high_entropy_span(col("text"), characters)
    for text, span in documents(spark, texts).select("text", span_col).collect():
        entropies = {}
        for end in range(window, len(text) + 1):
            probabilities = [
                count / window for count in Counter(text[end - window : end]).values()
            ]
            entropies[end] = -sum(p * math.log2(p) for p in probabilities)
        high_entropy_ends = [
            end for end, bits in entropies.items() if bits >= characters.min_entropy
        ] or [None]
        assert (span["first"], span["last"]) == (
            high_entropy_ends[0],
            high_entropy_ends[-1],
        )
        assert span.peak == pytest.approx(max(entropies.values()))


def test_detects_random_strings_and_ignores_allowlisted_ones(spark):
    benign_texts = [
        "theQuickBrownFoxJumpsOverLazyDog docs/guide/quickly-fixing_broken_views",
        f"sha256-{RANDOM_TOKEN} EXAMPLE{RANDOM_TOKEN} {'ab12' * 7} public_{RANDOM_TOKEN}",
    ]
    texts = [f"é use {RANDOM_TOKEN}.", "token=changeme", *benign_texts]
    docs = with_conflicting_columns(documents(spark, texts), "Secrets")
    rows = sorted(scan_secrets(docs, allowed=[*ALLOWLIST, "^public_"]).collect())
    findings = [[finding[:3] for finding in row.secrets] for row in rows]
    assert findings == [[("entropy_base64", 6, 34)], [("assign", 0, 14)], [], []]


def test_long_candidate_and_empty_input(spark):
    padded = "A1a" * 10_000 + RANDOM_TOKEN + "A1a" * 10_000
    ((_, start, end, _),) = scan_secrets(documents(spark, [padded])).first().secrets
    assert RANDOM_TOKEN in padded[start:end] and end - start < 60
    assert scan_secrets(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "letters", ["abcdef", ascii_lowercase, ascii_uppercase, ascii_letters]
)
def test_recall_on_random_keys_of_each_alphabet(spark, letters):
    rng = Random(2)
    min_recall = {20: 0.9, 24: 0.95, 32: 0.98}
    keys = [
        "".join(rng.choices(letters + digits, k=n))
        for n in min_recall
        for _ in range(1000)
    ]
    is_detected = exists("secrets", lambda finding: finding.entropy.isNotNull()).cast(
        "int"
    )
    by_length = scan_secrets(documents(spark, keys)).groupBy(F.length("text"))
    recall = dict(by_length.agg(avg(is_detected)).collect())
    assert all(
        recall[length] >= threshold for length, threshold in min_recall.items()
    ), recall


@pytest.mark.parametrize(
    "before, letters",
    [
        ("/accounts/12345678/keys/", ascii_letters + digits),
        ("https://hooks.site.example/services/", ascii_letters + digits + "/+"),
        ("", ascii_lowercase),
        ("", ascii_uppercase),
    ],
)
def test_detects_keys_with_allowlisted_prefix_or_no_digits(spark, before, letters):
    texts = [
        before + "".join(Random(seed).choices(letters, k=40)) for seed in range(100)
    ]
    covers_key = exists(
        "secrets", lambda s: (s.start <= len(before)) & (s.end == len(before) + 40)
    )
    assert scan_secrets(documents(spark, texts)).where(covers_key).count() >= 95


def test_large_base64_blob_yields_single_finding(spark):
    blob = "".join(Random(3).choices(ascii_letters + digits + "+/", k=1_000_000))
    findings = scan_secrets(documents(spark, [f"src=data:,{blob}"])).first().secrets
    assert [
        finding[1:3] for finding in findings if finding.kind == "entropy_base64"
    ] == [(10, 1_000_010)]
