"""Tests for byte-pair encoding, using the tokenizers library as the reference."""

import os
from hashlib import sha256
from itertools import pairwise
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagemill.llm.bpe import BytePairCodec, merge_symbols
from pagemill.llm.jobs import DEFAULT_TOKENIZER, token_report
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    read_rows,
    table,
    with_conflicting_columns,
)

MERGES = {
    (1, 2): (0, 3),
    (0, 0): (1, 4),
    (0, 1): (2, 5),
    (4, 4): (3, 6),
    (0, 3): (4, 7),
}


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="module")
def codec(spark, path) -> BytePairCodec:
    return BytePairCodec(spark, path)


@given(st.lists(st.integers(0, 2), max_size=40))
def test_priority_queue_merge_matches_naive_rescan(symbols):
    expected = list(symbols)
    while candidates := [
        (MERGES[p], n) for n, p in enumerate(pairwise(expected)) if p in MERGES
    ]:
        (_, merged), pos = min(candidates)
        expected[pos : pos + 2] = [merged]
    assert merge_symbols(symbols, MERGES) == expected


def test_token_ids_match_reference_and_round_trip(spark, codec, path):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|><|endoftext|> b <|endoftext",
        "It's  I'LL \n\n we've 12 3 ",
    ]
    texts += ["a \x1c\x85 \xa0b\r\n", " " * 999, "same", "same"]
    texts += [
        " ".join(f"a{chr(c)}'s 1{chr(c)}" for c in code_points[n::40])
        for n in range(40)
    ]
    fragments = [*"  \n\t\xa0\u3000as'.,1é", "'ll", "<|endoftext|>"]
    rng = Random(1)
    texts += ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)]
    docs = with_conflicting_columns(documents(spark, texts), "token_ids", "Decoded")
    decoded_df = codec.decode(codec.encode(docs))
    reference = Tokenizer.from_file(path)
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert decoded_df.columns == ["doc_id", "text", "decoded", "a.b`c", "token_ids"]
    for row, text in zip(sorted(decoded_df.collect()), texts, strict=True):
        assert (
            row.token_ids == reference.encode(text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (text or "")


def test_decode_handles_invalid_token_ids(spark, codec, path):
    id_lists = [None, [], [64, None, -1, 10**6, 65], [127, 64], [50256]]
    decoded_df = codec.decode(
        table(spark, enumerate(id_lists), "n INT, token_ids ARRAY<INT>")
    )
    truncated_utf8 = Tokenizer.from_file(path).decode([127, 64])
    expected = [None, "", "ab", truncated_utf8, "<|endoftext|>"]
    assert [row.decoded for row in sorted(decoded_df.collect())] == expected


def test_empty_input(spark, codec):
    assert codec.decode(codec.encode(documents(spark, []))).collect() == []


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_job_on_sample_data(spark, samples, path):
    reference = Tokenizer.from_file(path)
    expected = []
    for row in read_rows(samples / "sf0.001", "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (row["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert sorted(token_report(spark, str(samples / "sf0.001")).collect()) == sorted(
        expected
    )
