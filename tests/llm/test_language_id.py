"""Test Kneser-Ney models against the textbook recursion and check their held-out accuracy."""

import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit

from pagemill.llm import kneser_ney
from pagemill.llm.jobs import language_report, read_table
from pagemill.llm.language_id import train_language_identifier
from pagemill.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    table,
    with_conflicting_columns,
)


def char_ngrams(text: str) -> list[str]:
    symbols = "^^^" + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [symbols[end - 4 : end] for end in range(4, len(symbols) + 1)]


def reference_bits(train_texts: list[str], text: str) -> float:
    counts = {
        4: Counter(
            gram for train_text in train_texts for gram in char_ngrams(train_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def probability(gram: str) -> float:
        if not gram:
            return 2**-16
        order_counts = counts[len(gram)]
        n1, n2 = (list(order_counts.values()).count(n) + 1 for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count for other, count in order_counts.items() if other[:-1] == gram[:-1]
        ]
        if not context_counts:
            return probability(gram[1:])
        backoff_mass = discount * len(context_counts) * probability(gram[1:])
        return (max(order_counts[gram] - discount, 0) + backoff_mass) / sum(
            context_counts
        )

    return -sum(math.log2(probability(gram)) for gram in char_ngrams(text))


def test_code_lengths_match_reference_regardless_of_model_sharding(spark):
    corpora = [
        ["The cat sat on the mat.", "The hat, the bat!"],
        ["кот и кит", "한국어 말 말"],
    ]
    texts = ["the rat sat", "Кит 42 한국", "zq", "a", "..."]
    rows = [(model, text) for model, corpus in enumerate(corpora) for text in corpus]
    counts = kneser_ney.count_ngrams(
        table(spark, rows, "model LONG, text STRING"), ["model"]
    )
    weights = materialize(kneser_ney.estimate(counts))
    for max_entries in (10**6, 70):
        scored = kneser_ney.with_code_lengths(
            documents(spark, texts), weights, 2, max_entries
        )
        for row in scored.collect():
            assert row.n_symbols == len(char_ngrams(row.text))
            assert row.bits == pytest.approx(
                [reference_bits(corpus, row.text) for corpus in corpora]
            )


def test_held_out_accuracy(spark, samples):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(samples / "sf0.01", "documents")
    }
    report = language_report(spark, str(samples / "sf0.01")).collect()
    assert sorted(row.doc_id for row in report) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in report
    )
    assert all(0 <= row.score <= 1 for row in report)
    held_out = [row for row in report if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.1 * len(held_out)


def test_rejects_unknown_languages_and_edge_case_texts(spark, samples):
    train_df = read_table(spark, str(samples / "sf0.001"), "documents", "lang", "text")
    invalid_df = table(
        spark, [(None, "no label"), ("xx", None), ("yy", "12")], "l STRING, t STRING"
    )
    identifier = train_language_identifier(train_df.union(invalid_df))
    assert identifier.languages == ["de", "en", "es", "fr"]
    texts = [
        *EDGE_CASE_TEXTS,
        "Этот текст написан на языке, которого модель не знает.",
    ] * 2
    rows = identifier.identify(
        with_conflicting_columns(documents(spark, texts), "bits", "score")
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.rejected
        assert (
            (row.lang_pred != "und")
            == any(map(str.isalpha, row.text or ""))
            == (row.score > 0)
        )


def test_ties_and_empty_tables(spark):
    docs = documents(spark, ["same text"])
    tied_model = train_language_identifier(
        docs.withColumn("lang", explode(lit(["b", "a"])))
    )
    assert tied_model.identify(docs).select("lang_pred", "score").first() == ("a", 0.5)
    assert tied_model.identify(docs.limit(0)).collect() == []
    untrained_model = train_language_identifier(docs.withColumn("lang", lit(None)))
    assert untrained_model.identify(docs).select("lang_pred", "score").first() == (
        "und",
        0.0,
    )
