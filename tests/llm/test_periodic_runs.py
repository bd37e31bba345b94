"""Test periodic run detection against a brute-force search over all periods and positions."""

import math
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pagemill.llm import suffix_automaton
from pagemill.llm.jobs import repetition_report
from pagemill.llm.periodic_runs import collapse_periodic_runs, most_repeated_run
from pagemill.llm.suffix_automaton import find_runs
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    read_rows,
    random_words,
    with_conflicting_columns,
)


def fibonacci_word(length):
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return list(word[:length])


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def random_periodic_words(rng, depth=2):
    words = []
    for _ in range(rng.randint(1, 3)):
        pattern = (
            random_periodic_words(rng, depth - 1) if depth else random_words(rng, 3, 3)
        )
        pattern = pattern[: rng.choice([1, 2, 7, 8, 9, 30, 90])]
        words += (pattern * 30)[
            : rng.choice([23, 24, 3 * len(pattern) - 1, 3 * len(pattern), 70])
        ]
        words += random_words(rng, rng.choice([0, 1, 20]))
    return words


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "ab", "aab", "abc", "abaab"]), max_size=40))
def test_find_runs_matches_brute_force(fragments):
    symbols = list("".join(fragments))
    assert find_runs(symbols) == brute_force.find_periodic_runs(symbols, 2, 2)


@pytest.mark.parametrize(
    "symbols",
    [
        fibonacci_word(4000),
        [number.bit_count() % 2 for number in range(4000)],
        [0] * 4000,
        [int(position == size) for size in range(88) for position in range(size + 1)],
    ],
    ids=["fibonacci", "thue-morse", "constant", "growing"],
)
def test_rotation_count_is_bounded_on_adversarial_sequences(symbols, monkeypatch):
    rotate = suffix_automaton._SuffixAutomaton._rotate
    rotations = []
    monkeypatch.setattr(
        suffix_automaton._SuffixAutomaton,
        "_rotate",
        lambda *args: rotations.append(rotate(*args)),
    )
    assert find_runs(symbols) == brute_force.find_periodic_runs(symbols, 2, 2)
    assert len(rotations) < 2 * len(symbols) * math.log2(len(symbols))


@pytest.mark.parametrize("min_length, min_repeats", [(24, 3), (2, 2), (7, 2), (10, 5)])
def test_nested_and_borderline_runs_match_brute_force(
    spark, either_size, min_length, min_repeats
):
    rng = Random(min_length)
    texts = [" ".join(random_periodic_words(rng)) for _ in range(150)]
    docs = documents(spark, texts)
    collapsed_df = collapse_periodic_runs(
        docs, min_length=min_length, min_repeats=min_repeats
    )
    for text, runs in collapsed_df.select("text", "runs").collect():
        assert runs == brute_force.find_periodic_runs(
            text.split(), min_length, min_repeats
        )


def test_collapse_preserves_surrounding_text_and_whitespace(spark):
    expected = {
        " Menu:\n" + "Buy\tnow  é\n" * 8 + "\nEnd ": " Menu:\nBuy\tnow  é\n\nEnd ",
        "la " * 23: "la " * 23,
        "la La " * 12: "la La ",
        "la " * 30: "la " * 30,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs = with_conflicting_columns(
        documents(spark, [*expected] * 2, [None] * 99), "Runs", "collapsed"
    )
    rows = collapse_periodic_runs(docs).collect()
    assert len(rows) == 2 * len(expected)
    for row in rows:
        assert (row.collapsed, row.n_words) == (
            expected[row.text],
            len(split_words(row.text)),
        )


def test_long_run_ties_and_empty_input(spark):
    pattern = " ".join(random_words(Random(1), 40_000))
    texts = [f"start {f'{pattern} ' * 5}end", "a b " * 24 + "c " * 24]
    collapsed_df = collapse_periodic_runs(documents(spark, texts))
    rows = sorted(
        collapsed_df.select(
            "doc_id", most_repeated_run(col("runs")), "collapsed"
        ).collect()
    )
    assert rows == [
        (0, (1, 200_000, 40_000), f"start {pattern} end"),
        (1, (0, 48, 2), "a b c "),
    ]
    assert collapse_periodic_runs(documents(spark, [])).collect() == []


def test_report_matches_brute_force_without_shuffle(spark, samples, tmp_path):
    rng = Random(2)
    texts = [
        row["text"] for row in read_rows(samples / "sf0.001", "documents")
    ] + EDGE_CASE_TEXTS
    texts += [
        sep.join(["", *random_periodic_words(rng), ""])
        for sep in (" ", "\x0b", " \r\n") * 9
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = repetition_report(spark, str(tmp_path))
    assert "Exchange" not in get_executed_plan(report)
    expected = [
        (n, *brute_force.summarize_runs(split_words(text)))
        for n, text in enumerate(texts)
    ]
    assert sorted(report.collect()) == expected
