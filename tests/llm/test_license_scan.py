"""Test the license index against brute-force matching. All copyright holders are fictional."""

import re
from importlib.resources import files
from random import Random

import duckdb
import pytest

from pagemill.llm.jobs import license_report
from pagemill.llm.license_scan import build_license_index
from pagemill.llm.license_templates import TEMPLATES, Template
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    get_executed_plan,
    random_words,
    with_conflicting_columns,
)

BSD_LICENSE = """/* Copyright (c) 2031 Nobody & Sons.
 * Redistribution and use in source and binary forms, with or without modification, are permitted
 * provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of
 *    conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials provided
 *    with the distribution.
 * %s
 * THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS". */"""
BSD_THIRD_CLAUSE = """3. Neither the name of Nobody & Sons Widget Works, Inc. nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""
LGPL_NOTICE = """# Widget is free software; you can redistribute it and/or modify it under the terms of
# the GNU Lesser General Public License as published by the Free Software Foundation; either version
# 2.1 of the License, or (at your option) any later version."""


def reference_matches(index, text, min_score=0.7, drift=12):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def occurs_near(phrase, position, tolerance):
        candidates = range(max(position - tolerance, 0), position + tolerance + 1)
        return any(words[pos : pos + len(phrase)] == phrase for pos in candidates)

    matches = []
    for template, postings in zip(index.templates, index.postings):
        size, keys = len(template.words), template.key_phrases
        pivot_keys = [
            (pos, key)
            for pos, key in keys
            if pos <= postings[0].offset < pos + len(key)
        ]
        for start in range(-size, len(words)):
            if all(occurs_near(key, start + pos, 0) for pos, key in pivot_keys):
                score = sum(
                    p.weight
                    for p in postings
                    if occurs_near([p.word], start + p.offset, drift)
                )
                if score >= min_score and all(
                    occurs_near(key, start + pos, drift) for pos, key in keys
                ):
                    span = max(start, 0), min(start + size, len(words))
                    matches.append(
                        (*span, template.label, template.kind, round(score, 9))
                    )
    return len(words), sorted(matches)


def test_scan_of_edited_templates_matches_brute_force(spark):
    rng = Random(1)

    def make_passage(template):
        words = apply_random_edits(rng, template.words, rng.choice([0, 0, 1, 3, 12]))
        return words[rng.choice([0, 0, 2]) :] + random_words(
            rng, rng.choice([0, 1, 20])
        )

    long_templates = [template for template in TEMPLATES if len(template.words) > 10]
    texts = [
        ", ".join(
            make_passage(template) + make_passage(rng.choice(long_templates))
        ).title()
        for template in TEMPLATES
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "MIT License mit LICENSE",
        "MİT License émit license apache licensed",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "Licenses", "n_words", "word"
    )
    index = build_license_index(docs)
    rows = sorted(index.scan(docs).select("doc_id", "n_words", "licenses").collect())
    assert [row[1:] for row in rows] == [
        reference_matches(index, text) for text in texts
    ]
    assert len({match.score for row in rows for match in row.licenses}) > 10


def test_key_phrases_distinguish_similar_licenses(spark):
    expected = {
        BSD_LICENSE % "": {"bsd-2-clause"},
        BSD_LICENSE % BSD_THIRD_CLAUSE: {"bsd-3-clause"},
        (BSD_LICENSE % "").replace("and use in", "but no use in"): set(),
        LGPL_NOTICE: {"gpl", "lgpl-2.1"},
        "Photo: CC BY-NC-SA 4.0": {"cc-by-nc-sa-4.0"},
        "// SPDX-License-Identifier: Apache-2.0": {"apache-2.0"},
        "The public license of the general, at MIT.": set(),
    }
    docs = documents(spark, expected)
    rows = (
        build_license_index(docs).scan(docs).select("text", "licenses.label").collect()
    )
    assert {text: set(labels) for text, labels in rows} == expected


def test_index_contains_rare_corpus_words(spark):
    docs = documents(
        spark, ["use it freely " * 9, "use it, friend", "use", "my friend", None]
    )
    template = Template("own", "{use it} freely, dear friend")
    index = build_license_index(docs, [template], rare_words=2)
    (postings,) = index.postings
    assert [posting.word for posting in postings] == ["it", "dear", "freely"]
    assert sum(posting.weight for posting in postings) == pytest.approx(1)
    with pytest.raises(ValueError):
        Template("own", "no {} key")


@pytest.mark.parametrize("wording", ["keep it", "für alle", "FÜR alle"])
def test_lowercasing_and_word_delimiters_are_ascii_only(spark, wording):
    characters = [*map(chr, range(0x250)), "\u2028", "\uffff", "😀", "\U0010ffff"]
    texts = [
        None,
        "",
        "KEEP IT",
        "\N{KELVIN SIGN}eep it",
        "keep İt",
        "Für ALLE",
        "FÜR ALLE",
    ]
    texts += [f"keep{character}it für{character}alle" for character in characters]
    docs = documents(spark, texts)
    index = build_license_index(docs, [Template("own", wording)])
    rows = sorted(index.scan(docs).select("doc_id", "n_words", "licenses").collect())
    assert [row[1:] for row in rows] == [
        reference_matches(index, text) for text in texts
    ]


def test_plan_prefilters_on_pivot_words_and_avoids_slow_tokenization(spark):
    docs = documents(spark, ["MIT License", "no such thing"])
    plan = get_executed_plan(build_license_index(docs).scan(docs.repartition(2)))
    assert "arrays_overlap(" in plan
    assert "translate(" not in plan and "[^" not in plan


def test_long_texts_duplicate_rows_and_empty_input(spark):
    empty_df = documents(spark, [])
    index = build_license_index(empty_df)
    assert index.scan(empty_df).collect() == []
    docs = documents(
        spark, ["mit license " * 50_000, (BSD_LICENSE % "") * 1000] * 2, [1, None] * 2
    )
    counts = index.scan(docs).selectExpr("doc_id", "size(licenses)").collect()
    assert sorted(counts, key=str) == [(1, 50_000)] * 2 + [(None, 1000)] * 2


def test_report_matches_reference_sql_without_python_udfs_or_shuffle(spark, samples):
    sample_dir = samples / "sf0.01"
    connection = duckdb.connect()
    connection.read_parquet(str(sample_dir / "documents.parquet")).create_view(
        "documents"
    )
    query = files("pagemill.llm").joinpath("license_names.sql").read_text()
    report = license_report(spark, str(sample_dir))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(report))
    rows = sorted(report.collect())
    assert [row[:6] for row in rows] == sorted(connection.sql(query).fetchall())
    assert all(row.score == bool(row.labels) for row in rows)
    assert {(row.base_labels, row.labels) for row in rows} == {
        ("", ""),
        ("", "all-rights-reserved"),
        ("", "cc-by-nc-4.0"),
        ("apache", "apache,apache-2.0"),
        ("gpl", "gpl,gpl-3.0"),
        ("mit", "mit"),
    }
