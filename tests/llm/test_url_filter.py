"""Test site rules, URL canonicalization, and the block list's Bloom filter and exact join."""

from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col

from pagemill.llm.url_filter import Rule, build_block_list, canonical_url, classify_urls
from tests.llm.corpora import (
    get_executed_plan,
    read_rows,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id LONG, url STRING"


def make_pages_df(spark, urls):
    return table(spark, enumerate(urls), PAGE_SCHEMA)


def test_canonical_urls(spark):
    expected = {
        "HTTPS://me@WWW.Site.Example.:443//A/./b/": "site.example/A/b",
        "http://site.example/?z=1&utm_source=x&&a=2#top": "site.example?a=2&z=1",
        "http://site.example:8080?gclid=1": "site.example:8080",
        "http://site.example/#?a": "site.example",
        "site.example/a": None,
        "file:///a": None,
        None: None,
    }
    canonical_df = make_pages_df(spark, expected).select(
        "url", canonical_url(col("url"))
    )
    assert dict(canonical_df.collect()) == expected


def test_applies_longest_matching_rule_then_falls_back_to_block_list(
    spark, either_size
):
    rules = [Rule("allow", "org"), Rule("block", "example.org", "/es/")]
    listed_urls = [
        "http://bad.net/a",
        "http://bad.net/a/",
        "https://good.org/a",
        None,
        "no host",
    ]
    expected = {
        "http://M.Example.ORG/es/1?x#y": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "a?b://Éx.org/\n://c": ("Éx.org", "/\n://c", "org/", "allow"),
        "http://good.org/a": ("good.org", "/a", "org/", "allow"),
        "https://www.bad.net/a?utm_id=1": ("www.bad.net", "/a", None, "block"),
        f"http://bad.net/{'a' * 100_000}": (
            "bad.net",
            f"/{'a' * 100_000}",
            None,
            "allow",
        ),
        "no host": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(expected)] * 2 + [(None, "https://www.bad.net/a?utm_id=1")] * 9
    pages = with_conflicting_columns(
        table(spark, rows, PAGE_SCHEMA), "host", "block", "words", "listed"
    )
    classified = classify_urls(
        pages, build_block_list(make_pages_df(spark, listed_urls)), rules
    )
    actual = Counter(row[:5] for row in classified.collect())
    assert actual == Counter((page_id, *expected[url]) for page_id, url in rows)


@pytest.mark.parametrize(
    "max_bytes, least, most", [(1 << 20, 0, 100), (512, 5000, 18_000)]
)
def test_exact_join_removes_bloom_filter_false_positives(spark, max_bytes, least, most):
    pages = spark.range(20_000).selectExpr(
        "id AS page_id", "'http://a.net/' || id AS url"
    )
    block_list = build_block_list(
        pages.where("page_id < 2000"), max_filter_bytes=max_bytes
    )
    screened = block_list.screen(
        pages.select(canonical_url(col("url")).alias("canonical_url"))
    )
    assert least <= screened.where("maybe_listed").count() - 2000 <= most
    classified = classify_urls(pages, block_list)
    assert "ShuffledHashJoin" in get_executed_plan(classified)
    assert sorted(
        r.page_id for r in classified.collect() if r.verdict == "block"
    ) == list(range(2000))


def test_empty_tables(spark):
    single_page_df = make_pages_df(spark, ["http://a.net/"])
    empty_df = make_pages_df(spark, [])
    assert (
        classify_urls(single_page_df, build_block_list(empty_df)).first().verdict
        == "allow"
    )
    assert classify_urls(empty_df, build_block_list(single_page_df)).collect() == []


def test_percent_encoding_and_dot_segments_do_not_bypass_block_list(spark):
    listed_df = spark.createDataFrame(
        [("http://a.example/b-c/%d1%8f?q=%2fx",)], "url STRING"
    )
    expected = {
        "/%62%2Dc/%D1%8F?%71=%2Fx": "block",
        "/x/y/../%2e%2E/b-c/./%d1%8F/?q=%2f%78": "block",
        "/../b-c/%d1%8f?q=%2fx": "block",
        "/b-c%2F%d1%8f?q=%2fx": "allow",
        "/%2562-c/%d1%8f?q=%2fx": "allow",
        "/b-c/%d1%8f/..?q=%2fx": "allow",
        "/100%/%zz/%4?%": "allow",
    }
    urls = [
        (page_id, f"https://a.example{suffix}")
        for page_id, suffix in enumerate(expected)
    ]
    pages = spark.createDataFrame(urls, "page_id LONG, url STRING")
    classified = sorted(classify_urls(pages, build_block_list(listed_df)).collect())
    assert [row.verdict for row in classified] == list(expected.values())


def test_verdicts_match_brute_force(spark, samples):
    urls = [row["url"] for row in read_rows(samples / "sf0.01", "pages")]
    rules = [
        ("block", "example.org", "/es/"),
        ("allow", "com", "/fr/"),
        ("allow", "org", "/"),
    ]
    listed_urls = [url for url in urls[::3] if "?" not in url]

    def canonicalize(url):
        parts = urlsplit(url)
        query = [
            pair
            for pair in parts.query.split("&")
            if pair and not pair.startswith("utm_")
        ]
        return parts.hostname.removeprefix("www."), parts.path.rstrip("/"), query

    def reference_verdict(url):
        host = f".{urlsplit(url).hostname}"
        path = urlsplit(url).path
        rule_verdicts = (
            v
            for v, site, prefix in rules
            if host.endswith(f".{site}") and path.startswith(prefix)
        )
        return next(
            rule_verdicts,
            "block" if canonicalize(url) in map(canonicalize, listed_urls) else "allow",
        )

    block_list = build_block_list(make_pages_df(spark, listed_urls))
    classified = classify_urls(
        make_pages_df(spark, urls), block_list, [Rule(*rule) for rule in rules]
    )
    assert [row.verdict for row in sorted(classified.collect())] == list(
        map(reference_verdict, urls)
    )
