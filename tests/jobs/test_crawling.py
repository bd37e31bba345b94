"""Tests for capture imports, pagination, link processing and the crawl frontier."""

import base64
import json
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pagemill.plans.crawling import captures, links, paging
from pagemill.sources.capture_files import CaptureSchemaError
from pagemill.sources.inputs import read_input
from pagemill.sources.warehouse import Warehouse
from tests.support import listings
from tests.support.dataset import (
    COLUMNS,
    HTML_KINDS,
    JSON_KINDS,
    assert_matches_sql,
    assert_rows,
    group_by_key,
    collect_rows,
    write_tables,
)
from tests.support.values import (
    decode,
    get_json_path,
    encode,
    host,
    onsite_domain,
    resolve,
)


@pytest.mark.parametrize(
    "job",
    [
        captures.capture_import,
        captures.first_success,
        captures.crawl_health_daily,
        captures.page_change_rates,
    ],
)
def test_matches_sql(spark, data, job):
    assert_matches_sql(job, spark, data)


def expected_validation_results(data):
    for r in data.responses:
        errors = {
            "unknown_kind": r.kind not in {*HTML_KINDS, *JSON_KINDS, "image"},
            "no_status": r.status is None,
            "bad_status": not r.has_good_status,
            "no_payload": r.payload is None,
            "bad_json": r.kind in JSON_KINDS and decode(r.body) is None,
            "bad_envelope": r.kind == "followers"
            and get_json_path(decode(r.body), "rc") != 200,
        }
        size = None if r.payload is None else len(r.payload)
        yield r.seq, r.kind, r.fetched_at.date(), size, next(
            filter(errors.get, errors), "ok"
        )


def test_import_validates_every_response(spark, data):
    assert_rows(
        captures.capture_import(spark, data.path), expected_validation_results(data)
    )


def test_import_stores_parquet_and_json_responses_without_duplicates(
    spark, awkward, tmp_path
):
    def json_default(value):
        return (
            base64.b64encode(value).decode()
            if isinstance(value, bytes)
            else value.isoformat()
        )

    log = awkward.table("responses")
    root = str(tmp_path / "warehouse")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    files = [str(input_dir / "early.parquet"), str(input_dir / "late.jsonl")]
    pq.write_table(log[:100], files[0])
    lines = (
        json.dumps(row, default=json_default) + "\n" for row in log[100:].to_pylist()
    )
    (input_dir / "late.jsonl").write_text("".join(lines))

    captures.capture_import(
        spark, "", files=[files[0], f"{input_dir}/ea*"], warehouse=root
    )
    imported_df = captures.capture_import(
        spark, "", files=[str(input_dir), files[1]], warehouse=root
    )
    assert_rows(imported_df, expected_validation_results(awkward))

    rejected_df = (
        Warehouse(spark, root)["rejected_responses"]
        .read()
        .select(*COLUMNS["responses"])
    )
    assert_rows(
        read_input(spark, root, "responses").union(rejected_df), collect_rows(log)
    )
    assert list(
        tmp_path.glob("warehouse/responses/*/kind=wall/day=2024-04-02/*.parquet")
    )


@pytest.mark.parametrize(
    "spoil",
    [
        lambda log: log.drop_columns(["status"]),
        lambda log: log.append_column("extra", log["seq"]),
        lambda log: log.set_column(0, "seq", log["seq"].cast(pa.string())),
        lambda log: log.set_column(1, "url", pa.nulls(len(log), pa.string())),
    ],
)
def test_import_rejects_parquet_schema_violations(spark, awkward, tmp_path, spoil):
    pq.write_table(spoil(awkward.table("responses")), tmp_path / "responses.parquet")
    with pytest.raises(CaptureSchemaError):
        captures.capture_import(
            spark, str(tmp_path), warehouse=str(tmp_path / "warehouse")
        )
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize("change", [{"status": "OK"}, {"statsu": 200}, {"seq": None}])
def test_import_rejects_json_schema_violations(spark, tmp_path, change):
    row = {
        "seq": 1,
        "url": "u",
        "kind": "wall",
        "fetched_at": "2024-04-01T00:00:00Z",
        **change,
    }
    (tmp_path / "log.jsonl").write_text(json.dumps(row))
    with pytest.raises(CaptureSchemaError):
        captures.capture_import(spark, "", files=[str(tmp_path / "log.jsonl")])


def test_follow_next_links(spark, data):
    expected = [
        (search.search_id, depth, page.url, page.seq, listings.next_link(page))
        for search in filter(listings.start_url, data.searches)
        for depth, page in enumerate(listings.follow_pagination(data, search)[0])
    ]
    assert_rows(paging.follow_next_links(spark, data.path), expected)


def test_search_yield_counts_links_exclusive_to_each_search(spark, data):
    searches_by_url = group_by_key(
        filter(listings.start_url, data.searches), listings.start_url
    )
    pages = {
        url: listings.follow_pagination(data, searches[0])[0]
        for url, searches in searches_by_url.items()
    }
    links_by_url = {
        url: [card.link for card in listings.valid_items(pages[url])] for url in pages
    }
    search_counts = Counter(
        link for card_links in links_by_url.values() for link in set(card_links)
    )
    expected = [
        (
            url,
            searches_by_url[url][0].site,
            len(searches_by_url[url]),
            len(pages[url]),
            len(card_links),
        )
        + (
            len(set(card_links)),
            sum(search_counts[link] == 1 for link in set(card_links)),
        )
        for url, card_links in links_by_url.items()
    ]
    assert_rows(paging.search_yield(spark, data.path), expected)


def test_incomplete_searches_resume_at_first_missing_page(spark, data):
    attempts = group_by_key(data.responses, lambda response: response.url)
    expected = []
    for search in filter(listings.start_url, data.searches):
        pages, next_url = listings.follow_pagination(data, search)
        if next_url and all(page.url != next_url for page in pages):
            statuses = [None, *(response.status for response in attempts[next_url])]
            expected.append(
                (
                    search.search_id,
                    next_url,
                    len(pages),
                    len(attempts[next_url]),
                    statuses[-1],
                )
            )
    assert_rows(paging.crawl_resume_requests(spark, data.path), expected)


def test_builds_seed_requests_for_all_inputs(spark, data):
    seed_requests = [
        (s.site, listings.start_url(s))
        for s in filter(listings.start_url, data.searches)
    ]
    seed_requests += [
        (
            "geocode",
            f"http://api.weather.example/geo/1.0/direct?q={encode(row.city)}&lang=ru",
        )
        for row in data.cities
        if row.city is not None
    ]
    seed_requests += [
        ("repos", f"https://api.code.example/users/{row.username}/repos")
        for row in data.code_accounts
        if row.username is not None
    ]
    seed_requests += [
        (kind, f"https://blogs.example/subsite/{kind}s/{row.user_id}")
        for row in data.tracked_users
        for kind in ("subscriber", "subscription")
        if row.user_id is not None
    ]
    assert_rows(
        links.build_requests(spark, data.path),
        [(*k, n) for k, n in Counter(seed_requests).items()],
    )


def test_resolve_urls_follows_url_standard(spark, data):
    urls = {row.link_id: resolve(row.href, row.page_url) for row in data.found_links}
    assert_rows(
        links.resolve_urls(spark, data.path),
        [(link_id, url, host(url)) for link_id, url in urls.items()],
    )


def test_onsite_links(spark, data):
    expected = {
        (r.link_id, url, host(url), onsite_domain(url))
        for r, url in listings.onsite_rows(data)
    }
    assert_rows(links.onsite_links(spark, data.path), expected)


def test_onsite_links_accepts_custom_domains(spark, awkward):
    onsite_df = links.onsite_links(spark, awkward.path, domains=["X.test", "evil.test"])
    assert_rows(
        onsite_df.select("host", "domain").distinct(),
        [
            ("x.test", "x.test"),
            ("jobs-a.example.x.test", "x.test"),
            ("evil.test", "evil.test"),
        ],
    )


def test_pending_requests(spark, data):
    requested_urls = {response.url for response in data.responses}
    expected = []
    for url, pairs in group_by_key(
        listings.onsite_rows(data), lambda pair: pair[1]
    ).items():
        rows = {row.link_id: row for row, _ in pairs}.values()
        forced = any(row.dont_filter for row in rows)
        if forced or url not in requested_urls:
            expected.append((url, forced, len(rows), min(row.found_at for row in rows)))
    assert_rows(links.pending_requests(spark, data.path), expected)


def test_pending_requests_overwrites_previous_output(spark, awkward, tmp_path):
    root = str(tmp_path / "warehouse")
    assert links.pending_requests(spark, awkward.path, warehouse=root).count() > 0
    links.pending_requests(
        spark, write_tables(tmp_path / "nothing").path, warehouse=root
    )
    assert Warehouse(spark, root)["pending_requests"].read().count() == 0


def test_link_depth_matches_breadth_first_search(spark, data):
    outlinks = group_by_key(listings.onsite_rows(data), lambda pair: pair[0].page_url)
    frontier, depth, visited = (
        {url: url for url in map(listings.start_url, data.searches) if url},
        0,
        {},
    )
    while frontier:
        visited |= {url: (url, depth, source) for url, source in frontier.items()}
        candidates = [
            (source, url)
            for page, source in frontier.items()
            for _, url in outlinks[page]
        ]
        frontier = {
            url: source
            for source, url in sorted(candidates, reverse=True)
            if url not in visited
        }
        depth += 1
    assert_rows(links.link_depth(spark, data.path), visited.values())


def test_approx_distinct_urls_is_within_tolerance_and_mention_counts_are_exact(
    spark, data
):
    mentions = [
        (group, url)
        for row, url in listings.onsite_rows(data)
        for domain in [onsite_domain(url)]
        for group in [
            (domain, str(row.found_at.date())),
            (domain, "all"),
            ("all", "all"),
        ]
    ]
    groups = group_by_key(mentions, lambda mention: mention[0])
    estimates = collect_rows(links.approx_distinct_urls(spark, data.path))
    assert sorted(row[:2] for row in estimates) == sorted({*groups, ("all", "all")})
    for domain, day, count, estimate in estimates:
        exact = len(set(groups[domain, day]))
        assert count == len(groups[domain, day])
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_seen_filter_is_compact_reusable_and_has_no_false_negatives(
    spark, data, tmp_path
):
    results = collect_rows(
        links.approx_seen_filter(spark, data.path, warehouse=str(tmp_path))
    )
    requested_urls = {response.url for response in data.responses}
    assert sorted(url for url, _ in results) == sorted(
        {url for _, url in listings.onsite_rows(data)}
    )
    assert all(seen for url, seen in results if url in requested_urls)
    false_positive_flags = [seen for url, seen in results if url not in requested_urls]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*"))
        <= 4 * len(requested_urls) + 64_000
    )

    links_only_data = write_tables(
        tmp_path / "later", found_links=map(vars, data.found_links)
    )
    assert_rows(
        links.approx_seen_filter(
            spark, links_only_data.path, reuse=True, warehouse=str(tmp_path)
        ),
        results,
    )
