"""Tests for the follower crawl, its reports and the follower graph analytics."""

import random
import re
from itertools import product

import pytest

from pagemill.plans.followers import crawl, network, reports
from pagemill.sources.warehouse import Warehouse
from tests.support.dataset import (
    assert_matches_sql,
    assert_rows,
    group_by_key,
    collect_rows,
    write_tables,
)
from tests.support.graphs import components, greedy_communities, modularity, page_rank
from tests.support.records import accepted, accepted_pages, peers
from tests.support.values import decode, get_json_path

RELATION_TYPES = ("subscriber", "subscription")


def walk(data, user_id, subs_type):
    start_url = url = f"https://blogs.example/subsite/{subs_type}s/{user_id}"
    current_pages = data.current("followers")
    visited = {}
    while url in current_pages and url not in visited and accepted(current_pages[url]):
        visited[url] = current_pages[url]
        last_id, sorting_value = (
            get_json_path(decode(current_pages[url].body), "data", k)
            for k in ("lastId", "lastSortingValue")
        )
        has_next = (last_id or 0) > 0 and sorting_value
        url = (
            f"{start_url}?lastId={last_id}&lastSortingValue={sorting_value}&mode=raw"
            if has_next
            else None
        )
    outcomes = {
        "complete": url is None,
        "loop": url in visited,
        "refused": url in current_pages,
        "missing": True,
    }
    return (
        next(filter(outcomes.get, outcomes)),
        url,
        sorted(visited.values(), key=lambda page: page.seq),
    )


def tracked_lists(data):
    return product({row.user_id for row in data.tracked_users} - {None}, RELATION_TYPES)


def crawled_edges(data):
    return {
        (user_id, subs_type, peer_id): details
        for user_id, subs_type in tracked_lists(data)
        for page in walk(data, user_id, subs_type)[2]
        for _, peer_id, *details in peers(page)
    }


def follow_edges(data):
    pairs = {
        (edge.peer["id"], int(edge.user_id))[
            :: 1 if edge.subs_type == "subscriber" else -1
        ]
        for edge in data.stored_edges
        if edge.subs_type in RELATION_TYPES
        and re.fullmatch("[0-9]{1,18}", edge.user_id)
        and edge.peer
    }
    return {(src, dst) for src, dst in pairs if src != dst and None not in (src, dst)}


@pytest.mark.parametrize(
    "job",
    [
        reports.follower_report_counts,
        reports.follower_report_edges,
        network.mutual_follows,
        network.audience_overlap,
        network.follow_suggestions,
    ],
)
def test_matches_sql(spark, data, job):
    assert_matches_sql(job, spark, data)


def test_crawl_keeps_latest_record_per_edge(spark, data):
    named_users = group_by_key(
        (u for u in data.tracked_users if u.user_name is not None), lambda u: u.user_id
    )
    expected = [
        (
            *edge,
            min((user.user_name for user in named_users[edge[0]]), default=None),
            *details,
        )
        for edge, details in crawled_edges(data).items()
    ]
    assert_rows(crawl.follower_crawl(spark, data.path), expected)


def test_reports_read_stored_edges_after_repeated_crawls(spark, awkward, tmp_path):
    root = str(tmp_path)
    for _ in range(2):
        crawl.follower_crawl(
            spark,
            awkward.path,
            users={"1": "One", "2": "Two", "3": "Three"},
            warehouse=root,
        )
    counts_df = reports.follower_report_counts(
        spark, root, names=["One", "Two", "Three"]
    )
    assert_rows(counts_df, [("One", 5, 1), ("Two", 1, 1), ("Three", 0, 0)])
    edges_df = reports.follower_report_edges(spark, root, name="Two").select(
        "subs_type", "peer_id"
    )
    assert_rows(edges_df, [("subscriber", 3), ("subscription", 3)])
    reject_counts_df = (
        Warehouse(spark, root)["rejected_pages/followers"]
        .read()
        .groupBy("reason")
        .count()
    )
    assert_rows(reject_counts_df, [("bad_json", 2), ("bad_envelope", 1)])


def test_cursor_pagination_reports_stop_reason(spark, data):
    expected = []
    for user_id, subs_type in tracked_lists(data):
        outcome, url, pages = walk(data, user_id, subs_type)
        expected.append(
            (
                user_id,
                subs_type,
                outcome,
                url,
                len(pages),
                sum(len(peers(p)) for p in pages),
            )
        )
    assert_rows(crawl.follow_cursors(spark, data.path), expected)


def test_extracts_edges_from_all_accepted_pages(spark, data):
    expected = [
        (page.seq, *list_key, *peer)
        for list_key, page in accepted_pages(data)
        for peer in peers(page)
    ]
    assert_rows(crawl.follower_page_edges(spark, data.path), expected)


def test_churn(spark, data):
    stored_edges = group_by_key(
        data.stored_edges, lambda edge: (edge.user_id, edge.subs_type)
    )
    expected = []
    for list_key, edges in group_by_key(
        crawled_edges(data), lambda edge: edge[:2]
    ).items():
        new_ids = {edge[2] for edge in edges}
        old_ids = {get_json_path(e.peer, "id") for e in stored_edges[list_key]} - {None}
        expected.append(
            (
                *list_key,
                len(new_ids - old_ids),
                len(new_ids & old_ids),
                len(old_ids - new_ids),
            )
        )
    assert_rows(crawl.follower_churn(spark, data.path), expected)


def test_influence_matches_pagerank(spark, data):
    assert_rows(
        network.follower_influence(spark, data.path),
        page_rank(follow_edges(data), 20).items(),
    )


def test_connected_components(spark, data):
    assert_rows(
        network.follower_components(spark, data.path), components(follow_edges(data))
    )


def assert_high_modularity(spark, data):
    rows = collect_rows(network.follower_communities(spark, data.path))
    edges = follow_edges(data)
    assert sorted(row[0] for row in rows) == sorted(
        {account for edge in edges for account in edge}
    )
    for (community_id, size), members in group_by_key(
        rows, lambda row: row[1:]
    ).items():
        assert (community_id, size) == (min(members)[0], len(members))
    if edges:
        actual_modularity = modularity(
            edges, {account: community_id for account, community_id, _ in rows}
        )
        assert actual_modularity >= 0.95 * modularity(edges, greedy_communities(edges))


def test_communities_cover_all_accounts_with_high_modularity(spark, data):
    assert_high_modularity(spark, data)


def test_communities_have_high_modularity_on_large_sample(spark, large_sample):
    assert_high_modularity(spark, large_sample)


def test_detects_four_large_planted_communities(spark, tmp_path):
    rng = random.Random(1)
    internal_edges = [
        (v, v // 1000 * 1000 + rng.randrange(1000))
        for v in range(4000)
        for _ in range(25)
    ]
    edges = [
        dict(record_id=n, user_id=str(src), subs_type="subscription", peer={"id": dst})
        for n, (src, dst) in enumerate(
            [*internal_edges, (0, 1000), (1000, 2000), (2000, 3000)]
        )
    ]
    communities_df = network.follower_communities(
        spark, write_tables(tmp_path, stored_edges=edges).path
    )
    assert_rows(communities_df, [(v, v // 1000 * 1000, 1000) for v in range(4000)])
