"""Test chain and graph operators on random graphs against reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from pagemill import scratch
from pagemill.operators.chains import chain_gaps, follow_chains, find_reachable_pages
from pagemill.operators.graphs import distances
from pagemill.operators.graphs.components import connected_components
from pagemill.operators.graphs.distances import find_nearest_sources
from pagemill.operators.graphs.labels import summarize_groups
from pagemill.operators.graphs.overlap import find_shared_predecessors
from pagemill.operators.graphs.ranking import page_rank
from pagemill.operators.graphs.suggestions import suggest_two_hop_neighbors
from pagemill.operators.skew import HOT_KEY_SETTING, SALT_COLUMN, HotKeys
from pagemill.scratch import materialize
from tests.support import graphs
from tests.support.dataset import assert_rows, group_by_key


def table(spark, rows, schema="src BIGINT, dst BIGINT"):
    return materialize(spark.createDataFrame(list(rows), schema))


def graph_with_hubs():
    rng = random.Random(5)
    edges = {(rng.randrange(60), rng.randrange(60)) for _ in range(130)}
    for hub, size in enumerate((55, 40, 30, 9)):
        edges |= {(hub, v) for v in rng.sample(range(60), size)}
        edges |= {(v, hub) for v in rng.sample(range(60), 25)}
    return {(src, dst) for src, dst in edges if src != dst}


def test_high_in_degree_page_is_salted_across_tasks(spark, configure, monkeypatch):
    configure(HOT_KEY_SETTING, "100")
    original_scatter = HotKeys.scatter
    max_group_sizes = []

    def scatter_spy(hot_keys, df, by):
        salted_df = original_scatter(hot_keys, df, by)
        max_group_sizes.append(
            max(
                n
                for *_, n in salted_df.groupBy(*hot_keys.keys, SALT_COLUMN)
                .count()
                .collect()
            )
        )
        return salted_df

    monkeypatch.setattr(HotKeys, "scatter", scatter_spy)
    pages = spark.range(4000).selectExpr(
        "id AS seq",
        "'k' AS kind",
        "string(id) AS url",
        "IF(id > 0, '0', NULL) AS next_url",
    )
    starts_df = spark.createDataFrame([("k", "7")], "kind STRING, start_url STRING")
    assert_rows(
        find_reachable_pages(starts_df, materialize(pages)).select("seq"), [(0,), (7,)]
    )
    assert len(max_group_sizes) == 6 and max(max_group_sizes) < 1000


def test_follows_long_merging_cyclic_and_broken_chains(spark, either_path):
    rng = random.Random(2)
    successor = {
        f"p{n}": rng.choice([None, *[f"p{rng.randrange(110)}"] * 9]) for n in range(100)
    }
    successor |= {
        f"long{n}": f"long{n + 1}" if n < 299 else "long7" for n in range(300)
    }
    starts = [*list(successor)[::3], "long84", "long85", "never captured"]
    expected = []
    for start in set(starts):
        url, seen = start, set()
        while url and url not in seen:
            expected.append(("k", start, len(seen), url))
            seen.add(url)
            url = successor.get(url)
    rows = [("k", *edge) for edge in successor.items()] + [("other", "long5", "p1")]
    rows_with_seq = [(-3 * index, *row) for index, row in enumerate(rows)]
    pages = table(
        spark, rows_with_seq, "seq BIGINT, kind STRING, url STRING, next_url STRING"
    )
    starts_df = table(
        spark, [("k", url) for url in starts * 2], "kind STRING, start_url STRING"
    )

    for operator, is_captured in ((follow_chains, True), (chain_gaps, False)):
        actual_df = operator(starts_df, pages).select(
            "kind", "start_url", "depth", "url"
        )
        assert_rows(
            actual_df,
            [row for row in expected if (row[-1] in successor) == is_captured],
        )
    reachable = {(url,) for *_, url in expected if url in successor}
    assert_rows(find_reachable_pages(starts_df, pages).select("url"), reachable)


def test_connected_components(spark, either_path):
    rng = random.Random(4)
    path = [rng.randrange(-(2**63), 2**63) for _ in range(80)]
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(150), rng.randrange(150)) for _ in range(70)),
    ]
    rng.shuffle(edges)
    assert_rows(
        summarize_groups(connected_components(table(spark, edges))),
        graphs.components(edges),
    )


def test_nearest_sources_on_path_crossing_block_boundaries(spark):
    vertices = [str(number) for number in random.Random(3).sample(range(1000), 25)]
    edges = [
        *zip(vertices, vertices[1:]),
        *zip(vertices[1:], vertices),
        ("unreachable", vertices[3]),
    ]
    source_positions = {vertices[0]: 0, vertices[-1]: 24}
    actual_df = find_nearest_sources(
        table(spark, edges * 2, "src STRING, dst STRING"),
        table(spark, zip(source_positions), "id STRING"),
    )
    expected = [
        (
            vertex,
            *min(
                (abs(pos - source_pos), source)
                for source, source_pos in source_positions.items()
            ),
        )
        for pos, vertex in enumerate(vertices)
    ]
    assert_rows(actual_df, expected)


@pytest.mark.parametrize("links_back", [False, True])
def test_pagination_chain_with_random_urls_converges_in_logarithmic_passes(
    spark, monkeypatch, links_back
):
    pages = [str(number) for number in random.Random(8).sample(range(10**6), 250)]
    edges = {*zip(pages, pages[1:]), *(zip(pages[1:], pages) if links_back else ())}
    edges |= {(page, target) for page in pages for target in ("home", f"{page}/item")}
    edges.add(("home", "about"))
    passes = []
    original_improvements = distances._improvements
    monkeypatch.setattr(
        distances,
        "_improvements",
        lambda *args: passes.append(1) or original_improvements(*args),
    )
    actual_df = find_nearest_sources(
        table(spark, edges, "src STRING, dst STRING"),
        table(spark, zip(pages[:1]), "id STRING"),
    )
    assert_rows(actual_df, graphs.nearest_sources(edges, pages[:1]))
    assert len(passes) <= len(pages).bit_length() + 2


def test_nearest_sources_with_cycles_branches_and_mid_path_sources(spark, either_path):
    rng = random.Random(9)
    edges = {(v, (v + 1) % 11) for v in range(11)} | {
        (v, 20 + (v + 1) % 4) for v in range(20, 24)
    }
    edges |= {(rng.randrange(max(30, v - 6), v), v) for v in range(31, 70)}
    edges |= {(rng.randrange(30, 70), rng.randrange(30, 70)) for _ in range(5)}
    string_edges = {(str(a), str(b)) for a, b in edges}
    sources = ["3", "9", "21", "30", "45", "alone"]
    actual_df = find_nearest_sources(
        table(spark, string_edges, "src STRING, dst STRING"),
        table(spark, zip(sources), "id STRING"),
    )
    assert_rows(actual_df, graphs.nearest_sources(string_edges, sources))


def test_page_rank(spark, either_path):
    edges = graph_with_hubs() | {(1, 100), (101, 2)}
    assert_rows(
        page_rank(table(spark, edges), 0.85, 4), graphs.page_rank(edges, 4).items()
    )


@pytest.mark.parametrize("minimum", [1, 3])
def test_shared_predecessors(spark, either_path, minimum):
    edges = graph_with_hubs()
    predecessors = {
        v: {src for src, _ in in_edges}
        for v, in_edges in group_by_key(edges, lambda e: e[1]).items()
    }
    expected = [
        (
            a,
            b,
            len(predecessors[a]),
            len(predecessors[b]),
            len(predecessors[a] & predecessors[b]),
        )
        for a, b in combinations(sorted(predecessors), 2)
        if len(predecessors[a] & predecessors[b]) >= minimum
    ]
    assert_rows(find_shared_predecessors(table(spark, edges), minimum), expected)


def test_two_hop_suggestions(spark, either_path):
    edges = graph_with_hubs()
    path_counts = Counter(
        (a, d) for a, b in edges for c, d in edges if b == c and a != d
    )
    ranked = sorted(
        (a, -count, d) for (a, d), count in path_counts.items() if (a, d) not in edges
    )
    expected = [
        (a, d, -count, rank)
        for candidates in group_by_key(ranked, lambda row: row[0]).values()
        for rank, (a, count, d) in enumerate(candidates[:3], start=1)
    ]
    assert_rows(suggest_two_hop_neighbors(table(spark, edges), 3), expected)


def test_intermediate_rows_are_linear_in_edges_with_distinct_hub_sets(
    spark, monkeypatch
):
    rng = random.Random(7)
    accounts = range(30, 3030)
    row_counts = []
    edges = {(v, hub) for v in accounts for hub in rng.sample(range(30), 6)}
    edges |= {(hub, v) for hub in range(30) for v in rng.sample(accounts, 1500)}

    def store_spy(df, path):
        stored_df = original_store(df, path)
        row_counts.append(stored_df.count())
        return stored_df

    original_store = scratch._store
    monkeypatch.setattr(scratch, "_store", store_spy)
    actual_df = suggest_two_hop_neighbors(table(spark, edges), 3).where(
        "src IN (30, 999)"
    )

    expected = []
    for source in (30, 999):
        path_counts = Counter(
            v for hub, v in edges if (source, hub) in edges and v != source
        )
        top_candidates = sorted(path_counts, key=lambda v: (-path_counts[v], v))[:3]
        expected += [
            (source, v, path_counts[v], rank)
            for rank, v in enumerate(top_candidates, start=1)
        ]
    assert_rows(actual_df, expected)
    assert max(row_counts) <= 2 * len(edges)


def test_two_large_hubs_do_not_cause_quadratic_blowup(spark):
    """Enumerating all paths or pairs in this graph would produce billions of rows."""
    members = spark.range(2, 60_002)
    bidirectional_edges_expr = "stack(4, id, 0L, id, 1L, 0L, id, 1L, id) AS (src, dst)"
    edges = materialize(members.selectExpr(bidirectional_edges_expr))
    assert_rows(find_shared_predecessors(edges, 3), [(0, 1, 60_000, 60_000, 60_000)])
    suggestions = materialize(suggest_two_hop_neighbors(edges, 3))
    assert suggestions.count() == 3 * 60_000 + 2
    assert_rows(
        suggestions.where("src = 3"), [(3, 2, 2, 1), (3, 4, 2, 2), (3, 5, 2, 3)]
    )
