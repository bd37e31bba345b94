"""Tests for the wall post jobs."""

from pagemill.plans.posts import walls
from pagemill.sources.warehouse import Warehouse
from tests.support import listings
from tests.support.awkward import ResponseLogBuilder
from tests.support.dataset import (
    assert_matches_sql,
    assert_rows,
    group_by_key,
    only,
    write_tables,
)
from tests.support.dom import attr_contains, tag
from tests.support.values import counter


def wall_posts(data):
    snapshots = [
        responses[:5][-1]
        for responses in group_by_key(data.good("wall"), lambda r: r.url).values()
    ]
    posts_by_link = {}
    for post in listings.valid_items(
        sorted(snapshots, key=lambda response: response.seq)
    ):
        blocks = post.node.every(attr_contains("div", "class", "wall_post_text"))
        likes = post.node.first(
            attr_contains("div", "class", "_counter_anim_container")
        )
        shares = post.node.first(
            attr_contains("span", "class", "_counter_anim_container"),
            child_of=attr_contains("div", "class", "_share"),
        )
        posts_by_link[post.link] = (
            post.link + "/",
            "\n".join(text for block in blocks for text in block.texts()),
            post.anchor.child(tag("span")).first_text(),
            counter(likes.first_text()),
            counter(shares.first_text()),
            counter(
                post.node.first(attr_contains("div", "class", "like_views")).attrs.get(
                    "title"
                )
            ),
        )
    return list(posts_by_link.values())


def test_last_snapshot_matches_sql(spark, data):
    assert_matches_sql(walls.last_snapshot, spark, data)


def test_ingests_posts_from_final_snapshots(spark, data):
    assert_rows(walls.wall_posts_ingest(spark, data.path), wall_posts(data))


def test_single_wall_ingest_defaults_to_most_captured_wall(spark, data, tmp_path):
    by_wall = group_by_key(
        data.good("wall"), lambda response: response.url.partition("?")[0]
    )
    wall = min(by_wall, key=lambda url: (-len(by_wall[url]), url), default=None)
    expected = [
        (link, wall, *rest) for link, *rest in wall_posts(only(by_wall[wall], tmp_path))
    ]
    assert_rows(walls.chosen_wall_ingest(spark, data.path).drop("seq"), expected)


def test_single_wall_ingest_matches_exact_url_and_preserves_other_posts(
    spark, tmp_path
):
    log = ResponseLogBuilder()
    root = str(tmp_path / "warehouse")
    for n, url in enumerate(
        f"https://s.example/{wall}" for wall in ("a", "a?q=1", "ab")
    ):
        post = f'<a class="post_link" href="/{n}"></a><div class="wall_post_text">Sale {n}</div>'
        log.add(
            "wall", url, f'<div id="page_wall_posts"><div id="post">{post}</div></div>'
        )
    path = write_tables(tmp_path, responses=log.rows).path

    def ingest(wall, **options):
        url = f"https://s.example/{wall}"
        posts = walls.chosen_wall_ingest(
            spark, path, wall_url=url, warehouse=root, **options
        )
        return posts.select("seq", "text")

    assert_rows(ingest("ab"), [(16, "Sale 2")])
    assert_rows(ingest("a", keyword="SALE 0"), [(10, "Sale 0")])
    assert_rows(ingest("a", since=log.rows[1]["fetched_at"]), [(13, "Sale 1")])
    assert Warehouse(spark, root)["posts"].read().count() == 3


def test_upsert_applies_newer_snapshot_and_ignores_older(spark, awkward, tmp_path):
    for scrolls in (3, 5, 3):
        walls.wall_posts_ingest(
            spark, awkward.path, scrolls=scrolls, warehouse=str(tmp_path)
        )
    warehouse = Warehouse(spark, str(tmp_path))
    assert_rows(warehouse["posts"].read().drop("seq"), wall_posts(awkward))
    assert_rows(
        warehouse["rejected_items/posts"].read().select("pos", "reason"),
        [(1, "no_link")],
    )


def test_keyword_search(spark, data):
    expected = [
        (keyword, link, text, likes)
        for link, text, _, likes, _, _ in wall_posts(data)
        for keyword in ("Скидка", "10%", "")
        if keyword.lower() in text.lower()
    ]
    assert_rows(walls.post_keyword_search(spark, data.path), expected)


def test_keyword_search_treats_wildcards_as_literals(spark, awkward):
    matches = walls.post_keyword_search(
        spark, awkward.path, keywords=["1_0", "1.0", "ИДОК"]
    )
    assert_rows(matches.select("keyword", "text"), [("ИДОК", "100 скидок")])


def test_top_posts(spark, data):
    def get_wall_id(post):
        _, separator, rest = post[0].rpartition("/wall-")
        return rest.partition("_")[0] if separator and "_" in rest else None

    expected = []
    for wall_id, posts in group_by_key(wall_posts(data), get_wall_id).items():
        ranked = sorted(
            (-likes - shares, -views, link)
            for link, _, _, likes, shares, views in posts
        )
        total = sum(reactions for reactions, _, _ in ranked)
        for rank, (reactions, views, link) in enumerate(
            ranked[:3] if wall_id is not None else [], start=1
        ):
            ratios = (
                abs(reactions / denominator) if denominator else None
                for denominator in (views, total)
            )
            expected.append((wall_id, rank, link, -reactions, *ratios))
    assert_rows(walls.wall_top_posts(spark, data.path), expected)
