"""Extract, search and rank wall posts from browser scroll snapshots."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    lit,
    substring_index,
    try_add,
    try_divide,
)

from pagemill.functions.text import contains_keyword
from pagemill.operators.captures import (
    filter_successful_pages,
    get_last_snapshots,
    read_last_snapshots,
)
from pagemill.operators.extract import explode_items
from pagemill.operators.latest import latest_per_key, top_n_per_key
from pagemill.operators.required import rejected, filter_valid_items
from pagemill.scratch import materialize
from pagemill.sites.layouts import WALL_POSTS
from pagemill.sources.inputs import read_input, read_period
from pagemill.sources.warehouse import Warehouse

MAX_SCROLLS = 5


def extract_snapshot_posts(
    responses: DataFrame, *fields: str, scrolls: int = MAX_SCROLLS
) -> DataFrame:
    """Extract ``link`` and ``fields`` for every post in each wall's last snapshot."""
    spec = {"posts": WALL_POSTS.only("link", *fields)}
    snapshots = read_last_snapshots(
        filter_successful_pages(responses, "wall"), {"wall": spec}, scrolls
    )
    return explode_items(snapshots, "posts", ["seq", "kind"])


def get_latest_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts, keeping the latest record for each ``link_to_post``."""
    latest_posts = latest_per_key(
        filter_valid_items(posts, needs_title=False), ["link"], ["seq", "pos"]
    )
    return latest_posts.withColumn("link_to_post", concat("link", lit("/")))


def ingest_posts(
    responses: DataFrame, warehouse: Warehouse, scrolls: int, keyword: str = ""
) -> DataFrame:
    """Upsert the posts that contain ``keyword``, and return them with their snapshot's ``seq``.

    The latest capture of a post takes precedence, regardless of run order.
    """
    posts = materialize(
        extract_snapshot_posts(responses, *WALL_POSTS.fields, scrolls=scrolls)
    )
    rejected_posts = rejected(posts, needs_title=False)
    warehouse["rejected_items/posts"].upsert(rejected_posts, keys_are_unique=True)
    matching_posts = get_latest_posts(posts).where(
        contains_keyword(col("text"), lit(keyword))
    )
    return warehouse["posts"].upsert(
        matching_posts, order=["seq", "pos"], nulls_overwrite=True, keys_are_unique=True
    )


def wall_posts_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    wall_url: str | None = None,
    since: datetime | None = None,
    scrolls: int = MAX_SCROLLS,
    warehouse: str | None = None,
) -> DataFrame:
    """Extract posts and engagement counts from each wall's last snapshot and upsert by link.

    Reads all walls and captures unless filtered by ``wall_url`` or by fetch time with ``since``.
    """
    responses = _filter_by_wall(read_period(spark, data_dir, since), wall_url)
    return ingest_posts(responses, Warehouse(spark, warehouse), scrolls).drop("seq")


def chosen_wall_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    wall_url: str | None = None,
    keyword: str = "",
    since: datetime | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Ingest one wall's posts, including its search result pages, leaving other posts unchanged.

    ``wall_url`` defaults to the wall with the most successful captures, with ties broken by
    ascending URL.
    """
    responses = read_period(spark, data_dir, since)
    if wall_url is None:
        capture_counts = (
            filter_successful_pages(responses, "wall")
            .groupBy(_base_wall_url().alias("wall"))
            .count()
        )
        most_captured = capture_counts.orderBy(desc("count"), "wall").first()
        wall_url = most_captured.wall if most_captured else ""
    store = Warehouse(spark, warehouse)
    posts = ingest_posts(
        _filter_by_wall(responses, wall_url), store, MAX_SCROLLS, keyword
    )
    return posts.select(
        "link_to_post", lit(wall_url).alias("wall_url"), *posts.columns[1:]
    )


def _base_wall_url() -> Column:
    return substring_index("url", "?", 1)


def _filter_by_wall(responses: DataFrame, wall_url: str | None) -> DataFrame:
    if wall_url is None:
        return responses
    # The prefix filter is logically redundant, but it can be pushed down to the scan.
    return responses.where(
        col("url").startswith(wall_url) & (_base_wall_url() == wall_url)
    )


def last_snapshot(
    spark: SparkSession, data_dir: str, *, scrolls: int = MAX_SCROLLS
) -> DataFrame:
    """Return the scroll snapshot that the post jobs read for each wall."""
    wall_pages = filter_successful_pages(
        read_input(spark, data_dir, "responses"), "wall"
    )
    return get_last_snapshots(wall_pages.select("url", "seq", "fetched_at"), scrolls)


def post_keyword_search(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = ("Скидка", "10%", ""),
    wall_url: str | None = None,
) -> DataFrame:
    """Search post text for each keyword, ignoring case. An empty keyword matches all posts."""
    responses = _filter_by_wall(read_input(spark, data_dir, "responses"), wall_url)
    posts = get_latest_posts(extract_snapshot_posts(responses, "text", "likes"))
    unique_keywords = sorted({keywords} if isinstance(keywords, str) else set(keywords))
    return (
        posts.withColumn("keyword", explode(lit(unique_keywords)))
        .where(contains_keyword(col("text"), col("keyword")))
        .select("keyword", "link_to_post", "text", "likes")
    )


def wall_top_posts(
    spark: SparkSession, data_dir: str, *, top: int = 3, wall_url: str | None = None
) -> DataFrame:
    """Return each wall's top posts by likes plus shares, with their fraction of the wall total."""
    responses = _filter_by_wall(read_input(spark, data_dir, "responses"), wall_url)
    posts = get_latest_posts(
        extract_snapshot_posts(responses, "likes", "share", "like_views")
    )
    link_suffix = substring_index("link_to_post", "/wall-", -1)
    posts = materialize(
        posts.where(
            col("link_to_post").contains("/wall-") & link_suffix.contains("_")
        ).select(
            substring_index(link_suffix, "_", 1).alias("wall"),
            "link_to_post",
            try_add("likes", "share").alias("reactions"),
            "like_views",
        )
    )
    top_posts = top_n_per_key(
        posts, ["wall"], [desc("reactions"), desc("like_views"), "link_to_post"], top
    )
    totals = posts.groupBy("wall").agg(
        F.sum(col("reactions").cast("double")).alias("total")
    )
    return top_posts.join(totals, "wall").select(
        "wall",
        "place",
        "link_to_post",
        "reactions",
        try_divide("reactions", "like_views").alias("per_view"),
        try_divide("reactions", "total").alias("wall_share"),
    )
