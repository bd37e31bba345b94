"""Crawl subscriber and subscription lists using cursor-based pagination."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count_if,
    every,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    shiftleft,
    transform,
    when,
)

from pagemill.functions.binding import prevent_inlining
from pagemill.functions.payloads import parse_json_element, parse_json_object
from pagemill.operators.captures import current, filter_successful_pages
from pagemill.operators.chains import follow_chains
from pagemill.operators.extract import explode_items
from pagemill.operators.latest import latest_per_key
from pagemill.operators.skew import skew_join
from pagemill.plans.crawling.periods import (
    DEFAULT_PERIOD_BOUNDARIES,
    run_by_period,
    merge_with_stored_pages,
)
from pagemill.scratch import materialize
from pagemill.sites.addresses import (
    RELATIONS,
    parse_followers_url,
    followers_page_url,
    followers_url,
)
from pagemill.sources.inputs import read_input_or_values, read_input, read_period
from pagemill.sources.warehouse import Warehouse

PAGE_SCHEMA = "rc DOUBLE, data STRUCT<items: ARRAY<STRING>, lastId: BIGINT, lastSortingValue: STRING>"
PEER_SCHEMA = "id BIGINT, label STRING, url STRING, image STRING"
FOLLOWERS_KIND = "followers"

_OUTPUT_COLUMNS = (
    "user_name",
    "peer.name AS peer_name",
    "peer.url AS peer_url",
    "peer.image_url",
)
_EDGE_KEY = ["user_id", "subs_type", "peer_id"]
# record_id packs the page's seq (high bits) and the edge's pos (low bits) to sort in capture order.
_POSITION_BITS = 20


def follower_pages(responses: DataFrame) -> DataFrame:
    """Parse ``peers`` and ``next_url`` from each successfully fetched follower page.

    Both are null unless the page is valid JSON with ``rc`` 200; ``refusal`` holds the reason.
    """
    page, data = col("page"), col("page.data")
    is_valid = page["rc"] == 200
    has_cursor = (data["lastId"] > 0) & ~data["lastSortingValue"].isin("", "0")
    next_url = followers_page_url(col("url"), data["lastId"], data["lastSortingValue"])
    peers = transform(
        data["items"], lambda item: parse_json_element(item, PEER_SCHEMA)
    ).cast(
        "ARRAY<STRUCT<peer_id: BIGINT, peer_name: STRING, peer_url: STRING, image_url: STRING>>"
    )
    reject_reason = (
        when(is_valid, None).when(page.isNull(), "bad_json").otherwise("bad_envelope")
    )
    return (
        filter_successful_pages(responses, FOLLOWERS_KIND)
        .withColumn(
            "page", prevent_inlining(parse_json_object(col("body"), PAGE_SCHEMA))
        )
        .select(
            "seq",
            "kind",
            "url",
            "fetched_at",
            reject_reason.alias("refusal"),
            when(is_valid, peers).alias("peers"),
            when(is_valid & has_cursor, next_url).alias("next_url"),
        )
    )


def build_follower_lists(users: DataFrame) -> DataFrame:
    """Return one row per distinct user and list type, with the list's start URL.

    If a user has several names, the lexicographically smallest is used.
    """
    return (
        users.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.min("user_name").alias("user_name"))
        .withColumn("subs_type", explode(lit(list(RELATIONS))))
        .withColumn("start_url", followers_url(col("user_id"), col("subs_type")))
        .withColumn("kind", lit(FOLLOWERS_KIND))
    )


def paginate_lists(lists: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each list to the current pages its cursors reach, including any rejected page."""
    return skew_join(
        follow_chains(lists, pages), lists, ["kind", "start_url"], spread_by="depth"
    )


def follower_crawl(
    spark: SparkSession,
    data_dir: str,
    *,
    users: Mapping[str, str] | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Page through each user's subscribers and subscriptions, and upsert the edges.

    ``users`` maps ids to names; by default all tracked users are crawled. Edges are keyed by
    user, list type and peer, so two users with the same peer produce two edges.
    """
    store = Warehouse(spark, warehouse)
    edges = _collect_crawled_edges(
        *_load_lists_and_pages(spark, data_dir, users), store
    )
    upserted = store["stored_edges"].upsert(
        edges, order=["seq", "pos"], nulls_overwrite=True, keys_are_unique=True
    )
    return upserted.selectExpr(*_EDGE_KEY, *_OUTPUT_COLUMNS)


def update_followers(
    spark: SparkSession,
    data_dir: str,
    *,
    users: Mapping[str, str] | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Update the stored edges from the follower pages fetched in one period (default: all time).

    Pages from earlier periods are included once a cursor reaches them. Returns the edges that were
    ``inserted``, or ``updated`` because the peer's name, URL or image changed. Edges that are no
    longer reachable, including those after a rejected page, are left unchanged.
    """
    store = Warehouse(spark, warehouse)
    new_pages = current(follower_pages(read_period(spark, data_dir, since, until)))
    pages = merge_with_stored_pages(new_pages, store["follower_pages"])
    edges = _collect_crawled_edges(_select_lists(spark, data_dir, users), pages, store)
    changes = store["stored_edges"].revise(
        edges,
        compared=["peer"],
        order=["seq", "pos"],
        nulls_overwrite=True,
        overrule=True,
    )
    return changes.selectExpr(*_EDGE_KEY, "change", *_OUTPUT_COLUMNS)


def follower_incremental_crawl(
    spark: SparkSession,
    data_dir: str,
    *,
    users: Mapping[str, str] | None = None,
    since: datetime | None = None,
    cuts: Sequence[datetime] = DEFAULT_PERIOD_BOUNDARIES,
    until: datetime | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Process a backlog of follower pages incrementally and return the changes from each run.

    A new run starts at each timestamp in ``cuts`` between ``since`` and ``until``.
    """
    return run_by_period(
        update_followers, spark, data_dir, since, cuts, until, warehouse, users=users
    )


def follow_cursors(
    spark: SparkSession, data_dir: str, *, users: Mapping[str, str] | None = None
) -> DataFrame:
    """Report whether each follower list was fully captured and, if not, where pagination stopped.

    The outcome is ``complete``, ``loop``, ``missing`` (no successful capture) or ``refused``
    (invalid response).
    """
    lists, pages = _load_lists_and_pages(spark, data_dir, users)
    is_valid = isnull("refusal")
    pending_url = when(is_valid, col("next_url")).otherwise(col("url"))
    chain_stats = (
        follow_chains(lists, pages)
        .groupBy("start_url")
        .agg(
            max_by(pending_url, "depth").alias("stop_url"),
            every(is_valid).alias("all_accepted"),
            count_if(is_valid).cast("int").alias("pages"),
            F.sum(array_size(array_compact("peers.peer_id"))).alias("items"),
        )
    )
    outcome = (
        when(isnull("stop_url"), "complete")
        .when(isnull("captured"), "missing")
        .when(col("all_accepted"), "loop")
        .otherwise("refused")
    )
    # Complete lists have no stop URL, so use their start URL to avoid skew on a null join key.
    join_condition = col("captured") == coalesce("stop_url", "start_url")
    return (
        lists.join(chain_stats, "start_url", "left")
        .withColumn("stop_url", expr("IF(pages IS NULL, start_url, stop_url)"))
        .join(pages.selectExpr("url AS captured"), join_condition, "left")
        .select(
            "user_id",
            "subs_type",
            outcome.alias("outcome"),
            "stop_url",
            "pages",
            "items",
        )
        .fillna(0)
    )


def follower_churn(
    spark: SparkSession, data_dir: str, *, users: Mapping[str, str] | None = None
) -> DataFrame:
    """Compare a new crawl with the stored edges and count gained, retained and missing peers.

    Failed or empty lists are omitted because they provide no information about their peers.
    """
    visited_pages = paginate_lists(*_load_lists_and_pages(spark, data_dir, users))
    new_edges = _explode_peers(visited_pages).selectExpr(*_EDGE_KEY, "true AS is_new")
    old_edges = read_input(spark, data_dir, "stored_edges").selectExpr(
        "user_id", "subs_type", "peer.id AS peer_id", "false AS is_new"
    )
    return (
        new_edges.unionByName(old_edges.where("peer_id IS NOT NULL"))
        .groupBy(*_EDGE_KEY)
        .agg(expr("any(is_new) AS in_new"), expr("any(NOT is_new) AS in_old"))
        .groupBy("user_id", "subs_type")
        .agg(
            expr("count_if(in_new AND NOT in_old) AS gained"),
            expr("count_if(in_new AND in_old) AS kept"),
            expr("count_if(in_old AND NOT in_new) AS missing"),
        )
        .where("gained + kept > 0")
    )


def follower_page_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the edges on every valid follower page, whether or not a cursor reaches it."""
    return extract_page_edges(follower_pages(read_input(spark, data_dir, "responses")))


def extract_page_edges(pages: DataFrame) -> DataFrame:
    """Explode :func:`follower_pages` output into edges, dropping those without a user or peer id.

    The user and list type are parsed from the page URL.
    """
    peer_lists = pages.where("peers IS NOT NULL").select(
        "seq", *parse_followers_url(col("url")), "peers"
    )
    return explode_items(peer_lists, "peers").dropna(subset=["user_id", "peer_id"])


def _select_lists(
    spark: SparkSession, data_dir: str, users: Mapping[str, str] | None
) -> DataFrame:
    ids, names = (None, None) if users is None else (users.keys(), users.values())
    users_df = read_input_or_values(
        spark, data_dir, "tracked_users", user_id=ids, user_name=names
    )
    return build_follower_lists(users_df)


def _load_lists_and_pages(
    spark: SparkSession, data_dir: str, users: Mapping[str, str] | None
) -> tuple[DataFrame, DataFrame]:
    pages = current(follower_pages(read_input(spark, data_dir, "responses")))
    return _select_lists(spark, data_dir, users), materialize(pages)


def _collect_crawled_edges(
    lists: DataFrame, pages: DataFrame, store: Warehouse
) -> DataFrame:
    """Return the latest record of each edge the cursors reach, and quarantine rejected pages."""
    visited_pages = materialize(paginate_lists(lists, pages))
    rejected_pages = visited_pages.where("refusal IS NOT NULL").withColumnRenamed(
        "refusal", "reason"
    )
    store["rejected_pages/followers"].upsert(rejected_pages)
    return latest_per_key(
        _explode_peers(visited_pages), _EDGE_KEY, ["seq", "pos"]
    ).select(
        *_EDGE_KEY,
        "user_name",
        expr(
            "struct(peer_id AS id, peer_name AS name, peer_url AS url, image_url) AS peer"
        ),
        (shiftleft("seq", _POSITION_BITS) + col("pos")).alias("record_id"),
        col("fetched_at").alias("stored_at"),
        "seq",
        "pos",
    )


def _explode_peers(visited_pages: DataFrame) -> DataFrame:
    keep_cols = ["user_id", "subs_type", "user_name", "seq", "fetched_at"]
    return explode_items(visited_pages, "peers", keep_cols).where("peer_id IS NOT NULL")
