"""Load searches and follow the pagination chains of their result pages."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, max_by

from pagemill.operators.captures import read_current_pages
from pagemill.operators.chains import chain_gaps, follow_chains
from pagemill.operators.extract import explode_items
from pagemill.operators.fields import Spec
from pagemill.operators.required import filter_valid_items
from pagemill.operators.skew import many_to_many_join, skew_join
from pagemill.operators.unions import union_by_name
from pagemill.scratch import materialize
from pagemill.sites.addresses import SEARCH_SITES, with_start_url
from pagemill.sites.layouts import DETAIL_LINKS, LISTED_ITEMS, NEXT_LINKS
from pagemill.sources.inputs import read_input, create_input_from_values
from pagemill.sources.schemas import IMAGE_KIND
from pagemill.sources.warehouse import Warehouse

_PAGINATION_SPECS = {kind: {"next_url": link} for kind, link in NEXT_LINKS.items()}
LINK_SPECS = {
    kind: {"details": DETAIL_LINKS[kind], **spec}
    for kind, spec in _PAGINATION_SPECS.items()
}


def load_crawl_inputs(
    spark: SparkSession,
    data_dir: str,
    sites: Sequence[str] = tuple(SEARCH_SITES),
    keyword: str | None = None,
    page_count: int | None = None,
    only_new: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the searches from :func:`select_searches` and the responses they may need."""
    searches = select_searches(spark, data_dir, sites, keyword, page_count, only_new)
    responses = read_input(spark, data_dir, "responses")
    if keyword is None:
        return searches, responses
    return searches, _prune_unreachable_responses(
        responses, [s.start_url for s in searches.take(len(sites))]
    )


def select_searches(
    spark: SparkSession,
    data_dir: str,
    sites: Sequence[str],
    keyword: str | None,
    page_count: int | None = None,
    only_new: bool = False,
) -> DataFrame:
    """Return one ``keyword`` search per site, or else the saved searches, with start URLs."""
    if keyword is None:
        saved_searches = read_input(spark, data_dir, "searches")
        return with_start_url(saved_searches.where(col("site").isin(*sites)))
    ad_hoc_searches = create_input_from_values(
        spark, "searches", search_id=range(len(sites)), site=sites
    )
    search_params = {
        "keyword": lit(keyword),
        "page_count": lit(page_count).cast("int"),
        "only_new": lit(only_new),
    }
    return with_start_url(ad_hoc_searches.withColumns(search_params))


def _prune_unreachable_responses(
    responses: DataFrame, start_urls: Sequence[str]
) -> DataFrame:
    """Drop unreachable responses so that a single search does not parse the whole log.

    Result page URLs normally have the start URL as a prefix. If all their next-page links do too,
    a crawl can only reach those pages, the pages they link to, and images. Otherwise nothing is
    pruned.
    """

    def has_start_url_prefix(url_col: str) -> Column:
        return reduce(or_, (col(url_col).startswith(prefix) for prefix in start_urls))

    listings = materialize_current_pages(
        responses.where(has_start_url_prefix("url")), LINK_SPECS
    )
    if not listings.where(~has_start_url_prefix("next_url")).isEmpty():
        return responses
    detail_urls = materialize(
        listings.select(explode("details.link").alias("url")).distinct()
    )
    always_keep = has_start_url_prefix("url") | (col("kind") == IMAGE_KIND)
    return responses.where(always_keep).unionByName(
        responses.where(~always_keep).join(detail_urls, "url", "semi")
    )


def materialize_current_pages(
    responses: DataFrame, specs: Mapping[str, Spec]
) -> DataFrame:
    """Materialize the extracted fields of the current pages so each page is parsed only once."""
    return materialize(read_current_pages(responses, specs))


def join_to_searches(searches: DataFrame, url_results: DataFrame) -> DataFrame:
    """Join results computed once per start URL to every search with that URL."""
    return many_to_many_join(
        searches, url_results, ["kind", "start_url"], spread_by=("search_id", "url")
    )


def follow_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the next-page links of every saved search, with no depth limit.

    A chain ends at a page without a next link, at a link that would form a cycle, or before a page
    that was never captured.
    """
    searches, responses = load_crawl_inputs(spark, data_dir)
    pages = materialize_current_pages(responses, _PAGINATION_SPECS)
    visited = follow_chains(searches, pages)
    return join_to_searches(searches, visited).select(
        "search_id", "depth", "url", "seq", "next_url"
    )


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the page count of each distinct search and the number of links unique to it.

    Returns one row per start URL, fetched or not. ``exclusive_links`` counts the links that would
    be lost by removing only that search; zero means the other searches cover it.
    """
    searches, responses = load_crawl_inputs(spark, data_dir)
    specs = {
        kind: {"cards": LISTED_ITEMS[kind].only("title", "link"), **spec}
        for kind, spec in _PAGINATION_SPECS.items()
    }
    visited = follow_chains(searches, materialize_current_pages(responses, specs))
    visited = materialize(visited.select("start_url", "cards"))
    link_counts = materialize(
        filter_valid_items(explode_items(visited, "cards"))
        .groupBy("start_url", "link")
        .count()
    )
    exclusive_links = (
        link_counts.groupBy("link")
        .agg(F.min("start_url").alias("start_url"), count("*").alias("finders"))
        .where("finders = 1")
    )
    counts = union_by_name(
        [
            searches.selectExpr("start_url", "site", "1 AS searches"),
            visited.selectExpr("start_url", "1 AS pages"),
            link_counts.selectExpr("start_url", "count AS cards", "1 AS links"),
            exclusive_links.selectExpr("start_url", "1 AS exclusive_links"),
        ]
    )
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in counts.columns[2:])
    return counts.groupBy("start_url").agg(F.max("site").alias("site"), *totals)


def crawl_resume_requests(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write the list of URLs from which incomplete searches must resume.

    A search is incomplete if its chain ends at a URL with no successful capture. ``attempts`` and
    ``last_status`` distinguish a page that was never requested from one that keeps failing.
    """
    searches, responses = load_crawl_inputs(spark, data_dir)
    pages = materialize_current_pages(responses, _PAGINATION_SPECS)
    gaps = chain_gaps(searches, pages)
    attempt_stats = responses.groupBy("url").agg(
        count("*").alias("attempts"), max_by("status", "seq").alias("last_status")
    )
    enriched_gaps = materialize(
        skew_join(gaps, attempt_stats, ["url"], "left", spread_by="start_url")
    )
    requests = join_to_searches(searches, enriched_gaps).withColumnRenamed(
        "depth", "pages_done"
    )
    return Warehouse(spark, warehouse)["resume_requests"].replace(
        requests.fillna({"attempts": 0})
    )
