"""Process discovered links and build the fetcher's request queues."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from pagemill.functions.binding import prevent_inlining
from pagemill.functions.dates import to_utc_date
from pagemill.functions.urls import host, is_onsite, onsite_domain, resolve
from pagemill.operators.bloom import build_bloom_filter, screen
from pagemill.operators.graphs.distances import find_nearest_sources
from pagemill.scratch import materialize
from pagemill.sites import addresses
from pagemill.sites.addresses import CRAWLED_DOMAINS
from pagemill.sources.inputs import read_input
from pagemill.sources.warehouse import Warehouse


def with_absolute_url(links: DataFrame) -> DataFrame:
    """Add a ``url`` column by resolving ``href`` against ``page_url``."""
    return links.withColumn(
        "url", prevent_inlining(resolve(col("href"), col("page_url")))
    )


def filter_onsite_links(
    links: DataFrame, domains: Sequence[str] = CRAWLED_DOMAINS
) -> DataFrame:
    """Add the absolute ``url`` and keep only links within the allowed domains."""
    return with_absolute_url(links).where(is_onsite(col("url"), domains))


def build_requests(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Build the fetcher's seed URLs from searches, cities, accounts and tracked users."""
    target = col("target")
    searches = addresses.with_start_url(read_input(spark, data_dir, "searches"))
    users = read_input(spark, data_dir, "tracked_users")
    seed_dfs = [
        searches.select("site", "start_url"),
        read_input(spark, data_dir, "cities").select(
            lit("geocode"), addresses.geocode_url(col("city"))
        ),
        read_input(spark, data_dir, "code_accounts").select(
            lit("repos"), addresses.repos_url(col("username"))
        ),
        users.withColumn("target", explode(lit(list(addresses.RELATIONS)))).select(
            target, addresses.followers_url(col("user_id"), target)
        ),
    ]
    urls = (
        reduce(DataFrame.union, seed_dfs).toDF("target", "url").where("url IS NOT NULL")
    )
    requests = urls.groupBy("target", "url").agg(count("*").alias("requests"))
    return Warehouse(spark, warehouse)["first_requests"].replace(requests)


def resolve_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each discovered link to an absolute URL, using its source page as the base."""
    resolved = with_absolute_url(read_input(spark, data_dir, "found_links"))
    return (
        resolved.select("link_id", "url")
        .distinct()
        .withColumn("host", host(col("url")))
    )


def onsite_links(
    spark: SparkSession, data_dir: str, *, domains: Sequence[str] = CRAWLED_DOMAINS
) -> DataFrame:
    """Keep the http(s) links to the allowed domains or their subdomains."""
    links = filter_onsite_links(read_input(spark, data_dir, "found_links"), domains)
    url = col("url")
    return (
        links.select("link_id", "url")
        .distinct()
        .withColumns({"host": host(url), "domain": onsite_domain(url, domains)})
    )


def pending_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    domains: Sequence[str] = CRAWLED_DOMAINS,
    warehouse: str | None = None,
) -> DataFrame:
    """Overwrite the fetcher's request queue with the on-site links that were never requested.

    Failed attempts also count as requests. Links marked ``dont_filter`` are always included.
    """
    links = filter_onsite_links(read_input(spark, data_dir, "found_links"), domains)
    discovered = links.groupBy("url").agg(
        (count_if("dont_filter") > 0).alias("forced"),
        count_distinct("link_id").alias("mentions"),
        F.min("found_at").alias("first_found_at"),
    )
    requested = read_input(spark, data_dir, "responses").selectExpr(
        "url", "true AS requested"
    )
    pending = discovered.join(requested.distinct(), "url", "left").where(
        "forced OR requested IS NULL"
    )
    return Warehouse(spark, warehouse)["pending_requests"].replace(pending)


def link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's nearest start page and its link depth from that page.

    Ties are broken by the lexicographically smallest start URL.
    """
    links = filter_onsite_links(read_input(spark, data_dir, "found_links"))
    searches = addresses.with_start_url(read_input(spark, data_dir, "searches"))
    sources = searches.selectExpr("start_url AS id")
    distances = find_nearest_sources(
        links.selectExpr("page_url AS src", "url AS dst"), sources
    )
    return distances.selectExpr("id AS url", "distance AS depth", "source AS start_url")


def approx_distinct_urls(
    spark: SparkSession, data_dir: str, *, domains: Sequence[str] = CRAWLED_DOMAINS
) -> DataFrame:
    """Estimate the number of distinct URLs discovered per domain and UTC day, with rollup totals.

    Totals merge the daily HyperLogLog sketches, so the links are read once. The standard error
    is about 0.8%.
    """
    links = filter_onsite_links(read_input(spark, data_dir, "found_links"), domains)
    daily = links.groupBy(
        onsite_domain(col("url"), domains).alias("domain"),
        to_utc_date(col("found_at")).cast("string").alias("day"),
    ).agg(count("*").alias("mentions"), hll_sketch_agg("url", 14).alias("sketch"))
    daily = materialize(daily)
    metrics = (
        coalesce(F.sum("mentions"), lit(0)).alias("mentions"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("urls"),
    )
    by_domain = daily.groupingSets(
        [("domain", "day"), ("domain",)], "domain", "day"
    ).agg(*metrics)
    return by_domain.unionByName(daily.agg(*metrics), allowMissingColumns=True).fillna(
        "all"
    )


def approx_seen_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    reuse: bool = False,
    warehouse: str | None = None,
) -> DataFrame:
    """Store a Bloom filter of the requested URLs and test the on-site links against it.

    There are no false negatives, and the false positive rate is about 0.3%. With ``reuse``, the
    filter stored by an earlier run is used and the response log is not read.
    """
    table = Warehouse(spark, warehouse)["seen_urls"]
    if not reuse:
        table.replace(
            build_bloom_filter(read_input(spark, data_dir, "responses"), "url")
        )
    elif not table.exists():
        raise FileNotFoundError(f"No filter is stored at {table.path}.")
    discovered = (
        filter_onsite_links(read_input(spark, data_dir, "found_links"))
        .select("url")
        .distinct()
    )
    return screen(discovered, "url", table.read())
