"""Extraction with user-defined specs or functions, and data quality checks on crawled pages."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, posexplode, when

from pagemill.functions.text import clean
from pagemill.markup.selectors import Selector
from pagemill.markup.tree import DocumentIndex, parse
from pagemill.operators.captures import filter_successful_pages, read_pages
from pagemill.operators.extract import extract, extract_items, explode_items
from pagemill.operators.extractors import Extractor, apply_extractor
from pagemill.operators.fields import (
    Items,
    Spec,
    attribute,
    remove_pattern,
    first_text,
    items,
    link,
)
from pagemill.operators.required import rejected
from pagemill.operators.skew import repartition_if_small
from pagemill.plans.crawling.paging import LINK_SPECS
from pagemill.sites import layouts
from pagemill.sources.inputs import read_input
from pagemill.sources.warehouse import Warehouse

MENU_ENTRIES = items(
    "nav li", label=first_text("a"), href=attribute("a", "href"), link=link("a")
)

PAGE_SUMMARY = {
    "title": first_text("title"),
    "lang": attribute("html", "lang", then=clean),
    "heading": first_text("article > h1"),
    "owner": first_text("footer", then=remove_pattern("(?s)©|·.*")),
}

_HEADING = Selector("h1:first")
_REQUIREMENTS = Selector("div.description li")


def extract_records(
    spark: SparkSession, data_dir: str, *, spec: Items = MENU_ENTRIES
) -> DataFrame:
    """Extract one record per item element of each page; by default, the menu entries."""
    pages = _read_input_pages(spark, data_dir)
    return extract_items(pages, spec, html="html", address="_address").drop("_address")


def extract_page_fields(
    spark: SparkSession, data_dir: str, *, spec: Spec = PAGE_SUMMARY
) -> DataFrame:
    """Extract scalar fields from each page; by default, its title, language, heading and owner."""
    pages = _read_input_pages(spark, data_dir)
    return extract(pages, spec, html="html", address="_address").drop("_address")


def _read_input_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input pages, renaming ``url`` so it cannot collide with an extracted field."""
    pages = read_input(spark, data_dir, "pages")
    return repartition_if_small(pages).withColumnRenamed("url", "_address")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the detail links and next-page link from each successfully fetched listing page."""
    urls_by_role = expr("map('detail', details.link, 'next', array(next_url))")
    return (
        read_pages(read_input(spark, data_dir, "responses"), LINK_SPECS)
        .select("seq", "kind", explode(urls_by_role).alias("role", "urls"))
        .select("seq", "kind", "role", posexplode("urls").alias("pos", "url"))
        .where("url IS NOT NULL")
        .select("seq", "role", "pos", "kind", "url")
    )


def listing_rejects(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Upsert the cards, news items and posts missing a link or title, with the rejection reason.

    Posts do not require a title. ``seq`` identifies the source response and ``pos`` is the item's
    position within it.
    """
    specs = {
        kind: {"items": item_spec.only("title", "link")}
        for kind, item_spec in layouts.LISTED_ITEMS.items()
    }
    items_df = explode_items(
        read_pages(read_input(spark, data_dir, "responses"), specs), "items"
    )
    rejected_df = rejected(items_df, needs_title=col("kind") != "wall")
    table = Warehouse(spark, warehouse)["rejected_items/all_listings"]
    return table.upsert(rejected_df, keys_are_unique=True)


def blank_page_requests(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write the refetch list of pages that have a success status but no expected content.

    A captcha or empty response with HTTP 200 becomes the current page, silently truncating
    pagination or hiding a price. A complete page with the site's footer never counts as blank, so
    searches with no results are not refetched. ``last_content_seq`` identifies the latest
    non-blank capture, if any.
    """
    specs = {
        kind: {"has_content": content_check, "has_frame": layouts.HAS_FOOTER}
        for kind, content_check in layouts.HAS_CONTENT.items()
    }
    is_non_blank = col("has_content") | col("has_frame")
    blank_pages = (
        read_pages(read_input(spark, data_dir, "responses"), specs)
        .groupBy("kind", "url")
        .agg(
            F.max("seq").alias("seq"),
            F.max(when(is_non_blank, col("seq"))).alias("last_content_seq"),
        )
        .where("NOT seq <=> last_content_seq")
    )
    return Warehouse(spark, warehouse)["blank_page_requests"].replace(blank_pages)


def job_requirements(response: dict) -> Iterator[tuple[str, str]]:
    """Example extractor that yields a (heading, requirement) pair per job posting requirement."""
    page = DocumentIndex(parse(response["body"]))
    heading = "".join(
        text for node in _HEADING.find(page, 0) for text in page.text_nodes(node)
    )
    if not heading.strip():
        raise ValueError("the page has no heading")
    for requirement in _REQUIREMENTS.find(page, 0):
        yield heading, "".join(page.text_nodes(requirement))


def custom_extractor(
    spark: SparkSession,
    data_dir: str,
    *,
    extractor: Extractor = job_requirements,
    schema: str = "heading STRING, requirement STRING",
    kind: str = "jobs_a_detail",
    clean_strings: bool = True,
    warehouse: str | None = None,
) -> DataFrame:
    """Apply a function that maps each response to zero or more rows matching ``schema``.

    If the extractor fails, the response produces a single row with ``pos`` -1 and is quarantined
    with the error. ``clean_strings`` normalizes string columns the same way specs do.
    """
    pages = filter_successful_pages(read_input(spark, data_dir, "responses"), kind)
    rows, failures = apply_extractor(pages, extractor, schema, keep=["seq", "url"])
    quarantine = Warehouse(spark, warehouse)[f"rejected_pages/{kind}"]
    quarantine.upsert(
        failures.withColumnRenamed("error", "reason"), keys_are_unique=True
    )
    rows = rows.selectExpr("seq", "pos", "row.*", "false AS failed").unionByName(
        failures.selectExpr("seq", "-1 AS pos", "true AS failed"),
        allowMissingColumns=True,
    )
    string_cols = [
        name for name, dtype in rows.dtypes if dtype == "string" and clean_strings
    ]
    return rows.withColumns({name: clean(col(name)) for name in string_cols})
