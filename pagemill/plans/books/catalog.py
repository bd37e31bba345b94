"""Build the book catalog and image store from the bookshop's listing and product pages."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    map_from_entries,
    sort_array,
    struct,
    transform,
)

from pagemill.functions.binding import let
from pagemill.functions.text import as_lines, first_non_empty_list, format_map_as_lines
from pagemill.functions.urls import is_hosted_under
from pagemill.operators.captures import filter_successful_images, read_current_pages
from pagemill.operators.chains import find_reachable_pages
from pagemill.operators.details import join_detail_pages
from pagemill.operators.extract import explode_items
from pagemill.operators.required import rejected, filter_valid_items
from pagemill.plans.books.images import (
    attach_images,
    get_current_images,
    deduplicate_image_files,
    match_loaded_images,
)
from pagemill.plans.crawling.paging import select_searches, load_crawl_inputs
from pagemill.plans.crawling.periods import (
    DEFAULT_PERIOD_BOUNDARIES,
    run_by_period,
    merge_with_stored_pages,
)
from pagemill.scratch import materialize
from pagemill.sites import layouts
from pagemill.sites.addresses import BOOKS_DOMAIN
from pagemill.sources.inputs import read_input, read_period
from pagemill.sources.warehouse import Warehouse

_SPECS = {
    "book_list": {
        "cards": layouts.BOOK_CARDS,
        "next_url": layouts.NEXT_LINKS["book_list"],
    },
    "book_detail": layouts.BOOK_DETAIL,
}
# The latest capture of a book takes precedence, regardless of the order crawls are written in.
_VERSION_COLUMNS = ("seq", "pos", "detail_seq")


class CrawlResult(NamedTuple):
    """Crawl output: the books, their successfully loaded images, and the stored image files."""

    books: DataFrame
    loaded: DataFrame
    files: DataFrame


def feature_map(properties: Column) -> Column:
    """Convert property rows to a map, dropping incomplete rows and keeping the last per name."""

    def to_entry(row: Column, index: Column) -> Column:
        value = coalesce(
            row["in_cell"], row["in_link"], row["in_link_span"], row["in_block_span"]
        )
        return struct(
            row["name"].alias("name"), index.alias("place"), value.alias("value")
        )

    def keep_last_per_name(rows: Column) -> Column:
        return F.filter(
            rows, lambda row, i: ~row["name"].eqNullSafe(get(rows, i + 1)["name"])
        )

    valid_entries = F.filter(
        transform(properties, to_entry),
        lambda row: row["name"].isNotNull() & row["value"].isNotNull(),
    )
    deduped = let(sort_array(valid_entries), keep_last_per_name)
    return map_from_entries(
        transform(deduped, lambda row: struct(row["name"], row["value"]))
    )


def crawl_books(
    searches: DataFrame, responses: DataFrame, warehouse: Warehouse
) -> CrawlResult:
    """Extract the books for ``searches``, quarantine invalid cards and store the book images."""
    books = _find_books(
        searches, materialize(_read_catalog_pages(responses)), warehouse
    )
    loaded_images = match_loaded_images(books, "url", get_current_images(responses))
    files = warehouse["book_images"].put(
        deduplicate_image_files(loaded_images), filter_successful_images(responses)
    )
    return CrawlResult(books, loaded_images, files)


def _read_catalog_pages(responses: DataFrame) -> DataFrame:
    return read_current_pages(responses, _SPECS).select(
        *("kind", "url", "seq", "address", "next_url", "cards", "price"),
        first_non_empty_list(col("gallery"), col("cover")).alias("img_urls"),
        feature_map(col("properties")).alias("features_books"),
    )


def _find_books(
    searches: DataFrame, pages: DataFrame, warehouse: Warehouse
) -> DataFrame:
    cards = explode_items(
        find_reachable_pages(searches, pages), "cards", ["seq", "kind"]
    )
    warehouse["rejected_items/book_crawl"].upsert(rejected(cards), keys_are_unique=True)
    products = pages.where("kind = 'book_detail'").selectExpr(
        "url", "address", "seq AS detail_seq", "price", "img_urls", "features_books"
    )
    onsite_cards = filter_valid_items(cards).where(
        is_hosted_under(col("link"), BOOKS_DOMAIN)
    )
    return materialize(
        join_detail_pages(onsite_cards, products).selectExpr(
            "address AS url",
            "title",
            "price",
            "img_urls",
            "features_books",
            *_VERSION_COLUMNS,
        )
    )


def _output_columns() -> list[Column | str]:
    paths = as_lines(col("img_info"))
    features = format_map_as_lines(col("features_books"))
    return ["title", "price", paths.alias("img_info"), features.alias("features")]


def book_catalog_crawl(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Crawl the bookshop and upsert prices, properties and image paths into the catalog table.

    Runs a single search for ``keyword``, defaulting to all saved searches; an empty keyword starts
    at the home page. Images are written first, so a book never references a missing image.
    """
    store = Warehouse(spark, warehouse)
    crawl = crawl_books(*load_crawl_inputs(spark, data_dir, ["books"], keyword), store)
    books = attach_images(crawl.books, "url", crawl.loaded)
    upserted = store["book_catalog"].upsert(
        books, order=_VERSION_COLUMNS, keys_are_unique=True
    )
    return upserted.select("url", *_output_columns())


def update_books(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Incrementally update the catalog and its images from one fetch period (default: all data).

    Listings, product pages and images are joined across periods, so every image in the period is
    retained. Returns the books that were ``inserted`` or ``updated``. Books that are no longer
    reachable are left unchanged. A run for a single ``keyword`` does not see all listings, so it
    never overwrites values from newer captures.
    """
    store = Warehouse(spark, warehouse)
    responses = read_period(spark, data_dir, since, until)
    pages = merge_with_stored_pages(_read_catalog_pages(responses), store["book_pages"])
    books = _find_books(
        select_searches(spark, data_dir, ["books"], keyword), pages, store
    )
    image_store = store["book_images"]
    captures = image_store.hold(
        materialize(get_current_images(responses)), filter_successful_images(responses)
    )
    loaded_images = match_loaded_images(books, "url", captures)
    image_store.file(deduplicate_image_files(loaded_images))
    changes = store["book_catalog"].revise(
        attach_images(books, "url", loaded_images),
        compared=["title", "price", "img_info", "features_books"],
        order=_VERSION_COLUMNS,
        overrule=keyword is None,
    )
    return changes.select("url", "change", *_output_columns())


def book_incremental_crawl(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str | None = None,
    since: datetime | None = None,
    cuts: Sequence[datetime] = DEFAULT_PERIOD_BOUNDARIES,
    until: datetime | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill the catalog in incremental runs, and report the changes made by each run.

    A new run starts at each boundary in ``cuts`` that falls between ``since`` and ``until``.
    """
    return run_by_period(
        update_books, spark, data_dir, since, cuts, until, warehouse, keyword=keyword
    )


def book_image_store(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str | None = None,
    image_root: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Store the images of crawled books in directories named after the book titles.

    Images are written to a table and exported as files under ``image_root`` (default: ``images``
    in the warehouse). An image whose path is not a valid file path there stays in the table and
    is quarantined.
    """
    store = Warehouse(spark, warehouse)
    files = crawl_books(
        *load_crawl_inputs(spark, data_dir, ["books"], keyword), store
    ).files
    rejected_exports = store["book_images"].export(
        files, image_root or f"{store.root}/images"
    )
    store["rejected_exports"].upsert(rejected_exports, keys_are_unique=True)
    return files.select("path", "image_url", "size_bytes", "sha256")


def book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the properties of each current product page into name-value pairs."""
    spec = {"properties": layouts.BOOK_PROPERTIES}
    pages = read_current_pages(
        read_input(spark, data_dir, "responses"), {"book_detail": spec}
    )
    pairs = explode(feature_map(col("properties"))).alias("feature", "value")
    return pages.select("url", pairs)
